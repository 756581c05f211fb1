"""Schema definitions for the JSON records and input tables."""

POST_FIELDS = ("post_id", "timestamp", "source", "text", "author")
SIGNAL_FIELDS = ("ticker", "sentiment", "reasoning")
ENVELOPE_FIELDS = ("signals", "chain_of_thought", "error")
EXAMPLE_FIELDS = ("text",)

WATCHLIST = "ticker string, pos int"

NEWS_FEED = """
    poll_seq bigint, ticker string, item_pos int, fetched_at timestamp,
    uuid string, title string, publish_time bigint, publisher string
"""

PRICE_BARS = """
    poll_seq bigint, ticker string, trade_date date, fetched_at timestamp, close_price double
"""

POST_MESSAGES = "msg_id bigint, appended_at timestamp, payload binary"

SERVICE_RESPONSES = """
    msg_id bigint, called_at timestamp, elapsed_ms int, status_code int, body string
"""

MODEL_REPLIES = "msg_id bigint, completion string, call_error string"

SIGNAL_DOCS = """
    signal_id bigint, post_no bigint, event_time timestamp, indexed_at timestamp,
    source string, author string, text string,
    llm_ticker string, sentiment_score float, llm_reasoning string
"""

CORPUS_TEXTS = "text_id bigint, split_name string, text string, human_label int"

TEACHER_REPLIES = "reply_id bigint, text_id bigint, response string, call_error string"

EXAMPLE_LINES = "example_id bigint, split_name string, raw_line string"

STUDENT_REPLIES = "example_id bigint, iteration int, completion string"

TRAINING_LOG = """
    run_id bigint, iteration int, logged_at timestamp, train_loss double, val_loss double
"""

TABLES = {
    "watchlist": WATCHLIST,
    "news_feed": NEWS_FEED,
    "price_bars": PRICE_BARS,
    "post_messages": POST_MESSAGES,
    "service_responses": SERVICE_RESPONSES,
    "model_replies": MODEL_REPLIES,
    "signal_docs": SIGNAL_DOCS,
    "corpus_texts": CORPUS_TEXTS,
    "teacher_replies": TEACHER_REPLIES,
    "example_lines": EXAMPLE_LINES,
    "student_replies": STUDENT_REPLIES,
    "training_log": TRAINING_LOG,
}
