"""DuckDB SQL fragments shared by the queries' `_SQL` statements."""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
CASHTAG = r"'\$([A-Z]{1,5})'"
THINK_BLOCK = "'(?s)<think>(.*?)</think>'"
HEADER_OPENER = "'<|start_header_id|>assistant<|end_header_id|>\n\n'"
CHATML_OPENER = "'<|im_start|>assistant\n'"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def has_content(text: str) -> str:
    return f"regexp_matches({text}, '[^{WHITE_SPACE}]')"


def strip_think_blocks(text: str) -> str:
    return strip(f"regexp_replace({text}, {THINK_BLOCK}, '', 'g')")


def strict_json(text: str) -> str:
    """Build SQL to parse JSON, rejecting the trailing commas, NaN and infinities DuckDB accepts."""
    strings_masked = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN ({text})::JSON END"
    )


def object_list(value: str) -> str:
    """Build SQL to convert a JSON object or array of objects to a list, and anything else to null."""
    return f"""CASE json_type({value}) WHEN 'OBJECT' THEN [{value}] WHEN 'ARRAY' THEN
        CASE WHEN list_has_all(['OBJECT'], json_type({value}, '$[*]'))
        THEN json_extract({value}, '$[*]') END END"""


def json_number(value: str, path: str) -> str:
    is_number = f"json_type({value}, '{path}') IN {NUMBER_TYPES}"
    return f"CASE WHEN {is_number} THEN ({value} ->> '{path}')::DOUBLE END"


def json_string(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN {value} ->> '{path}' END"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_hour(timestamp: str) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def tokenize(text: str, pattern: str = "[a-z]+") -> str:
    """Build SQL to extract lowercase tokens.

    Unicode lowercases a dotted capital I to `i` and a combining dot. DuckDB drops the dot, so that
    character is replaced explicitly.
    """
    return f"regexp_extract_all(lower(replace({text}, chr(304), 'i' || chr(775))), '{pattern}')"


def count_words(text: str, keywords: str) -> str:
    return f"len(list_filter({tokenize(text)}, lambda word: word IN ({keywords})))"


def lexicon_score(text: str) -> str:
    """The score that the word-list stand-ins give."""
    bullish = count_words(text, "'beats', 'surge', 'wins', 'upgrade', 'strong'")
    bearish = count_words(text, "'misses', 'bleeding', 'downgrade', 'lawsuit', 'weak'")
    return f"greatest(-1, least(1, ({bullish} - {bearish}) / 4))"


def first_cashtag(text: str) -> str:
    return f"regexp_extract({text}, {CASHTAG}, 1)"


def distinct_cashtags(text: str) -> str:
    tags = f"regexp_extract_all({text}, {CASHTAG}, 1)"
    return f"list_filter({tags}, lambda tag, place: list_position({tags}, tag) = place)"


def lexicon_signals_json(text: str) -> str:
    """Build SQL for the JSON array of signals that the stub model and teacher return."""
    signal = (
        f"""printf('{{"ticker":"%s","sentiment":%.2f}}', name, {lexicon_score(text)})"""
    )
    signals = f"list_transform({distinct_cashtags(text)}, lambda name: {signal})"
    return f"'[' || coalesce(array_to_string({signals}, ','), '') || ']'"


def trend(change_pct: str) -> str:
    direction = f"if({change_pct} >= 0, 'Up', 'Down')"
    label = f"printf('%s %.2f%% today', {direction}, abs({change_pct}))"
    return f"if(isfinite({change_pct}), {label}, 'Trend unavailable')"


def verdicts(relation: str) -> str:
    """Build SQL to add result columns parsed from the `signal` JSON, treating null as a failure."""
    return f"""
    SELECT * EXCLUDE (failed, score),
        CASE WHEN failed THEN 'ERROR' WHEN NOT json_exists(signal, '$.ticker') THEN 'UNKNOWN'
            ELSE signal ->> '$.ticker' END AS ticker,
        coalesce(score, 0) AS sentiment,
        CASE WHEN failed THEN 'API Failure'
            WHEN NOT json_exists(signal, '$.reasoning') THEN 'No reasoning provided.'
            ELSE signal ->> '$.reasoning' END AS reasoning,
        CASE WHEN failed THEN 'format_error'
            WHEN NOT list_has_all(json_keys(signal), ['ticker', 'sentiment', 'reasoning'])
                THEN 'defaulted'
            WHEN abs(score) > 1 THEN 'out_of_range' ELSE 'ok' END AS status
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(signal ->> '$.sentiment', '[0-9eE.+-]+')
                THEN try_cast(signal ->> '$.sentiment' AS DOUBLE) END AS score,
            signal IS NULL OR (json_exists(signal, '$.sentiment') AND score IS NULL) AS failed
        FROM {relation})"""


SIGNALS_CTE = f"""signals AS (
    SELECT * REPLACE (coalesce(source, 'unknown') AS source), llm_ticker AS ticker,
        sentiment_score::DOUBLE AS score, {utc_day("event_time")} AS day,
        {utc_hour("event_time")} AS hour_start
    FROM signal_docs
    WHERE event_time IS NOT NULL AND abs(sentiment_score) <= 1
        AND llm_ticker NOT IN ('ERROR', 'UNKNOWN'))"""

CLOSES_CTE = """closes AS (
    SELECT *, lag(trade_date) OVER dates AS prev_date, lag(close_price) OVER dates AS prev_close,
        lead(trade_date) OVER dates AS next_date, lead(close_price) OVER dates AS next_close,
        (close_price - prev_close) / prev_close * 100 AS change_pct
    FROM (
        SELECT * FROM price_bars WHERE close_price > 0 AND isfinite(close_price)
        QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY poll_seq DESC) = 1)
    WINDOW dates AS (PARTITION BY ticker ORDER BY trade_date))"""

ARTICLES_CTE = """articles AS (
    SELECT * FROM news_feed JOIN watchlist USING (ticker) WHERE uuid <> ''
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY poll_seq, pos, item_pos) = 1)"""

POSTS_CTE = f"""posts AS (
    SELECT msg_id, appended_at, json_type(post) IS DISTINCT FROM 'OBJECT' AS corrupt,
        post ->> '$.post_id' AS post_id,
        CASE WHEN json_type(post, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(post ->> '$.timestamp' AS BIGINT) END AS epoch_s,
        CASE WHEN epoch_s BETWEEN 0 AND 253402300799 THEN to_timestamp(epoch_s) END AS event_time,
        post ->> '$.source' AS source, post ->> '$.text' AS text, post ->> '$.author' AS author,
        json_type(post, '$.text') = 'VARCHAR' AS has_text
    FROM (
        SELECT *, {strict_json("message")} AS post
        FROM (SELECT *, try(decode(payload)) AS message FROM post_messages))),
tagged AS (SELECT * FROM posts WHERE has_text AND regexp_matches(text, {CASHTAG}))"""

REPLIES_CTE = f"""replies AS (
    SELECT *, {object_list("parsed")} AS objects
    FROM (
        SELECT *, {strict_json("remainder")} AS parsed
        FROM (
            SELECT DISTINCT *, {strip_think_blocks("completion")} AS remainder,
                regexp_matches(completion, {THINK_BLOCK}) AS reasoned
            FROM model_replies)))"""

EXAMPLES_CTE = f"""lines AS (
    SELECT *, {json_string("record", "$.text")} AS text
    FROM (SELECT *, {strict_json("raw_line")} AS record FROM example_lines)),
examples AS (SELECT example_id, split_name, text FROM lines WHERE text IS NOT NULL)"""


def next_fit_ctes(examples_query: str) -> str:
    """Build the `placed` and `blocks` CTEs, which apply next-fit bin packing recursively.

    `examples_query` must return `max_tokens`, `shard`, `example_id` and `text`.
    """
    return rf"""
numbered AS MATERIALIZED (
    SELECT *, len(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS n_tokens,
        row_number() OVER (PARTITION BY max_tokens, shard ORDER BY example_id) AS step
    FROM ({examples_query})),
walk AS (
    SELECT max_tokens, shard, step, 0::BIGINT AS block_no, n_tokens AS used
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.max_tokens, n.shard, n.step, block_no + (used + n_tokens > n.max_tokens)::INT,
        if(used + n_tokens > n.max_tokens, n_tokens, used + n_tokens)
    FROM walk w JOIN numbered n
        ON n.max_tokens = w.max_tokens AND n.shard = w.shard AND n.step = w.step + 1),
placed AS (SELECT * FROM walk JOIN numbered USING (max_tokens, shard, step)),
blocks AS (
    SELECT max_tokens, shard, block_no, min(example_id) AS first_example_id,
        count(*) AS n_examples, sum(n_tokens)::BIGINT AS n_tokens,
        count(*) FILTER (n_tokens > max_tokens) AS n_oversized,
        string_agg(text || chr(10), '' ORDER BY example_id) AS text
    FROM placed GROUP BY max_tokens, shard, block_no)"""
