"""Help text for CLI options. Each option name has the same meaning in every command."""

HELP = {
    "augment": "suggest a competitor from the corpus for each one-company text",
    "backend": "what scores the posts",
    "calls": "folder in which service_responses files arrive",
    "checkpoint": "folder in which the stream keeps its progress",
    "conf": "a Spark or spark.tickertone setting; may be repeated",
    "corpus": "the corpus_texts table",
    "cycles": "how many times to train and mine",
    "data": "folder that holds the input tables, each as <table>.parquet",
    "docs": "an index folder, or any folder in which signal_docs files arrive",
    "every": "seconds between looks for new input; 0 works through what is there and stops",
    "examples": "JSON Lines file or dataset of chat examples",
    "feed": "the news_feed table",
    "first": "take only this many texts from the start of the split",
    "hours": "the length of a window, one of which starts every hour",
    "index": "the signal index: a folder, or es://host:port/name",
    "instruction": "the student's system turn",
    "iteration": "the training checkpoint that is tested",
    "kind": "what the table holds",
    "landing": "folder that receives the news_feed and price_bars tables",
    "lateness": "minutes by which rows may be out of order",
    "load": "the rows to merge in",
    "load_id": "names the load; one that has been merged before is skipped",
    "max_tokens": "the token limit of an answer or of a packed block",
    "messages": "the post_messages table, or a topic",
    "model_folder": "folder of the small trained scorer",
    "name": "the query to run",
    "news_fetcher": "module:attribute of a function from a ticker to its articles",
    "outbox": "folder that records the articles published so far",
    "output": "folder for the results",
    "per_company": "one signal for each company in a text, instead of one for the text",
    "price_fetcher": "module:attribute of a function from a ticker to its latest daily bars",
    "prices": "the price_bars table",
    "quarantine": "folder for undecodable messages",
    "replies": "the table of the model's recorded replies",
    "split": "the split of the corpus",
    "start": "where a first start begins in the topic",
    "state_partitions": "partitions of the stream's state, fixed at its first start; one per core",
    "strict": "turn down bad input instead of letting it pass; see the description",
    "table": "folder of the maintained table",
    "temperature": "the model's sampling temperature",
    "tokenizer": "tokenizer.json that every executor can open; without it, tokens are words",
    "tolerance": "the largest sentiment error that still passes",
    "topic": "the post topic: a folder, or kafka://host:port/name",
    "train": "JSON Lines file or dataset of training examples",
    "valid": "JSON Lines file or dataset of validation examples",
    "valid_one_in": "one in this many distinct texts goes to validation",
    "view": "the live view to keep",
    "watchlist": "the watchlist table",
    "whole_verdict": "take the scorer's ticker and reasoning too, and not only its score",
    "work": "folder for the tables between input and result",
}
