"""Tokenizers that map a text column to a column of token counts."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickertone.models.interfaces import LazyWorkerModel
from tickertone.session import ship_package

Tokenizer = Callable[[Column], Column]

TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def whitespace_tokenizer(text: Column) -> Column:
    """Count tokens separated by ASCII whitespace. This is the default tokenizer."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN)).cast("long")


def python_tokenizer(count_tokens: Callable[[list[str]], Sequence[int]]) -> Tokenizer:
    """Build an Arrow UDF tokenizer from a function that counts tokens for a batch of texts."""

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(count_tokens(batch.fill_null("").to_pylist()), pa.int64())

    def tokenizer(text: Column) -> Column:
        ship_package(SparkSession.active())
        return F.arrow_udf(count_batch_tokens, "bigint")(text)

    return tokenizer


def file_tokenizer(path: str) -> Tokenizer:
    """A model's own tokenizer, from a `tokenizer.json` file that every executor can open."""
    return python_tokenizer(LazyWorkerModel(partial(_load_counter, path)))


def _load_counter(path: str) -> Callable[[list[str]], list[int]]:
    import tokenizers

    encoder = tokenizers.Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: [len(encoding) for encoding in encoder.encode_batch(texts)]
