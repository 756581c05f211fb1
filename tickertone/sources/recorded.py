"""Replay of recorded provider responses, for running the polling jobs offline."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import pyarrow.dataset
from pyspark.sql import DataFrame

from tickertone.models.interfaces import LazyWorkerModel
from tickertone.sources.files import Folder

ROWS_PER_FILE = 20_000

Fetcher = Callable[[str], list[dict[str, Any]]]


def build_recorded_fetcher(
    responses: DataFrame, folder: Folder, field_names: Mapping[str, str] | None = None
) -> Fetcher:
    """Build a fetcher that returns a ticker's rows from `responses`, or raises if there are none.

    To mimic a provider, it omits null fields and renames columns using `field_names`. The rows are
    written to a new folder, sorted by ticker so that each lookup can skip most of the data.
    """
    records = responses.drop("poll_seq", "fetched_at").withColumnsRenamed(
        dict(field_names or {})
    )
    sorted_records = records.orderBy("ticker", *records.drop("ticker").columns)
    sorted_records.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder.path)
    return LazyWorkerModel(partial(_open_recordings, folder.uri))


def _open_recordings(uri: str) -> Fetcher:
    recordings = pyarrow.dataset.dataset(uri)

    def fetch(ticker: str) -> list[dict[str, Any]]:
        rows = recordings.to_table(filter=pyarrow.dataset.field("ticker") == ticker)
        if not rows:
            raise LookupError(f"nothing is recorded for {ticker}")
        records = rows.drop_columns("ticker").to_pylist()
        return [
            {name: x for name, x in record.items() if x is not None}
            for record in records
        ]

    return fetch
