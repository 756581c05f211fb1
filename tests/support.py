"""Helpers for building inputs and comparing results."""

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.functions.chat import HEADER
from tickertone.schemas import TABLES
from tickertone.sources.files import Folder
from tickertone.sources.jsonl import resolve_current_version

START = datetime(2024, 10, 1, tzinfo=UTC)

# Disable AQE coalescing so small tables keep many partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Disable automatic broadcasts so small tables use shuffle joins, as large ones would.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    n_rows: int
    n_bytes: int


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-10-01 00:00 UTC."""
    return START + timedelta(**offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or an input table name."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_message(msg_id: int, text: str, timestamp: datetime = START) -> tuple:
    """Build a `post_messages` row."""
    return (
        msg_id,
        timestamp,
        json.dumps({"timestamp": int(timestamp.timestamp()), "text": text}).encode(),
    )


def make_news_row(
    uuid: str | None, poll_seq: int, ticker: str = "AAA", **overrides
) -> dict:
    """Build a `news_feed` row, with consecutive polls one hour apart."""
    poll_fields = {
        "poll_seq": poll_seq,
        "ticker": ticker,
        "fetched_at": at(hours=poll_seq),
    }
    return {**poll_fields, "uuid": uuid, "item_pos": 0, **overrides}


def make_signal_doc(signal_id: int, score: float = 0.0, **overrides) -> dict:
    """Build a `signal_docs` row."""
    post_fields = {
        "post_no": signal_id,
        "event_time": START,
        "indexed_at": START,
        "text": "",
    }
    return {
        **post_fields,
        "signal_id": signal_id,
        "llm_ticker": "AAA",
        "sentiment_score": score,
        **overrides,
    }


def make_header_example(text: str, sentiment: float) -> str:
    """Build a JSON line for an example file, with synthetic chat turns in the header format."""
    chat = f'{text}{HEADER.end_marker}{HEADER.opener}{{"sentiment":{sentiment}}}{HEADER.end_marker}'
    return json.dumps({"origin": "test", "text": chat})


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    data_type: str,
    inputs: Iterable,
) -> list:
    """Apply a column function to inputs of `data_type` and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(inputs))
    return [row[1] for row in sorted(df.select("place", func(df["value"])).collect())]


def read_dataset_lines(dataset: Folder) -> list[str]:
    """Read the lines of a JSON Lines dataset as a non-Spark consumer would."""
    files = sorted(Path(resolve_current_version(dataset).path).rglob("part-*"))
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_queries_concurrently(
    spark: SparkSession,
    queries: Mapping[str, tuple[Callable[[SparkSession, str], DataFrame], str]],
    conf: Mapping[str, str] | None = None,
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently on their data directories, each in its own session.

    Running them one at a time would leave cores idle.
    """

    def run_query(
        query: Callable[[SparkSession, str], DataFrame], data_dir: str
    ) -> pa.Table:
        session = spark.newSession()
        for key, value in (conf or {}).items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        # A new session registers itself as the default, which must not leak into later tests.
        for attr in ("_activeSession", "_instantiatedSession"):
            patch.setattr(SparkSession, attr, spark)
        return {name: pool.submit(run_query, *args) for name, args in queries.items()}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return _sorted_tuples(run_sql(data_dir, statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with 1e-9 float tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        _cast_timestamps_to_utc(actual).schema.types
        == _cast_timestamps_to_utc(expected).schema.types
    )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_tuples(actual), _sorted_tuples(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return explain_plan(df, "simple").partition("== Initial Plan ==")[0]


def get_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the query and return the write metrics for each shuffle."""
    df.collect()
    return list(_iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()))


def _iter_shuffle_metrics(node) -> Iterator[ShuffleMetrics]:
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffle_metrics(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffle_metrics(node.plan())
    elif name == "Exchange":
        write_metrics = (
            node.metrics().apply(f"shuffle{unit}Written")
            for unit in ("Records", "Bytes")
        )
        yield ShuffleMetrics(
            list(node.schema().names()), *(metric.value() for metric in write_metrics)
        )
    for index in range(children.size()):
        yield from _iter_shuffle_metrics(children.apply(index))


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = [
        (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(dtype) and dtype.tz
            else dtype
        )
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(
        *(column.to_pylist() for column in _cast_timestamps_to_utc(table).columns)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
