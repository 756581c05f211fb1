"""Read-only commands for querying and inspecting data."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.queries import catalog
from tickertone.sources.files import Folder
from tickertone.sources.stored import list_live_and_stale_folders


def query(
    spark: SparkSession,
    data: str,
    name: str = "daily_sentiment_from_topic",
    output: str | None = None,
) -> None:
    """Run a predefined query, and show its result or write it as Parquet."""
    queries = catalog()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; `tickertone query --help` lists them"
        )
    write_or_show(queries[name].run(spark, data), output)


def files(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """List a versioned table's current folders and the superseded ones that can be deleted."""
    current, superseded = list_live_and_stale_folders(Folder(spark, table))
    return {
        "current": [f.path for f in current],
        "superseded": [f.path for f in superseded],
    }


def format_query_list() -> str:
    lines = (f"  {name}\n      {entry.purpose}" for name, entry in catalog().items())
    return "\n".join(["queries:", *lines])


def write_or_show(result_df: DataFrame, output: str | None) -> None:
    """Write a result to a new Parquet folder, or show its first rows if no output is given."""
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)
