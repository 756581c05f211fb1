"""Intermediate tables, materialized in the shared folder so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickertone.session import (
    PACKAGE,
    overridden,
    new_scratch_folder,
    get_shared_folder,
)
from tickertone.sources.files import Folder

# Upstream shuffle files are no longer needed once a table is materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# By default Parquet checks buffer sizes every 100 to 10,000 rows, too rarely for megabyte rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Workspace:
    """A staging folder for one job's intermediate tables."""

    folder: Folder

    def store(self, df: DataFrame, **options: str | int) -> DataFrame:
        """Materialize `df` and read it back, truncating its lineage and giving it a known size."""
        path = (self.folder / uuid.uuid4().hex).path
        with overridden(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            df.write.options(**LARGE_ROW_PARQUET_OPTIONS, **options).parquet(
                path, compression="zstd"
            )
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_counted(
        self, df: DataFrame, where: Column | bool = True
    ) -> tuple[DataFrame, int]:
        """Like `store`, but also count the rows matching `where` during the write."""
        observation = Observation()
        stored = self.store(
            df.observe(observation, F.count_if(F.lit(where)).alias("n"))
        )
        return stored, observation.get["n"]


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on exit."""
    with (get_shared_folder(spark) / PACKAGE).temporary_child(label) as folder:
        yield Workspace(folder)


def store_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result that remains readable after the job's workspace is deleted."""
    return Workspace(new_scratch_folder(df.sparkSession, label)).store(df)


@contextmanager
def bucketed_result(
    spark: SparkSession, label: str, column: str, n_buckets: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `store_result`, but bucketed so that grouping by `column` needs no shuffle.

    Yields a function that appends rows and returns the updated table. Bucketing requires a catalog
    entry, which is dropped on exit. The files and DataFrames remain usable.
    """
    table_name = f"{PACKAGE}_{uuid.uuid4().hex}"
    path = new_scratch_folder(spark, label).uri

    def append(df: DataFrame) -> DataFrame:
        writer = df.write.bucketBy(n_buckets, column).options(
            **LARGE_ROW_PARQUET_OPTIONS
        )
        with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
            writer.saveAsTable(
                table_name, "parquet", "append", path=path, compression="zstd"
            )
        return spark.table(table_name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
