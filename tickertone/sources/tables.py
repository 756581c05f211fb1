"""Readers that load the input tables with their declared schemas."""

from itertools import pairwise
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tickertone.schemas import TABLES
from tickertone.sources.files import Folder

_FORMAT_BY_SUFFIX = {".csv": "csv", ".json": "json", ".jsonl": "json", ".orc": "orc"}


def read_as(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a file or folder using the schema of the input table `table`.

    The format is Parquet unless the path ends in `.orc`, `.json`, `.jsonl` or `.csv`. A record that
    does not match the schema fails the job.
    """
    schema = StructType.fromDDL(TABLES[table])
    file_format = _FORMAT_BY_SUFFIX.get(PurePosixPath(path).suffix, "parquet")
    reader = spark.read.schema(schema).format(file_format).option("mode", "FAILFAST")
    if file_format == "csv":
        reader = reader.options(
            header=True, enforceSchema=False, multiLine=True, escape='"'
        )
    df = reader.load(path)
    return df if df.columns == schema.names else df.select(schema.names)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return read_as(spark, f"{data_dir}/{table}.parquet", table)


def read_table_stream(folder: Folder, table: str) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the schema of `table`."""
    folder.create()
    reader = folder.spark.readStream.schema(TABLES[table])
    return reader.parquet(folder.path, recursiveFileLookup=True)


def split_into_loads(df: DataFrame, column: str, n_loads: int = 3) -> list[DataFrame]:
    """Split `df` into consecutive, similarly sized loads by an integer or timestamp column.

    Each row belongs to exactly one load. Equal values share a load, and nulls go to the first.
    """
    if n_loads == 1:
        return [df]
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    value = F.col(column)

    def is_above(boundary: int) -> Column:
        literal = (
            F.timestamp_micros(F.lit(boundary)) if is_timestamp else F.lit(boundary)
        )
        return value.isNotNull() & (value > literal)

    fractions = [i / n_loads for i in range(n_loads)]
    quantiles = F.percentile_approx(
        F.unix_micros(value) if is_timestamp else value, fractions, 100
    )
    boundaries = (df.agg(quantiles).first()[0] or [0] * n_loads)[1:]
    predicates = [F.lit(True), *map(is_above, boundaries), F.lit(False)]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(predicates)
    ]
