"""The file through which a trainer finds a dataset: `manifest.json`, always at the same path.

    {"instruction": "Rate each company.", "splits": {"train": ["version=…/part-00000….json", …]}}

Each split lists its JSON Lines files in order, relative to the manifest. Files are never changed
once they are listed, so a trainer that has read a manifest is not disturbed by the next release.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import broadcast_if_small
from tickertone.operators.ordering import with_row_index
from tickertone.operators.reduce import union_all
from tickertone.sources.files import Folder

MANIFEST_FILE = "manifest.json"


def write_manifest(
    dataset: Folder, splits: Mapping[str, Folder], instruction: str | None
) -> None:
    """Write a manifest listing each split's files. Split folders must be inside `dataset`."""
    root = dataset.path.rstrip("/") + "/"
    files = {
        name: [part.path.removeprefix(root) for part in folder.children("part-*")]
        for name, folder in splits.items()
    }
    dataset.update_json(MANIFEST_FILE, {"instruction": instruction, "splits": files})


def read_from_manifest(dataset: Folder, schema: str) -> DataFrame:
    """Read the files listed in the manifest, adding `split_name` and a zero-based `line_no`."""
    splits = dataset.read_json(MANIFEST_FILE)["splits"].items()
    return union_all(
        *(_read_split(dataset, name, files, schema) for name, files in splits)
    )


def _read_split(
    dataset: Folder, split_name: str, paths: list[str], schema: str
) -> DataFrame:
    spark = dataset.spark
    files = [dataset / path for path in paths]
    indexed_files = [(file.name, index) for index, file in enumerate(files)]
    file_order = broadcast_if_small(
        spark.createDataFrame(indexed_files, "file_name string, n int"), len(files)
    )
    records = spark.read.schema(schema).json(
        [file.path for file in files], mode="FAILFAST"
    )
    line_id = F.monotonically_increasing_id().alias("line")
    with_metadata = records.select(
        "*", "_metadata.file_name", "_metadata.file_block_start", line_id
    )
    lines = with_row_index(
        with_metadata.join(file_order, "file_name"), ["n", "file_block_start", "line"]
    )
    position_columns = F.lit(split_name).alias("split_name"), F.col("position").alias(
        "line_no"
    )
    return lines.select(*position_columns, *records.columns)
