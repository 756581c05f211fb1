"""JSON Lines datasets of chat examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.ordering import with_row_index
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable, SnapshotTable

EXAMPLE_RECORD_SCHEMA = "example_id bigint, text string"


def resolve_current_version(dataset: Folder) -> Folder:
    """Return the dataset's latest version folder, or the dataset folder if it is unversioned."""
    return _lines_table(dataset).versions.latest() or dataset


def read_lines(dataset: Folder, split_name: str) -> DataFrame:
    """Read a file or folder as `example_lines`, numbered from 0 in file and line order."""
    reader = dataset.spark.read.schema("raw_line string").option(
        "recursiveFileLookup", True
    )
    lines = reader.text(resolve_current_version(dataset).path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
        "raw_line",
    )
    numbered = with_row_index(
        lines, ["file_path", "file_block_start", "line"], "example_id"
    )
    return numbered.select(
        "example_id", F.lit(split_name).alias("split_name"), "raw_line"
    )


def replace_lines(
    lines: DataFrame, dataset: Folder, order: tuple[str, ...] = ("example_id",)
):
    """Replace a dataset with `raw_line` values sorted by `order`, preserving all JSON fields."""
    # In valid JSON, an unescaped line break can only be whitespace between tokens.
    single_line = F.translate("raw_line", "\r\n", "  ").alias("raw_line")
    _lines_table(dataset).replace(lines.orderBy(*order).select(single_line))


def append_examples(examples: DataFrame, dataset: Folder) -> AppendTable:
    """Append (`example_id`, `text`) records to a dataset, creating it if needed."""
    table = AppendTable(dataset, EXAMPLE_RECORD_SCHEMA, "json")
    table.append(examples)
    return table


def replace_examples(examples: DataFrame, dataset: Folder) -> SnapshotTable:
    """Replace a dataset with (`example_id`, `text`) records, sorted by `example_id`."""
    table = SnapshotTable(dataset, EXAMPLE_RECORD_SCHEMA, "json")
    table.replace(examples.orderBy("example_id"))
    return table


def _lines_table(dataset: Folder) -> SnapshotTable:
    return SnapshotTable(dataset, "raw_line string", "text")
