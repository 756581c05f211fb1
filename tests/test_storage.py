"""Tests for stored tables, input files and JSON Lines datasets."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import NO_COALESCE_CONF, at, create_df, read_dataset_lines, values
from tickertone.session import overridden
from tickertone.sources import jsonl
from tickertone.sources.files import Folder
from tickertone.sources.stored import (
    AppendTable,
    MergeOnReadTable,
    MergeTable,
    SnapshotTable,
    list_live_and_stale_folders,
)
from tickertone.sources.tables import read_as, split_into_loads

ROW_SCHEMA = "id bigint, name string"


def with_write_failure(df):
    return df.withColumn("name", F.raise_error("the write is cut short").cast("string"))


def test_append_is_idempotent_per_load_id(spark, folder):
    table = AppendTable(folder / "new" / "table", ROW_SCHEMA)
    df = create_df(spark, ROW_SCHEMA, [(1, "a")])
    assert values(table.read()) == []
    assert [table.append(df, load_id) for load_id in ("b_a", "a", "a")] == [
        True,
        True,
        False,
    ]
    assert values(table.read()) == [(1, "a")] * 2


def test_append_rejects_path_traversal_in_load_id(spark, folder):
    with pytest.raises(ValueError, match="load id"):
        AppendTable(folder, ROW_SCHEMA).append(
            create_df(spark, ROW_SCHEMA, []), "../other"
        )


def test_generated_ids_keep_increasing_after_empty_load(spark, folder):
    table = AppendTable(folder, ROW_SCHEMA)
    for names in ("aaa", "", "bb"):
        table.append_numbered(create_df(spark, "name string", zip(names)), "id")
    ids, names = zip(*values(table.read()))
    assert len(set(ids)) == 5
    assert "".join(names) == "aaabb"


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, folder):
    append_table = AppendTable(folder / "a", ROW_SCHEMA)
    snapshot_table = SnapshotTable(folder / "r", ROW_SCHEMA)
    merge_table = MergeTable(folder / "m", ROW_SCHEMA, slice_by=F.col("id"))
    old_df = create_df(spark, ROW_SCHEMA, [(1, "old")])
    new_df = create_df(spark, ROW_SCHEMA, [(1, "new")])
    for table, write in [
        (append_table, append_table.append),
        (snapshot_table, snapshot_table.replace),
        (merge_table, lambda df, load_id: merge_table.upsert(df, ["id"], load_id)),
    ]:
        write(old_df, "first")
        with pytest.raises(Exception, match="cut short"):
            write(with_write_failure(new_df), "second")
        assert values(table.read()) == [(1, "old")]
        write(new_df, "second")
        assert (1, "new") in values(table.read())


def test_append_runs_one_job_per_new_load_without_directory_listing(
    spark, folder, monkeypatch
):
    table = AppendTable(folder, ROW_SCHEMA)
    df = create_df(spark, "name string", [("a",)])
    for listing_method in ("children", "last_child"):
        monkeypatch.delattr(Folder, listing_method)
    spark_context = spark.sparkContext
    for i in range(12):
        spark_context.setJobGroup(f"numbered-{i}", "one load")
        table.append_numbered(df, "id", f"load-{i % 10}")
    spark_context.setLocalProperty("spark.jobGroup.id", None)
    job_ids = [
        spark_context.statusTracker().getJobIdsForGroup(f"numbered-{n}")
        for n in range(12)
    ]
    assert list(map(len, job_ids)) == [1] * 10 + [0] * 2
    assert len(set(values(table.read(), "id"))) == 10


def test_interrupt_before_rename_leaves_load_uncommitted(spark, folder, monkeypatch):
    table = AppendTable(folder, ROW_SCHEMA)
    df = create_df(spark, ROW_SCHEMA, [(1, "a")])
    original_move_to = Folder.move_to

    def interrupt_load_commit(source, target):
        if target.name.startswith("load="):
            raise KeyboardInterrupt
        original_move_to(source, target)

    table.append(df, "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", interrupt_load_commit)
        table.append(df, "second")
    load_ids = "third", "second", "first", "second"
    assert [table.append(df, load_id) for load_id in load_ids] == [
        True,
        True,
        False,
        False,
    ]


def test_compacted_loads_are_no_longer_read(spark, folder):
    table = MergeOnReadTable(folder, ROW_SCHEMA, slice_by=F.col("id") % 2)
    for row_id in range(7):
        table.append(create_df(spark, ROW_SCHEMA, [(row_id, "a")]))
        table.fold(min_loads=3)
    assert values(table.read(), "id") == list(zip(range(7)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2 + 1


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = MergeTable(folder, ROW_SCHEMA, slice_by=F.expr("id div 10"))
    table.upsert(create_df(spark, ROW_SCHEMA, [(1, "a"), (11, "b"), (12, "c")]), ["id"])
    files_before = set(table.read().inputFiles())
    table.upsert(create_df(spark, ROW_SCHEMA, [(11, "B"), (21, "d")]), ["id"])
    assert values(table.read()) == [(1, "a"), (11, "B"), (12, "c"), (21, "d")]
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"slice=0"}


def test_versions_with_live_partitions_are_not_listed_as_stale(spark, folder):
    table = MergeTable(folder, ROW_SCHEMA, slice_by=F.col("id"))
    for load_id, row in [("a", (1, "kept")), ("b", (2, "old")), ("c", (2, "new"))]:
        table.upsert(create_df(spark, ROW_SCHEMA, [row]), ["id"], load_id)
    live_folders, stale_folders = list_live_and_stale_folders(folder)
    assert values(
        spark.read.parquet(*(partition.path for partition in live_folders))
    ) == values(table.read())
    assert [version.name for version in stale_folders] == ["version=000000001_b"]


def test_merge_matches_keys_across_partitions(spark, folder):
    def get_min_id_per_name(df):
        return df.groupBy("name").agg(F.min("id").alias("id"))

    table = MergeTable(folder, ROW_SCHEMA, slice_by=F.col("id"))
    for load in ([(5, "a"), (6, "b")], [(2, "a"), (9, "b")], []):
        table.merge(
            create_df(spark, ROW_SCHEMA, load), get_min_id_per_name, find_by="name"
        )
    assert values(table.read()) == [(2, "a"), (6, "b")]


def test_split_assigns_each_row_to_exactly_one_load(spark):
    times = [None, *[at()] * 20, *(at(microseconds=n) for n in range(-5, 15))]
    df = create_df(spark, "id int, time timestamp", enumerate(times))
    loads = [values(load_df) for load_df in split_into_loads(df, "time", 4)]
    assert sorted(row for load in loads for row in load) == values(df)
    assert sum(any(time == at() for _, time in load) for load in loads) == 1


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("w.csv", "ticker,pos\nAAA,1\n"),
        ("w.jsonl", '{"pos":1,"ticker":"AAA","more":2}\n'),
    ],
)
def test_input_format_is_inferred_from_file_extension(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    assert values(read_as(spark, str(tmp_path / name), "watchlist")) == [("AAA", 1)]


def test_lines_are_numbered_in_file_order_regardless_of_input_splits(
    spark, folder, tmp_path
):
    lines = [f"line {n}" if n % 50 else "" for n in range(900)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.jsonl").write_text("\n".join(lines[100:]))
    with overridden(
        spark, {**NO_COALESCE_CONF, "spark.sql.files.maxPartitionBytes": "1000"}
    ):
        lines_df = jsonl.read_lines(folder, "train")
    assert values(lines_df, "example_id", "raw_line") == list(enumerate(lines))


def test_replace_examples_overwrites_dataset_with_ordered_json_lines(spark, folder):
    examples = [(n, f'"{n}"\r\n \U0001f680' if n else "") for n in range(100)]
    with overridden(spark, NO_COALESCE_CONF):
        jsonl.replace_examples(
            create_df(spark, jsonl.EXAMPLE_RECORD_SCHEMA, [(500, "gone")]), folder
        )
        jsonl.replace_examples(
            create_df(spark, jsonl.EXAMPLE_RECORD_SCHEMA, examples[::-1]), folder
        )
    assert [
        tuple(json.loads(line).values()) for line in read_dataset_lines(folder)
    ] == examples
    assert jsonl.read_lines(folder, "valid").count() == 100
