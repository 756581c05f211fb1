"""End-to-end pipeline tests on a synthetic corpus with content for every stage to remove."""

import hashlib

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import collect_concurrently, create_documents_df, generate_prose
from tests.support import create_df, explain_plan
from tickertone.llm.batches import SMALL_BATCHES
from tickertone.llm.tables import TABLE_SCHEMAS

FOOTER = generate_prose(900, 12)
ITEM = generate_prose(901, 40)
CLEAN_DOCS = {n: generate_prose(n, 150) for n in range(80)} | {
    80: generate_prose(80, 30_000)
}
WORDS = CLEAN_DOCS[3].split()
DIRTY_DOCS = {
    100: generate_prose(100).replace(" ", " | "),
    101: None,
    102: "",
    103: f"{generate_prose(103)}\n{FOOTER}",
    104: f"{generate_prose(104)}\n{FOOTER}!",
    105: CLEAN_DOCS[2],
    # A rewrapped duplicate that shares no lines with the original.
    106: "\n".join(" ".join(WORDS[start : start + 30]) for start in range(0, 150, 30)),
    107: f"{generate_prose(107)} {ITEM} {generate_prose(108)}",
}


def run_pipeline(
    spark,
    data_dir,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
):
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    for table, table_rows in {"labels": labels, "benchmark": benchmark_items}.items():
        create_df(spark, TABLE_SCHEMAS[table], table_rows).write.parquet(
            str(data_dir / f"{table}.parquet")
        )
    return corpus_pipeline.run(spark, str(data_dir))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [(doc_id, text, "en") for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()]
    edge_case_rows = [rows[5], (None, "without an id", None)]
    labels = [
        *((n, 1, 0) for n in range(30)),
        (100, 0, 0),
        (31, None, None),
        (None, 1, 0),
    ]
    full_dir, empty_dir = (tmp_path_factory.mktemp(name) for name in ("full", "empty"))
    return collect_concurrently(
        spark,
        full=lambda session: run_pipeline(
            session, full_dir, rows + edge_case_rows, labels, [(1, ITEM), (2, None)]
        ),
        empty=lambda session: run_pipeline(session, empty_dir, [], [], []),
    )


def test_applies_all_stages_and_preserves_clean_documents(results):
    other_retained_docs = {
        103: DIRTY_DOCS[103],
        104: generate_prose(104),
        None: "without an id",
    }
    expected_docs = [*(CLEAN_DOCS | other_retained_docs).items(), (5, CLEAN_DOCS[5])]
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_docs
    ]
    actual = [(row["doc_id"], row["decoded_sha256"]) for row in results["full"]]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in results["full"])


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.encode]
)
def test_memory_intensive_stages_use_small_arrow_batches(
    spark, tmp_path, monkeypatch, stage
):
    def create_writer_and_record_conf(df):
        if "InArrow" in explain_plan(df, "simple"):
            recorded_confs.append({key: spark.conf.get(key) for key in SMALL_BATCHES})
        return DataFrameWriter(df)

    docs_df = create_documents_df(spark, [(1, generate_prose(1, 1200), "en")])
    recorded_confs = []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, TABLE_SCHEMAS["labels"], [(1, 1, 0)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    monkeypatch.setattr(type(docs_df), "write", property(create_writer_and_record_conf))
    stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / "result"))
    assert recorded_confs and all(conf == SMALL_BATCHES for conf in recorded_confs)
