"""End-to-end tests of CLI commands chained through their output files. All data is synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import (
    at,
    make_signal_doc,
    create_df,
    make_header_example,
    read_dataset_lines,
    make_message,
    values,
)
from tickertone import cli

STUB_BACKEND_ARGS = [
    f"--conf=spark.tickertone.{role}=stand-in"
    for role in ("scorer", "model", "teacher")
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command with `~` expanded to `tmp_path` and return its JSON report or raw stdout."""

    def run_command(command_line: str):
        cli.main(
            [*command_line.replace("~", str(tmp_path)).split(), *STUB_BACKEND_ARGS]
        )
        output = capsys.readouterr().out
        return json.loads(output) if output.startswith("{") else output

    yield run_command
    for option in STUB_BACKEND_ARGS:
        spark.conf.unset(option.split("=")[1])


@pytest.fixture
def table(spark, tmp_path):
    """Read a Parquet table under `tmp_path`, writing it first if rows are given."""

    def read_table(name: str, rows: list | None = None):
        if rows is not None:
            create_df(spark, name, rows).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    return read_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.partition("\n")[0] in capsys.readouterr().out


def test_default_query_is_daily_sentiment(run, data_root):
    assert "mean_score" in run(f"query --data {data_root / 'sf0.001'}")
    with pytest.raises(SystemExit, match="no query"):
        run("query --data ~ --name missing")


def test_strict_check_reports_invalid_line(run, tmp_path):
    (tmp_path / "examples.jsonl").write_text('{"text":"fine"}\n{"text":"cut\n')
    with pytest.raises(SystemExit, match="line 1 of .*examples.jsonl: invalid_json"):
        run("check-examples --examples ~/examples.jsonl --output ~/checked --strict")


def test_post_without_scoring_call_is_flagged(run, table):
    table(
        "post_messages", [make_message(1, "$AAA"), make_message(2, "$AAA", at(hours=1))]
    )
    table("service_responses", [(2, at(hours=1), 5, 200)])
    input_args = "--topic ~/post_messages --calls ~/service_responses --start earliest"
    run(f"watch-scoring {input_args} --output ~/flags --checkpoint ~/c --every 0")
    assert values(table("flags"), "msg_id", "reason") == [(1, "no_call")]


def test_news_pipeline_runs_from_providers_to_views(run, table, tmp_path):
    (tmp_path / "watch.csv").write_text("ticker,pos\nAAA,0\nDOWN,1\nBBB,2\n")
    fetch_args = "--news-fetcher tests.doubles:list_news --price-fetcher tests.doubles:list_prices"
    input_args = (
        "--feed ~/in/news_feed --prices ~/in/price_bars --watchlist ~/watch.csv"
    )
    for ingest_command in (
        "ingest",
        "stream-ingest --checkpoint ~/ingesting --every 0",
    ):
        run(f"poll --watchlist ~/watch.csv {fetch_args} --landing ~/in --every 0")
        run(f"{ingest_command} {input_args} --topic ~/topic --outbox ~/outbox")
    run(
        "stream-index --topic ~/topic --index ~/index --checkpoint ~/c --start earliest --every 0"
    )
    assert values(table("index"), "text", "sentiment_score") == [
        ("$AAA - beats | Current Market Context: Up 2.50% today", 0.25),
        ("$AAA - weak | Current Market Context: Up 2.50% today", -0.25),
        ("$BBB - beats | Current Market Context: Trend unavailable", 0.25),
    ]

    view_args = "--docs ~/index --watchlist ~/watch.csv --output ~/board --checkpoint ~/b --every 0"
    run(f"stream-view --view latest {view_args}")
    assert values(table("board"), "ticker", "n_signals") == [("AAA", 2), ("BBB", 1)]
    run(
        "merge --kind clean-index --load ~/index --load-id a --table ~/clean --output ~/exported"
    )
    assert table("exported").count() == 3

    run(f"news-to-sentiment {input_args} --work ~/work --output ~/days")
    assert values(table("days").groupBy().sum("n_posts", "n_up")) == [(3, 2)]


def test_stream_outcomes_records_every_message_published_by_poll(run, table, tmp_path):
    (tmp_path / "watch.csv").write_text("ticker,pos\nAAA,0\n")
    fetch_args = "--news-fetcher tests.doubles:list_news --price-fetcher tests.doubles:list_prices"
    run(
        f"poll --watchlist ~/watch.csv {fetch_args} --landing ~/in --topic ~/topic --every 0"
    )
    output_args = "--index ~/index --output ~/ledger --checkpoint ~/c"
    run(f"stream-outcomes --topic ~/topic {output_args} --start earliest --every 0")
    run("compact-index --index ~/index")
    assert values(table("ledger"), "outcome") == [("answered",)] * 2
    assert values(table("index"), "chain_of_thought") == [("counted",)] * 2


def test_backfill_rebuilds_index_from_stored_replies(run, table):
    table("post_messages", [make_message(1, "$AAA beats $BBB")])
    args = "--messages ~/post_messages"
    run(f"score {args} --index ~/scored --work ~/work")
    run(
        f"backfill {args} --replies ~/work/model_replies --index ~/rebuilt --quarantine ~/bad"
    )
    rebuilt, scored = (
        table(name).drop("indexed_at", "load") for name in ("rebuilt", "scored")
    )
    assert values(rebuilt) == values(scored) != []


def test_views_and_merge_tables_reflect_index(run, table):
    table(
        "signal_docs",
        [
            make_signal_doc(1, 0.5),
            make_signal_doc(2, 0.0, llm_ticker="ERROR", text="$BBB"),
        ],
    )
    run(
        "stream-view --view windows --docs ~/signal_docs --output ~/v --checkpoint ~/c --every 0"
    )
    run("windows --table ~/v --output ~/view")
    assert values(table("view"), "ticker", "mean_score") == [("AAA", 0.5)]
    assert "ERROR" in run(
        "merge --kind index-copy --load ~/signal_docs --load-id a --table ~/copy"
    )
    assert "ERROR" not in run("repair --table ~/copy")
    assert [len(paths) for paths in run("files --table ~/copy").values()] == [1, 0]


def test_builds_packed_training_file_from_corpus(run, table):
    table(
        "corpus_texts", [(n, "train", f"$AAA wins {n}" if n else "") for n in range(40)]
    )
    args = "--corpus ~/corpus_texts --replies ~/replies"
    label_report = run("label --corpus ~/corpus_texts --first 31 --output ~/replies")
    assert label_report == {"replies": 31, "failed": 1}
    assert run(f"distill {args} --output ~/a") == {
        "processed": 31,
        "skipped": {"call_failed": 1},
    }
    assert run("check-examples --examples ~/a/examples --output ~/b") == {
        "quarantined": 0
    }
    split_sizes = run("resplit --examples ~/a/examples --output ~/c")
    assert split_sizes["train"] + split_sizes["valid"] == 30
    release_report = run(
        "release --train ~/c/train --valid ~/c/valid --output ~/r --instruction Rate."
    )
    assert (
        json.loads(Path(release_report["manifest"]).read_text())["instruction"]
        == "Rate."
    )
    pack_report = run("pack --train ~/c/train --output ~/d --max-tokens 50 --strict")
    assert 1 < pack_report["blocks"] < pack_report["examples"] == split_sizes["train"]
    assert any(
        Path(run(f"distill-and-pack {args} --output ~/e")["packed"]).glob("*.json")
    )


def test_reinject_moves_hard_negatives_to_training_set(run, folder, tmp_path):
    existing, easy, hard = (
        make_header_example("$AAA wins", label) for label in (1.0, 0.25, -1.0)
    )
    (tmp_path / "train.jsonl").write_text(f"{existing}\n{existing}\n")
    (tmp_path / "valid.jsonl").write_text(f"{easy}\n{hard}\n")
    assert run("mine --valid ~/valid.jsonl --output ~/mined") == {
        "tested": 2,
        "mined": 1,
    }
    input_args = (
        "--train ~/train.jsonl --valid ~/valid.jsonl --replies ~/mined/student_replies"
    )
    for _ in range(2):
        assert run(f"reinject {input_args} --output ~/next") == {"moved": 1}
    assert read_dataset_lines(folder / "next" / "train") == [existing, existing, hard]
    assert read_dataset_lines(folder / "next" / "valid") == [easy]


def test_trained_student_model_scores_stream(run, table, data_root):
    sample = data_root / "sf0.01"
    input_args = f"--corpus {sample}/corpus_texts.parquet --replies {sample}/teacher_replies.parquet"
    assert (
        run(f"train-student {input_args} --model-folder ~/student")[
            "valid_mean_abs_error"
        ]
        < 0.5
    )
    table(
        "post_messages",
        [make_message(1, "$AAA beats, strong"), make_message(2, "$AAA misses, weak")],
    )
    stream_args = "--topic ~/post_messages --index ~/index --checkpoint ~/c --start earliest --every 0"
    run(f"stream-index {stream_args} --backend student --model-folder ~/student")
    (_, bullish), (_, bearish) = values(table("index"), "msg_id", "sentiment_score")
    assert bullish > 0 > bearish
