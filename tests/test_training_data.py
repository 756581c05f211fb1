"""Tests for labelling, distillation, packing and hard-negative mining. All data is synthetic."""

import json
import math

import pytest
import tokenizers

from tests.doubles import Spy, gloomy_model, obedient_teacher, unreachable
from tests.support import (
    NO_COALESCE_CONF,
    create_df,
    make_header_example,
    read_dataset_lines,
    collect_sql_rows,
    values,
)
from tickertone.functions.chat import CHATML, HEADER
from tickertone.jobs import datasets, teaching
from tickertone.models.stand_ins import WordListModel, WordListTeacher
from tickertone.models.tokens import file_tokenizer, python_tokenizer
from tickertone.operators.calls import CallPolicy
from tickertone.plans import distillation
from tickertone.plans.completions import Generator
from tickertone.queries import examples
from tickertone.session import overridden
from tickertone.sources.jsonl import read_lines
from tickertone.sources.manifests import read_from_manifest

UNLIMITED_POLICY = CallPolicy()

REPLIES = [
    (1, 0, None, "rate limit"),
    (2, 0, "[Augmented Text] <think>a</think>[]"),
    (3, 0, "[Augmented Text] better <think>b</think>[] <think>c"),
    (4, 1, "I cannot help with that."),
    (5, 99, "unknown text <think>a</think>[]"),
]


def create_corpus_df(spark, *texts: str | None):
    return create_df(
        spark, "corpus_texts", [(n, "train", text) for n, text in enumerate(texts)]
    )


def example_lines(spark, *lines: str, split_name: str = "valid"):
    return create_df(
        spark, "example_lines", [(n, split_name, line) for n, line in enumerate(lines)]
    )


def test_labelling_rerun_retries_only_failed_texts(spark, folder, tmp_path):
    teacher = Spy(WordListTeacher(), tmp_path)
    texts_df = create_corpus_df(spark, "$AAA wins", "no company")
    for _ in range(2):
        replies_df = teaching.label_texts(
            texts_df, teacher, folder / "replies", UNLIMITED_POLICY
        ).read()
    assert [turn["role"] for turns in teacher.noted() for turn in turns] == [
        "system",
        "user",
    ] * 3
    assert teacher.noted()[-1][1]["content"] == "Input: no company"
    assert teacher.noted("temperature") == [0.2] * 3
    pending_df = distillation.pending_texts(texts_df, replies_df).drop("text")
    assert values(pending_df) == [
        (1, 2, "call_failed", "ValueError: the text names no company")
    ]


def test_single_ticker_text_is_augmented_with_top_co_mentioned_ticker(spark, folder):
    texts_df = create_corpus_df(
        spark, "$AAA wins", "$ZZZ", "$AAA or $CCC", "$CCC or $AAA", "$AAA or $BBB", " "
    )
    replies_df = teaching.augment_texts(
        texts_df, obedient_teacher, folder, UNLIMITED_POLICY
    ).read()
    audit_df = distillation.augmentation_audit(texts_df, replies_df)
    assert values(audit_df, "text_id", "added_tickers") == list(
        enumerate(["CCC", "", "", "", ""])
    )
    assert set(values(audit_df, "outcome", "unrated_tickers")) == {("kept", "")}


@pytest.mark.parametrize(
    ("strict", "reply_id", "also_skipped"),
    [(False, 2, {}), (True, 3, {"empty_text": 1})],
)
def test_distillation_is_idempotent(spark, folder, strict, reply_id, also_skipped):
    texts_df = create_corpus_df(spark, "a", "b")
    replies_df = create_df(spark, "teacher_replies", REPLIES)
    for _ in range(2):
        distilled = teaching.distill(texts_df, replies_df, folder, strict=strict)
    assert distilled.n_processed == 4
    assert distilled.n_skipped == {"call_failed": 1, "no_think": 1, **also_skipped}
    assert [
        json.loads(line)["reply_id"] for line in read_dataset_lines(folder / "examples")
    ] == [reply_id]
    assert spark.read.parquet((folder / "skipped").path).count() == 2 + len(
        also_skipped
    )


def test_restarted_build_reuses_completed_stage(spark, folder):
    texts_df = create_corpus_df(spark, "a")
    teaching.distill(texts_df, create_df(spark, "teacher_replies", REPLIES), folder)
    wrong_schema_df = create_df(spark, "nothing int", [])
    packed = teaching.distill_and_pack(texts_df, wrong_schema_df, folder)
    assert values(packed.read(), "n_examples") == [(1,)]


def test_packing_tokenizes_each_text_once_and_quarantines_bad_lines(
    spark, folder, tmp_path
):
    lines_df = example_lines(
        spark, '{"text":"abc"}', '{"text":"cut', '{"text":"de"}', '{"text":"f"}'
    )
    count_characters = Spy(lambda texts: list(map(len, texts)), tmp_path)
    packed = datasets.pack(
        lines_df, folder, python_tokenizer(count_characters), max_tokens=5
    )
    assert (packed.n_examples, packed.n_blocks) == (3, 2)
    blocks = [
        json.loads(line)["text"] for line in read_dataset_lines(folder / "packed")
    ]
    assert blocks == ["abc\nde\n", "f\n"]
    manifest_rows = values(read_from_manifest(folder, "text string"), "line_no", "text")
    assert manifest_rows == list(enumerate(blocks))
    assert sorted(filter(None, sum(count_characters.noted(), []))) == ["abc", "de", "f"]
    quarantined_df = datasets.quarantine_table(folder).read()
    assert values(quarantined_df) == [(1, "valid", '{"text":"cut', "invalid_json")]


def test_strict_packing_fails_before_writing_output(spark, folder):
    lines_df = example_lines(spark, '{"text":"a"}', '{"text":1}', "")
    with pytest.raises(datasets.UnreadableLineError, match="line 1 of valid: no_text"):
        datasets.pack(lines_df, folder / "output", strict=True)
    assert not folder.contains("output")


def test_file_tokenizer_ignores_truncation_and_padding(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    texts_df = create_corpus_df(spark, "", "a,b", "word " * 9000)
    n_tokens = file_tokenizer(str(tmp_path / "tokenizer.json"))(texts_df["text"])
    assert values(texts_df.select(n_tokens)) == [(0,), (3,), (9000,)]


def test_mining_keeps_failed_lines_unchanged_and_in_order(spark, folder):
    lines = [make_header_example(f"text {n}", 0.25) for n in range(5)] + [
        "cut",
        '{"text":"no turn"}',
    ]
    predictions = [
        '{"sentiment":0.75}',
        '{"sentiment":0.875}',
        "not JSON",
        '{"sentiment":"0.25"}',
    ]
    replies_df = create_df(
        spark,
        "student_replies",
        [(n, 200, reply) for n, reply in enumerate(predictions)] * 2,
    )
    mined = datasets.mine(example_lines(spark, *lines), replies_df, folder)
    assert (mined.n_tested, mined.n_mined) == (4, 3)
    failures = values(mined.hard_negatives, "example_id", "failure")
    assert failures == [(1, "sentiment_error"), (2, "invalid_json"), (3, "bad_shape")]
    assert read_dataset_lines(folder / "hard_negatives") == lines[1:4]
    quarantined_df = datasets.quarantine_table(folder).read()
    assert values(quarantined_df, "example_id", "reason") == [
        (5, "invalid_json"),
        (6, "no_truth"),
    ]


def test_inference_runs_once_per_checkpoint_without_label_leakage(
    spark, folder, tmp_path
):
    model = Spy(WordListModel(), tmp_path)
    lines_df = example_lines(
        spark, make_header_example("$AAA wins", 0.125), '{"text":"no turn"}'
    )
    for iteration in (200, 200, 400):
        table = datasets.run_validation_inference(
            lines_df, Generator(model), folder / "replies", iteration
        )
    assert values(table.read(), "example_id", "iteration") == [(0, 200), (0, 400)]
    assert ["0.125" in prompt for prompt in model.noted()] == [False, False]


def test_mining_accepts_distilled_examples(spark, folder):
    texts_df = create_corpus_df(spark, "$AAA wins", "$DOOM weak weak weak")
    replies_df = teaching.label_texts(
        texts_df, WordListTeacher(), folder / "labels", UNLIMITED_POLICY
    ).read()
    lines_df = read_lines(
        teaching.distill(texts_df, replies_df, folder).dataset.folder, "valid"
    )
    predictions = datasets.run_validation_inference(
        lines_df, Generator(gloomy_model), folder / "answers"
    )
    mined = datasets.mine(lines_df, predictions.read(), folder)
    assert mined.n_tested == 2
    assert values(mined.hard_negatives, "dialect", "failure") == [
        ("chatml", "missing_ticker")
    ]


def test_inference_reruns_for_failed_calls_and_changed_prompts(spark, folder, tmp_path):
    model = Spy(WordListModel(), tmp_path)
    unchanged_line = make_header_example("flat", 0)
    runs = [(unreachable, "wins", 1), (model, "wins", 1), (model, "weak", -1)]
    for student, word, label in runs:
        lines_df = example_lines(
            spark, unchanged_line, make_header_example(f"{word} " * 4, label)
        )
        predictions = datasets.run_validation_inference(
            lines_df, Generator(student), folder / "answers"
        )
    assert (model.noted("max_tokens"), model.noted("temperature")) == (
        [150] * 3,
        [0] * 3,
    )
    mined = datasets.mine(lines_df, predictions.read(), folder)
    assert (mined.n_tested, mined.n_mined) == (2, 0)


def test_build_records_instruction_and_rejects_mismatch_on_rerun(spark, folder):
    inputs = (
        create_corpus_df(spark, "a"),
        create_df(spark, "teacher_replies", REPLIES),
        folder,
    )
    packed = teaching.distill_and_pack(*inputs, instruction="Be brief.")
    assert (
        packed.read().first().text.startswith("<|im_start|>system\nBe brief.<|im_end|>")
    )
    assert folder.read_json("manifest.json")["instruction"] == "Be brief."
    with pytest.raises(ValueError, match="Be brief"):
        teaching.distill_and_pack(*inputs)


def test_manifest_points_to_last_successful_release(spark, folder, tmp_path):
    def render_chat(dialect, *contents: str) -> str:
        return "".join(map(dialect.turn, ["system", "user", "assistant"], contents))

    regular_chats = [
        f"<|begin_of_text|>{render_chat(HEADER, 'old', f'${n} <', '\\')}"
        for n in range(50)
    ]
    irregular_chats = (
        render_chat(CHATML, "old", "asked"),
        render_chat(CHATML, "old", "a <| b", ""),
        regular_chats[0] + " ",
    )
    json_lines = [
        json.dumps({"text": text}) for text in [*regular_chats, *irregular_chats]
    ]
    lines_df = example_lines(spark, *json_lines, "cut", split_name="train")
    with overridden(spark, NO_COALESCE_CONF):
        for instruction in ("first", "second $1"):
            datasets.release(lines_df, folder, instruction)
    with pytest.raises(Exception, match="cut short"):
        datasets.release(
            lines_df.filter("raise_error('cut short') IS NULL"), folder, "third"
        )

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    file_contents = [
        (tmp_path / name).read_text() for name in manifest["splits"]["train"]
    ]
    released_texts = [
        json.loads(line)["text"]
        for content in file_contents
        for line in content.splitlines()
    ]
    assert manifest["instruction"] == "second $1"
    assert len(file_contents) > 4
    assert released_texts == [
        render_chat(CHATML, "second $1", f"${n} <", "\\") for n in range(50)
    ]
    reasons = values(datasets.quarantine_table(folder).read(), "reason")
    assert reasons == [("invalid_json",), *[("irregular",)] * 3]


def test_resplit_assigns_duplicates_to_same_split_and_ignores_ids(
    spark, data_dir, folder
):
    assignments = values(examples.split_train_valid(spark, data_dir))
    expected_ids = [
        row[0] for row in collect_sql_rows(data_dir, examples.COUNT_EXAMPLE_TOKENS_SQL)
    ]
    assert [example_id for example_id, _, _ in assignments] == expected_ids
    text_splits = {(text, split) for _, split, text in assignments}
    assert len(text_splits) == len(dict(text_splits)) < len(assignments)
    n_valid = sum(split == "valid" for _, split in text_splits)
    assert abs(n_valid - len(text_splits) / 6) <= 1 + 1.5 * math.sqrt(len(text_splits))

    renumbered_df = example_lines(
        spark, *(json.dumps({"text": text}) for text, _ in text_splits)
    )
    datasets.resplit(renumbered_df, folder)
    written_splits = {
        (json.loads(line)["text"], split)
        for split in ("train", "valid")
        for line in read_dataset_lines(folder / split)
    }
    assert written_splits == text_splits
