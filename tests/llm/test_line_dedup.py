"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from itertools import permutations

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_concurrently,
    create_documents_df,
    mutate_text,
    is_similar,
    generate_prose,
    brute_force_components,
)
from tests.support import create_df, explain_plan, values
from tickertone.llm.line_dedup import LineDedup, _link_small_groups, _lookup_line_texts
from tickertone.staging import Workspace

FOOTER = "Made-up footer: all rights reserved."
LONG = generate_prose(1, 40_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, f"{generate_prose(2, 20)}\n\n{FOOTER}\n{FOOTER}"),
    *[(11, f"  {FOOTER.upper()}\r\n\n{generate_prose(3, 20)}\n")] * 2,
    (12, f"{FOOTER}\n"),
    (None, FOOTER),
    (13, LONG),
    (14, f"{mutate_text(LONG, 0, 300)}\nits own line"),
]

# Variants on both sides of the similarity threshold, many of which are only linked transitively.
VARIANTS = [
    mutate_text(generate_prose(seed % 3, 22), seed, 1 + seed % 4) for seed in range(450)
]
VARIANT_ROWS = [(n, "\n".join(VARIANTS[3 * n : 3 * n + 3])) for n in range(150)]

# Synthetic separators and spam: long lines with few distinct shingles, some paired with a
# non-repeating line.
REPEAT_UNITS = ["-", "=", "|---", "é—", "spam ", "Buy cheap pills now. "]
REPETITIVE_LINES = [
    *(unit * n for unit in REPEAT_UNITS for n in (30, 31, 79, 80, 5000)),
    *(
        f"{generate_prose(seed, 30)} " * n
        for seed in range(20)
        for n in (1, 2 + 3 * seed)
    ),
]

# Synthetic lines whose common prefixes and suffixes are empty, overlap, are shorter than a shingle
# or recur mid-line.
SENTENCE = generate_prose(4, 12)
SHARED_AFFIX_LINES = [
    *("abcdefghij"[:n] for n in (1, 7, 8, 9)),
    *(unit * n for unit in ("ab", "😀é ") for n in (2, 4, 5, 40)),
    *(f"{SENTENCE}{middle}{SENTENCE}" for middle in ("", "😀", "😁", SENTENCE[9:30])),
    *(
        SENTENCE,
        SENTENCE.upper(),
        SENTENCE[3:],
        SENTENCE[:-3],
        SENTENCE[-5:],
        f"a\r{SENTENCE}",
    ),
]

# Makes nearly every similar pair an LSH candidate, at the cost of many false positives.
WIDE_BANDING = LineDedup(bands=16, rows_per_band=2)


def shingles(line: str) -> set[str]:
    return {line.lower()[start : start + 8] for start in range(max(len(line) - 7, 1))}


def make_borderline_pair(seed: int) -> tuple[str, str]:
    line = variant = generate_prose(seed, 12 + seed % 80)
    for step in range(99):
        candidate = mutate_text(variant, 1000 * seed + step, 1)
        if not is_similar(shingles(line), shingles(candidate), 80):
            break
        variant = candidate
    return line, variant


@pytest.fixture(scope="module")
def plans() -> list[str]:
    return []


@pytest.fixture(scope="module")
def results(spark, plans):
    def record_plan_and_store(workspace, df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_store(workspace, df)

    original_store = Workspace.store
    borderline_rows = [(n, "\n".join(make_borderline_pair(n))) for n in range(500)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Workspace, "store", record_plan_and_store)
        return collect_concurrently(
            spark,
            odd=lambda session: LineDedup().apply(
                create_documents_df(session, EDGE_CASE_ROWS)
            ),
            variants=lambda session: WIDE_BANDING.redundant_lines(
                create_documents_df(session, VARIANT_ROWS)
            ),
            near=lambda session: LineDedup().redundant_lines(
                create_documents_df(session, borderline_rows)
            ),
            repetitive=lambda session: LineDedup().redundant_lines(
                create_documents_df(session, enumerate(REPETITIVE_LINES))
            ),
            empty=lambda session: LineDedup().apply(create_documents_df(session, [])),
        )


def test_keeps_first_line_of_each_connected_component(results):
    shingle_sets = {
        divmod(index, 3): shingles(line) for index, line in enumerate(VARIANTS)
    }
    roots = brute_force_components(
        shingle_sets, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], 80)
    )
    assert 50 < len(set(roots.values())) < 400
    assert {
        (row["doc_id"], row["line_no"]): (row["kept_doc_id"], row["kept_line_no"])
        for row in results["variants"]
    } == {position: root for position, root in roots.items() if position != root}


def test_default_banding_has_high_recall_at_threshold(results):
    assert all(row["kept_doc_id"] == row["doc_id"] for row in results["near"])
    assert len(results["near"]) >= 0.97 * 500


def test_default_banding_finds_near_duplicates_of_repetitive_lines(results):
    shingle_sets = [shingles(line.strip()) for line in REPETITIVE_LINES]
    roots = brute_force_components(
        range(len(shingle_sets)),
        lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], 80),
    )
    assert len(set(roots.values())) == len(REPEAT_UNITS) + 20
    actual = {row["doc_id"]: row["kept_doc_id"] for row in results["repetitive"]}
    assert actual == {line: root for line, root in roots.items() if line != root}


def test_handles_edge_cases_and_empty_input(results):
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{generate_prose(2, 20)}\n\n{FOOTER}"),
        *[(11, f"\n{generate_prose(3, 20)}\n")] * 2,
        (None, FOOTER),
        (13, LONG),
        (14, "its own line"),
    ]
    actual = [(row["doc_id"], row["text"]) for row in results["odd"]]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert results["empty"] == []


def test_preserves_extra_columns_and_updates_n_chars(results):
    assert {row[name] for row in results["odd"] for name in CONFLICTING_COLUMNS} == {
        "extra"
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in results["odd"] if row["text"]
    )


def test_line_lookup_does_not_shuffle_documents(spark):
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "concat('same', chr(10), id) AS text"
    )
    keys_df = spark.range(7, 9).selectExpr("id AS doc_id", "xxhash64(string(id)) AS id")
    lines_df = _lookup_line_texts(docs_df, keys_df)
    exchanges = re.findall(r"\) Exchange\nInput.*", explain_plan(lines_df))
    assert exchanges and "text#" not in "".join(exchanges)
    assert sorted(row.line for row in lines_df.collect()) == ["7", "8"]


def test_scans_documents_three_times(spark, monkeypatch):
    def record_plan_and_store(workspace, df):
        recorded_plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_store(workspace, df)

    original_store = Workspace.store
    recorded_plans = []
    monkeypatch.setattr(Workspace, "store", record_plan_and_store)
    rows = [(1, f"{FOOTER}\n{'-' * 9000}"), (2, f"{'-' * 9000}\n{FOOTER}\n{FOOTER}!")]
    duplicates_df = LineDedup().redundant_lines(create_documents_df(spark, rows))
    assert values(duplicates_df, "doc_id", "line_no", "kept_line_no") == [
        (2, 0, 1),
        (2, 1, 0),
        (2, 2, 0),
    ]
    assert "".join(recorded_plans).count("posexplode(split(text") == 3


def test_shingle_differences_are_exact_with_shared_affixes(spark):
    shingle_sets = [shingles(line) for line in SHARED_AFFIX_LINES]
    pairs = list(permutations(range(len(shingle_sets)), 2))
    lines_df = create_df(spark, "id long, line string", enumerate(SHARED_AFFIX_LINES))
    rows = (
        LineDedup()
        ._compared(create_df(spark, "a long, b long", pairs), lines_df)
        .collect()
    )
    assert len(rows) == len(pairs)
    for row in rows:
        a, b = shingle_sets[row.a], shingle_sets[row.b]
        actual = row["size"], len(row.added), len(row.lost), row.similar
        assert actual == (len(b), len(b - a), len(a - b), is_similar(a, b, 80))


def test_distinct_pieces_cover_all_shingles_with_few_duplicates(spark):
    lines_df = create_df(
        spark,
        "id long, line string",
        enumerate([*REPETITIVE_LINES, *SHARED_AFFIX_LINES]),
    )
    for line, pieces in lines_df.select(
        "line", LineDedup()._distinct_pieces("line")
    ).collect():
        assert set().union(*map(shingles, pieces)) == shingles(line)
        assert len(pieces) <= len(shingles(line)) + 1


def test_small_groups_link_only_when_shingle_differences_overlap_enough(spark):
    schema = "a long, id long, root long, need double, elements array<long>"
    rows = [
        (1, 10, 10, 1.5, [1, 2, 3, 4]),
        (1, 11, 11, 1.5, [2, 3, 4]),
        (1, 12, 10, 1.0, [1, 2, 3, 4]),
        (1, 13, 13, 1.5, [3, 4, 5, 6]),
        (2, 14, 14, 1.5, [1, 2, 3, 4]),
    ]
    assert values(_link_small_groups(create_df(spark, schema, rows)), "a", "b") == [
        (10, 11),
        (12, 11),
    ]


def test_sketch_plan_has_no_interpreted_lambda_functions(results, plans):
    sketch_plan = next(plan for plan in plans if "n_empty" in plan)
    assert "posexplode" in sketch_plan and "lambdafunction" not in sketch_plan


def test_plans_have_no_python_udfs(results, plans):
    assert plans and not re.search("Python|Pandas|Arrow", "".join(plans))
