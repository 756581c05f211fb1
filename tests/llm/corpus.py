"""Synthetic text, edge-case documents and reference implementations shared by operator tests."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, run_queries_concurrently
from tickertone.llm.tables import TABLE_SCHEMAS

SYLLABLES = {
    "en": "th er ing ou ble an re st ly ed wh sh".split(),
    "de": "ung sch keit ein ö ß ge ach pf zu ü lich".split(),
    "ru": "ст но ова ль при ен ко ще ть ий за мы".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a".split(),
    "de": "der die und das von".split(),
    "ru": "и в не на что".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id a b row line lines root size count key shard slot position unwanted digest text_hash "
    "model keep score rank ids start owner length block removed_lines"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00    \U0001f680́ İß\u0085 ",
    "数据没有空格也没有换行" * 3,
    "it's  they'll   <|endoftext|>\n\n 12,345.6 ",
]


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng, words = Random(seed), []
    for position in range(n_words):
        if rng.random() < 0.35:
            word = rng.choice(FUNCTION_WORDS[lang])
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        is_sentence_start = not position or words[-1].endswith(".")
        punctuation = rng.choices(["", ",", "."], [16, 1, 2])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
    return " ".join(words)


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` random word replacements or deletions."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["so"], [f"word{rng.randrange(9)}"]]
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition `documents` DataFrame with extra columns to test name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return (
        create_df(spark, TABLE_SCHEMAS["documents"], rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


def collect_concurrently(
    spark: SparkSession, **jobs: Callable[[SparkSession], DataFrame]
) -> dict[str, list]:
    """Run the jobs concurrently and return their rows keyed by job name."""
    runs = {
        name: (lambda session, _, job=job: job(session), "")
        for name, job in jobs.items()
    }
    futures = run_queries_concurrently(
        spark, runs, {"spark.sql.shuffle.partitions": "2"}
    )
    return {name: future.result().to_pylist() for name, future in futures.items()}


def brute_force_components[Node: Hashable](
    nodes: Iterable[Node], has_edge: Callable[[Node, Node], bool]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)
