"""Tests that tree-reduction BPE matches tiktoken and round-trips losslessly."""

import hashlib

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import create_df, values
from tickertone.llm import queries
from tickertone.llm.bpe import Vocabulary, parse_ranks
from tickertone.llm.chunks import SPLIT_PATTERN

CODEC = queries.load_byte_pair_codec()
RANKS = parse_ranks(CODEC.rank_file)
VOCABULARY = Vocabulary(RANKS)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
UNSPLIT_ENCODING = tiktoken.Encoding(
    "whole", pat_str=r"(?s).+", mergeable_ranks=RANKS, special_tokens={}
)

PIECES = [*"aeinst '0.-=\n\t\x1c  　é数\U0001f680", "ing", "the", "'ll", "  "]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=60).map("".join)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_tiktoken_and_round_trips(texts):
    ids = VOCABULARY.encode(pa.array(texts))
    assert ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert VOCABULARY.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=400)
@given(*[TEXTS.filter(bool)] * 3)
def test_join_is_associative_and_matches_encoding_of_concatenated_text(a, b, c):
    join, (x, y, z) = VOCABULARY.join, (
        VOCABULARY.reduce(text.encode()) for text in (a, b, c)
    )
    assert (
        join(join(x, y), z)
        == join(x, join(y, z))
        == tuple(UNSPLIT_ENCODING.encode_ordinary(a + b + c))
    )


def test_round_trip_query_returns_token_count_and_hashes_per_row(spark, tmp_path):
    long_texts = [
        generate_prose(1, 200_000),
        generate_prose(2, 3000).replace(" ", ""),
        "=" * 5001,
        " " * 5000 + "a",
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (3, "x"), (None, "no id")]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_count_and_hashes(text: str) -> tuple:
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        contents = " ".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    expected = [
        (doc_id, *compute_count_and_hashes(text or "")) for doc_id, text in rows
    ]
    actual = values(queries.bpe_round_trip(spark, str(tmp_path)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_encode_and_decode_work_independently(spark):
    encoded_df = CODEC.encode(create_documents_df(spark, [(1, "Größe \U0001f680")]))
    token_ids_df = encoded_df.union(
        create_df(spark, "doc_id long, ids array<int>", [(2, None), (3, [])])
    )
    assert values(CODEC.decode(token_ids_df)) == [
        (1, "Größe \U0001f680".encode()),
        (2, b""),
        (3, b""),
    ]
    assert CODEC.round_trip(create_documents_df(spark, [])).collect() == []
