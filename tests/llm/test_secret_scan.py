"""Tests for the secret scanner against reference Python regexes. All credentials are fake."""

import hashlib
import re
from random import Random

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import explain_plan, values
from tickertone.llm import queries
from tickertone.llm.secret_scan import SecretScan

ASSIGNMENT_PATTERN = (
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
PIECES = [
    *[
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        "token=",
        "AKIA",
    ],
    *["MADEUP12", "0123456789abcdef", "short", " ", "\n", "\U0001f680", "é"],
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(1))
        for kind, (pattern, min_chars) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(PIECES, k=40)) for _ in range(1500)),
        f"{generate_prose(0, 100_000)} token={'ab' * 20_000} "
        + "secret: madeup-value " * 3000,
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21]), (None, texts[22])]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_summary(text: str) -> tuple:
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    def filter_base_spans(spans: str) -> str:
        return ",".join(
            span for span in spans.split(",") if span.startswith(tuple(REFERENCE_RULES))
        )

    scanned_df = queries.secret_ownership(spark, str(tmp_path))
    actual = [(*row[:5], filter_base_spans(row.spans)) for row in scanned_df.collect()]
    expected = [(doc_id, *build_expected_summary(text or "")) for doc_id, text in rows]
    assert all(sum(row[column] for row in expected) > 5 for column in (1, 2, 3))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not re.search("Python|Pandas|Arrow", explain_plan(scanned_df))


def test_spans_for_rule_boundary_cases(spark, tmp_path):
    expected = {
        "token=abcdefg": "",
        "\U0001f680APIKEY' : 'abcdefgh'": "assign:12:20",
        "to\u212aen=abcdefgh": "",
        "token=token=abcdefgh": "assign:6:20",
        "token:secret:abcdefgh": "",
        "AKIA" + "Z" * 11: "",
        "xAKIA" + "Z" * 12: "access:1:17",
        "0" * 31: "",
        "passwd=" + "0" * 32: "assign:7:39,hex:7:39",
    }
    create_documents_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = values(
        queries.secret_ownership(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected.values())
    ]


def test_ownership_distinguishes_copied_examples_from_live_credentials(spark):
    example_secret = "token=q8w7e6r5t4"
    leaked_secret = "token=z1x2c3v4b5"
    rows = [
        *(
            (n, f"{n}: {example_secret} MadeUpOpaqueValue0011223344", "en", f"owner{n}")
            for n in range(3)
        ),
        *((n, f"{n}: {leaked_secret}", "en", "owner0") for n in range(10, 60)),
        (60, "password: your-password-here", "en", None),
        (61, "MadeUpOpaqueValue9988776655", "en", None),
    ]
    findings_df = SecretScan().findings(create_documents_df(spark, rows))
    counts_df = findings_df.groupBy(
        "kind", "verdict", "n_owners", "n_repositories"
    ).count()
    assert values(counts_df) == [
        ("assign", "example", 3, 3, 3),
        ("assign", "live", 1, 50, 50),
        ("assign", "placeholder", 1, 1, 1),
        ("opaque", "live", 1, 1, 1),
    ]
    assert "z1x2c3v4b5" not in repr(findings_df.collect())


def test_supports_custom_repository_column_and_empty_input(spark):
    rows = [
        (n, f"{n} token=z1x2c3v4b5", f"repository{n % 2}", "owner") for n in range(9)
    ]
    scanner = SecretScan(repository="lang")
    assert set(
        values(scanner.findings(create_documents_df(spark, rows)), "n_repositories")
    ) == {(2,)}
    assert scanner.by_document(create_documents_df(spark, [])).collect() == []
