"""Detect credentials and distinguish copied examples from live secrets, entirely in the JVM.

A key from a tutorial appears under many owners, while a leaked key has a single owner no matter
how many of that owner's repositories contain it. Values are hashed as they are matched, so no
secret is shuffled, stored or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.joins import join_aggregate
from tickertone.staging import store_result


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches `lead` followed by `value`, leftmost first and without overlap.

    The reported span covers only the value, and values shorter than `min_chars` are dropped.
    Matches of a `certain` rule are always reported; others only if they are classified as live.
    """

    kind: str
    value: str
    lead: str = ""
    min_chars: int = 1
    certain: bool = True


# Credential patterns: assignments, cloud access keys, hex digests, tokens with a well-known
# provider prefix, and other long strings that mix digits with upper- and lowercase letters.
RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule(
        "provider",
        r"(?:gh[pousr]_|glpat-|xox[abp]-|sk_live_|AIza)[\w-]{20,}",
        certain=False,
    ),
    Rule(
        "opaque",
        r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{24})(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])"
        r"(?=[A-Z0-9]*+[a-z])[A-Za-z0-9]+",
        certain=False,
    ),
)

# Common placeholders used instead of a real value.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|12345678"
)
MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class SecretScan:
    """Finds candidate secrets using `rules` and classifies each value.

    The verdict is `example` if the value appears under more than `max_owners` owners, `placeholder`
    if it matches a known placeholder or has few distinct characters, and `live` otherwise.

    `owner` and `repository` are column names. Without a repository column, each distinct text of
    an owner counts as one repository. All null owners count as one owner, and null text is treated
    as empty. Rows with the same id and text count as one document, even if the id is null.
    """

    owner: str = "source"
    repository: str | None = None
    max_owners: int = 2
    rules: tuple[Rule, ...] = RULES

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return one row per matched span, with `start` and `end` offsets in code points.

        The columns are `doc_id`, `text_hash`, `kind`, `start`, `end`, `rule_no`, `value_sha256`,
        `n_repositories`, `n_owners` and `verdict`.
        """
        candidates = store_result(self._candidates(docs), "secret-candidates")
        value_counts = (
            candidates.select("value_sha256", "owner", "repository")
            .distinct()
            .groupBy("value_sha256", "owner")
            .count()
            .groupBy("value_sha256")
            .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
        )
        verdict = (
            F.when(F.col("n_owners") > self.max_owners, "example")
            .when(F.col("is_placeholder"), "placeholder")
            .otherwise("live")
        )
        is_certain = F.lit([rule.certain for rule in self.rules])[F.col("rule_no")]
        kind = F.lit([rule.kind for rule in self.rules])[F.col("rule_no")].alias("kind")
        span_cols = "doc_id", "text_hash", kind, "start", "end", "rule_no"
        return (
            join_aggregate(candidates, value_counts, ["value_sha256"])
            .select(*span_cols, *value_counts.columns, verdict.alias("verdict"))
            .filter(is_certain | (F.col("verdict") == "live"))
            .distinct()
        )

    def by_document(self, docs: DataFrame) -> DataFrame:
        """Return each input row's `doc_id` and `findings` array, sorted by start and then rule."""
        finding_cols = (
            "start",
            "rule_no",
            "kind",
            "end",
            "verdict",
            "n_repositories",
            "n_owners",
        )
        doc_findings = (
            self.findings(docs)
            .groupBy(F.struct("doc_id", "text_hash").alias("document"))
            .agg(F.sort_array(F.collect_list(F.struct(*finding_cols))).alias("found"))
        )
        doc_keys = docs.select(F.struct("doc_id", _text_hash()).alias("document"))
        return doc_keys.join(doc_findings, "document", "left").select(
            "document.doc_id", F.coalesce("found", F.array()).alias("findings")
        )

    def _candidates(self, docs: DataFrame) -> DataFrame:
        repository = F.col(self.repository) if self.repository else F.xxhash64("text")
        owner_cols = F.col(self.owner).alias("owner"), repository.alias("repository")
        matches = F.concat(
            *(
                _find_rule_matches(rule_no, rule)
                for rule_no, rule in enumerate(self.rules)
            )
        )
        matches_df = docs.select(
            "doc_id", _text_hash(), *owner_cols, F.inline(matches)
        ).distinct()
        window = Window.partitionBy(
            "doc_id", "text_hash", "owner", "repository", "rule_no"
        )
        cumulative_window = window.orderBy("match_no").rowsBetween(
            Window.unboundedPreceding, 0
        )
        min_chars = F.lit([rule.min_chars for rule in self.rules])[F.col("rule_no")]
        return (
            matches_df.withColumn("end", F.sum("advance").over(cumulative_window))
            .withColumn("start", F.col("end") - F.col("n_chars"))
            .filter(F.col("n_chars") >= min_chars)
            .drop("match_no", "advance", "n_chars")
        )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _find_rule_matches(rule_no: int, rule: Rule) -> Column:
    """Return a rule's matches in `text`. Each ends `advance` code points after the previous one.

    No SQL function returns the positions of all matches, so they are derived from the lengths of
    the matches and of the gaps between them.
    """
    pattern = rule.lead + rule.value

    def build_match_struct(match: Column, match_no: Column) -> Column:
        value = F.regexp_replace(match["found"], f"^{rule.lead}", "")
        has_few_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) < MIN_DISTINCT_CHARS
        )
        return F.struct(
            F.lit(rule_no).alias("rule_no"),
            match_no.alias("match_no"),
            (F.length(match["gap"]) + F.length(match["found"])).alias("advance"),
            F.length(value).alias("n_chars"),
            F.sha2(value, 256).alias("value_sha256"),
            (value.rlike(PLACEHOLDER_PATTERN) | has_few_distinct_chars).alias(
                "is_placeholder"
            ),
        )

    raw_matches = F.regexp_extract_all("text", F.lit(pattern), 0).alias("found")
    pairs = F.arrays_zip(F.split("text", pattern).alias("gap"), raw_matches)
    matches = F.transform(
        F.filter(pairs, lambda x: x["found"].isNotNull()), build_match_struct
    )
    return F.when(F.col("text").rlike(pattern), matches).otherwise(F.array())
