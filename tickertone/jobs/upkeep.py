"""Stored tables maintained by merging incremental loads.

`apply` takes a load and its id. It skips ids that were already applied, so an interrupted job can
safely be rerun, and a failure during a merge leaves the previous table version intact.
Loads may also overlap: rows are identified by the `KEY` columns and counted only once.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.market import is_valid_price
from tickertone.functions.numbers import floor_div
from tickertone.functions.times import utc_day, week_number
from tickertone.functions.verdicts import is_placeholder_ticker
from tickertone.models.interfaces import Scorer
from tickertone.models.settings import SCORER_POLICY
from tickertone.operators.calls import CallPolicy, process_in_batches
from tickertone.plans import dashboard, incremental, news, prices, scoring
from tickertone.sources.commits import parse_load_id
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable, MergeTable

IDS_PER_SLICE = 100_000_000

_DOCUMENT_KEY = ("indexed_at", "signal_id")


class DailyCloses:
    """One close per ticker and date, updated by later fetches. Invalid bars are quarantined."""

    KEY = ("poll_seq", "ticker", "trade_date")

    def __init__(self, folder: Folder):
        self.table = MergeTable(
            folder / "closes",
            "ticker string, trade_date date, close_price double, poll_seq bigint,"
            " fetched_at timestamp",
            slice_by=week_number("trade_date"),
        )
        self.invalid_bars = AppendTable(folder / "invalid_bars", schemas.PRICE_BARS)

    def apply(self, bars: DataFrame, load_id: str) -> None:
        """Merge a load of price bars. Loads may arrive in any order."""
        is_valid = is_valid_price("close_price")
        self.invalid_bars.append_missing(
            bars.filter(~is_valid), *self.KEY, load_id=load_id
        )
        self.table.merge(bars.filter(is_valid), prices.daily_closes, load_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SeenArticles:
    """A registry of article ids, tracking when, how often and under which tickers each appeared.

    The table is partitioned by first-seen week, so a load rewrites only the partitions that
    contain its articles.
    """

    KEY = tuple(news.FEED_ITEM_KEY)

    def __init__(self, folder: Folder):
        self.table = MergeTable(
            folder / "register",
            """
            uuid string, first_seen timestamp, last_seen timestamp, n_sightings bigint,
            tickers array<string>,
            latest struct<poll_seq: bigint, ticker: string, item_pos: int, title: string>
            """,
            slice_by=week_number(utc_day("first_seen")),
        )
        self.counted = AppendTable(
            folder / "counted",
            "poll_seq bigint, ticker string, item_pos int, fetched_at timestamp, uuid string,"
            " title string",
        )

    def apply(self, feed: DataFrame, load_id: str) -> None:
        """Merge a load of feed items."""
        feed_items = news.filter_has_article_id(feed).dropDuplicates(news.FEED_ITEM_KEY)
        _merge_exactly_once(feed_items, self.KEY, load_id, self.counted, self._merge)

    def _merge(self, feed_items: DataFrame, load_id: str) -> None:
        entries = incremental.to_registry_entries(feed_items)
        self.table.merge(
            entries, incremental.combine_register_entries, load_id, find_by="uuid"
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "uuid",
            "first_seen",
            "last_seen",
            "n_sightings",
            F.size("tickers").cast("long").alias("n_tickers"),
            F.col("latest.title").alias("latest_title"),
        )


class CleanIndex:
    """The deduplicated signal index: a replayed post keeps the documents from only one write."""

    KEY = _DOCUMENT_KEY

    def __init__(self, folder: Folder):
        post_range = floor_div(F.col("post_no"), IDS_PER_SLICE)
        self.table = MergeTable(folder, schemas.SIGNAL_DOCS, slice_by=post_range)

    def apply(self, docs: DataFrame, load_id: str) -> None:
        """Merge a load of documents. A single write must not be split across loads."""
        self.table.merge(docs, incremental.surviving_writes, load_id)

    def read(self) -> DataFrame:
        return self.table.read()


class DailySentiment:
    """Sentiment per ticker and day. Late-arriving signals update the day they were posted."""

    KEY = _DOCUMENT_KEY

    def __init__(self, folder: Folder):
        self.table = MergeTable(
            folder,
            "ticker string, day date, n_signals bigint, score_sum double, n_late bigint,"
            " last_indexed_at timestamp",
            slice_by=week_number("day"),
        )
        self.counted = AppendTable(
            folder / "_counted",
            "indexed_at timestamp, signal_id bigint, ticker string, event_time timestamp,"
            " score double",
        )

    def apply(self, docs: DataFrame, load_id: str) -> None:
        """Merge a load of index documents into the daily totals."""
        _merge_exactly_once(
            dashboard.get_valid_signals(docs),
            self.KEY,
            load_id,
            self.counted,
            self._merge,
        )

    def _merge(self, signals: DataFrame, load_id: str) -> None:
        totals = incremental.daily_contributions(signals)
        self.table.merge(totals, incremental.combine_daily_totals, load_id)

    def read(self) -> DataFrame:
        mean_score = (F.col("score_sum") / F.col("n_signals")).alias("mean_score")
        return self.table.read().select(
            "ticker", "day", "n_signals", mean_score, "n_late", "last_indexed_at"
        )


class RepairableIndex:
    """A copy of the signal index whose failed documents can be rescored.

    Failures are scattered across the index, so new verdicts are stored separately and merged on
    read. A repair writes only the changed rows, without the document text.
    """

    KEY = _DOCUMENT_KEY

    def __init__(self, folder: Folder):
        id_range = floor_div(F.col("signal_id"), IDS_PER_SLICE)
        self.table = MergeTable(folder, schemas.SIGNAL_DOCS, slice_by=id_range)
        self.repairs = AppendTable(
            folder / "_repairs",
            "signal_id bigint, llm_ticker string, sentiment_score float, llm_reasoning string",
        )

    def apply(self, docs: DataFrame, load_id: str) -> None:
        """Upsert a load of documents by `signal_id`."""
        self.table.upsert(docs, ["signal_id"], load_id)

    def repair(
        self,
        scorer: Scorer,
        policy: CallPolicy = SCORER_POLICY,
        whole_verdict: bool = False,
    ) -> None:
        """Rescore and update only the documents that still need repair."""

        def rescore_batch(batch: DataFrame) -> None:
            self.repairs.append(scoring.repairs(batch, scorer, policy, whole_verdict))

        repairable = scoring.find_repairable_docs(self.table.read())
        process_in_batches(
            repairable.join(self.repairs.read(), "signal_id", "left_anti"),
            policy,
            rescore_batch,
        )

    def read(self) -> DataFrame:
        docs = self.table.read()
        repairs = self.repairs.read()
        verdict_columns = repairs.drop("signal_id").columns
        is_failed = is_placeholder_ticker(docs.llm_ticker).eqNullSafe(True)
        is_repaired = F.isnotnull("new")
        updates = {
            c: F.when(is_repaired, F.col("new")[c]).otherwise(F.col(c))
            for c in verdict_columns
        }
        patched_docs = (
            docs.filter(is_failed)
            .join(
                repairs.select("signal_id", F.struct(verdict_columns).alias("new")),
                "signal_id",
                "left",
            )
            .withColumns({**updates, "repaired": is_repaired})
        )
        valid_docs = docs.filter(~is_failed).withColumn("repaired", F.lit(False))
        return valid_docs.unionByName(patched_docs.drop("new"))


MaintainedTable = (
    DailyCloses | SeenArticles | CleanIndex | DailySentiment | RepairableIndex
)


def apply_loads(target: MaintainedTable, loads: Iterable[DataFrame]) -> None:
    """Apply any loads not yet applied, using a digest of each load's row keys as its id."""
    digest = (
        F.count("*"),
        F.sum(F.hash(*target.KEY)),
        F.bit_xor(F.xxhash64(*target.KEY)),
    )
    for load in loads:
        target.apply(load, load.agg(F.concat_ws("-", *map(F.hex, digest))).first()[0])


def _merge_exactly_once(
    df: DataFrame,
    key_columns: tuple[str, ...],
    load_id: str,
    write_ahead_log: AppendTable,
    merge: Callable[[DataFrame, str], None],
) -> None:
    """Call `merge` only on rows absent from earlier loads, so aggregates are not double-counted.

    New rows are committed to `write_ahead_log` and merged from there, so the next load recovers
    from a crash between the two steps. Deduplication reads only earlier rows within this load's
    range of the first key column, so it reads none when the ranges do not overlap.
    """

    def merge_latest() -> None:
        if load := write_ahead_log.loads.latest():
            merge(write_ahead_log.read_load(load), parse_load_id(load))

    merge_latest()
    write_ahead_log.append_missing(df, *key_columns, load_id=load_id)
    merge_latest()
