"""Signal index for dashboards: a table partitioned by event date, or an Elasticsearch index.

Both accept decoded posts with `signal_pos`, `ticker`, `sentiment`, `reasoning` and `status`
columns, plus optional `chain_of_thought` and `error` columns.
Documents store the verdict under the field names dashboards expect, and event time as `@timestamp`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import utc_day
from tickertone.functions.verdicts import BACKEND_ERROR
from tickertone.schemas import SIGNAL_DOCS
from tickertone.session import get_settings_by_prefix
from tickertone.sources.files import Folder
from tickertone.sources.stored import MergeOnReadTable

_PASSTHROUGH_COLUMNS = (
    "msg_id",
    "signal_pos",
    "post_id",
    "source",
    "author",
    "text",
    "sentiment",
    "status",
)

_OPTIONAL_COLUMN_TYPES = {
    "chain_of_thought": "string",
    "error": "string",
    "retried": "boolean",
}

_STORED_DOCUMENT_SCHEMA = f"""
    {SIGNAL_DOCS}, `@timestamp` timestamp, msg_id bigint, signal_pos int, post_id string,
    sentiment double, status string, chain_of_thought string, error string, retried boolean,
    event_date date
"""


def _to_documents(signals: DataFrame) -> DataFrame:
    missing = _OPTIONAL_COLUMN_TYPES.keys() - signals.columns
    signals = signals.withColumns(
        {name: F.lit(None).cast(_OPTIONAL_COLUMN_TYPES[name]) for name in missing}
    )
    return signals.select(
        *_PASSTHROUGH_COLUMNS,
        *_OPTIONAL_COLUMN_TYPES,
        F.col("event_time").alias("@timestamp"),
        F.current_timestamp().alias("indexed_at"),
        F.col("ticker").alias("llm_ticker"),
        F.col("sentiment").cast("float").alias("sentiment_score"),
        F.col("reasoning").alias("llm_reasoning"),
    )


@dataclass(frozen=True)
class FolderIndex:
    """An index stored as Parquet files, partitioned by `event_date`.

    The schema is a superset of `signal_docs`, so every view can read the folder.
    If the model was unreachable for a post, a placeholder without a ticker is stored. `read`
    filters it out once a later run has indexed the post's signals.
    """

    folder: Folder

    def append(self, signals: DataFrame, load_id: str | None = None) -> None:
        """Append one load of documents, rebalanced by date to avoid small files."""
        event_time = F.col("@timestamp")
        documents = _to_documents(signals).withColumns(
            {
                "post_no": F.col("msg_id"),
                "event_time": event_time,
                "event_date": utc_day(event_time),
            }
        )
        documents = documents.filter(
            F.isnull("retried") | (F.col("status") != BACKEND_ERROR)
        )
        rebalanced = documents.hint("rebalance", "event_date")
        self._table.append_numbered(
            rebalanced, "signal_id", load_id, retried=F.col("retried")
        )

    def without_indexed(self, messages: DataFrame) -> DataFrame:
        """Return unindexed messages, plus those with only a placeholder, flagged as `retried`."""
        retried = F.bool_and(F.col("status") == BACKEND_ERROR).alias("retried")
        indexed = (
            self._table.read_for(messages, "msg_id").groupBy("msg_id").agg(retried)
        )
        return messages.join(indexed, "msg_id", "left").filter("retried IS NOT FALSE")

    def compact(self) -> None:
        """Compact existing loads by date, so `read` does not have to list each one."""
        self._table.fold()

    def read(self) -> DataFrame:
        docs = self._table.read()
        if not self._table.highest().get("retried"):
            return docs
        is_placeholder = F.col("status") == BACKEND_ERROR
        unresolved = docs.filter(is_placeholder).join(
            docs.filter("retried"), "msg_id", "left_anti"
        )
        return docs.filter(~is_placeholder).unionByName(unresolved)

    def read_signals(self) -> DataFrame:
        """Read the documents with their original signal column names."""
        renames = {"llm_ticker": "ticker", "llm_reasoning": "reasoning"}
        return self.read().withColumnsRenamed(renames)

    @property
    def _table(self) -> MergeOnReadTable:
        epoch_day = F.unix_date("event_date")
        return MergeOnReadTable(
            self.folder,
            _STORED_DOCUMENT_SCHEMA,
            partition_by="event_date",
            slice_by=epoch_day,
        )


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index, written via the Spark connector and created if it does not exist."""

    nodes: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, signals: DataFrame, load_id: str | None = None) -> None:
        """Upsert documents by an id derived from their key, so no load id is needed.

        A placeholder shares the id of its post's first signal, which later overwrites it.
        """
        options = {
            "es.nodes": self.nodes,
            "es.resource": self.name,
            "es.index.auto.create": "true",
            "es.mapping.id": "doc_id",
            **self.options,
        }
        doc_id = F.concat_ws(":", "msg_id", F.greatest("signal_pos", F.lit(0)))
        documents = _to_documents(signals).withColumn("doc_id", doc_id)
        writer = documents.write.format("org.elasticsearch.spark.sql").mode("append")
        writer.options(**options).save()

    def without_indexed(self, messages: DataFrame) -> DataFrame:
        """Return all messages. Document ids are deterministic, so reindexing adds no duplicates."""
        return messages


Index = FolderIndex | SearchIndex


def open_index(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Index:
    """Open `es://host:port[,host:port]/name` in Elasticsearch, or any other path as a folder index.

    All `spark.tickertone.index.<option>` settings and `options` are passed to the connector.
    """
    url = urlsplit(address)
    if url.scheme == "es":
        options = {**get_settings_by_prefix(spark, "index"), **(options or {})}
        return SearchIndex(url.netloc, url.path.strip("/"), options)
    return FolderIndex(Folder(spark, address))
