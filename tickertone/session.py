"""Spark session setup and cluster utilities for jobs."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.files import Folder

PACKAGE = "tickertone"

# Recommended, not required: jobs run in any session. These only take effect at session startup.
CONTEXT_SETTINGS = {
    "spark.app.name": PACKAGE,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Use one state store per join partition instead of four. Requires the RocksDB provider.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit SQL settings override the defaults."""
    builder = SparkSession.builder.config(map={**CONTEXT_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix=f"{PACKAGE}-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch path for one run under the shared folder."""
    return get_shared_folder(spark) / PACKAGE / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_settings_by_prefix(spark: SparkSession, name: str) -> dict[str, str]:
    """The settings that start with `spark.tickertone.<name>.`, without that prefix."""
    prefix = f"spark.{PACKAGE}.{name}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


@contextmanager
def overridden(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across multiple actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    root = Path(__file__).parent
    zip_name = f"{PACKAGE}-sources.zip"
    imported_from_archive = not root.is_dir()
    with _ship_package_lock:
        if imported_from_archive or any(
            path.endswith(zip_name) for path in sc.listFiles
        ):
            return
        folder = new_scratch_folder(spark, "package")
        folder.write_bytes(zip_name, _zip_sources(root))
        sc.addPyFile((folder / zip_name).uri)


def _zip_sources(root: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    return buffer.getvalue()
