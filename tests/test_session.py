"""Tests for Spark session configuration and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tickertone.session import (
    build_session,
    overridden,
    new_scratch_folder,
    get_shared_folder,
    ship_package,
)


def test_user_config_overrides_default(spark):
    key = "spark.sql.session.timeZone"
    assert spark.conf.get(key) == "UTC"
    with overridden(spark, {key: "Europe/Oslo"}):
        assert build_session().conf.get(key) == "Europe/Oslo"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    first, second = (Path(new_scratch_folder(session, "run").path) for _ in range(2))
    assert first != second
    assert first.is_relative_to(tmp_path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_ship_package_is_idempotent(spark):
    for _ in range(2):
        ship_package(spark)
    assert (
        sum("tickertone" in Path(name).name for name in spark.sparkContext.listFiles)
        == 1
    )
