"""Where jobs put the tables that they write on the way."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from deliverylens import session as settings_of
from deliverylens.session import INITIAL, tune, work_folder
from deliverylens.sources.tables import read_table
from tests.conftest import data_dir


def session(master: str, checkpoint: str | None):
    settings = {"spark.sql.warehouse.dir": "/warehouse"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_a_cluster_needs_a_shared_folder():
    assert work_folder(session("local[4]", None)) == "/warehouse"
    assert work_folder(session("spark://host:7077", "hdfs://shared")) == "hdfs://shared"
    for master in ("spark://host:7077", "yarn", "local-cluster[3,2,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            work_folder(session(master, None))


def test_tasks_after_a_shuffle_stay_small_unless_the_session_says_otherwise():
    key, own = "spark.sql.adaptive.advisoryPartitionSizeInBytes", {"spark.sql.session.timeZone": "Europe/Paris"}
    for given, want in (({}, "16m"), ({key: "8m"}, "8m")):
        settings = own | given
        tune(SimpleNamespace(conf=SimpleNamespace(get=lambda k, default=None: settings.get(k, default), set=settings.__setitem__)))
        assert settings[key] == want and settings["spark.sql.session.timeZone"] == "Europe/Paris"


def test_shuffles_of_larger_tables_start_with_more_partitions(spark, monkeypatch):
    before = spark.conf.get(INITIAL, None)
    try:
        read_table(spark, data_dir("sf0.001"), "user_actions")
        assert spark.conf.get(INITIAL, None) == before  # a small table changes nothing
        monkeypatch.setattr(settings_of, "BYTES_A_PARTITION", 100)
        actions = read_table(spark, data_dir("sf0.001"), "user_actions")
        assert int(spark.conf.get(INITIAL)) > 50
        monkeypatch.setattr(settings_of, "BYTES_A_PARTITION", 1000)
        read_table(spark, data_dir("sf0.001"), "products")
        assert int(spark.conf.get(INITIAL)) > 50 and actions.groupBy("order_id").count().count() > 0
    finally:
        spark.conf.unset(INITIAL)


def test_scans_are_cut_into_small_tasks():
    settings = {"spark.sql.adaptive.enabled": "true"}
    tune(SimpleNamespace(conf=SimpleNamespace(get=lambda k, default=None: settings.get(k, default), set=settings.__setitem__)))
    assert settings["spark.sql.files.maxPartitionBytes"] == "32m"
