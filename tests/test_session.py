"""Folders taken from the session must be shared by the whole cluster."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from pyspark.sql import DataFrameWriter

from idrelease.session import STORAGE_ROOT_CONF, storage_root
from idrelease.sources.tables import replace_table


def fake_session(master: str, **conf: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
        sparkContext=SimpleNamespace(master=master),
    )


@pytest.mark.parametrize("folder", ["/opt/app/spark-warehouse", "file:/opt/app/spark-warehouse"])
def test_a_cluster_needs_a_shared_folder(folder):
    warehouse = {"spark.sql.warehouse.dir": folder}
    for master in ("yarn", "spark://head:7077", "local[2]"):
        assert storage_root(fake_session(master, **warehouse)) == f"{folder}/_idrelease"
    named = warehouse | {STORAGE_ROOT_CONF: "file:/shared/tables/"}
    assert storage_root(fake_session("yarn", **named)) == "file:/shared/tables"


def test_a_shared_warehouse_is_used():
    conf = {"spark.sql.warehouse.dir": "hdfs://names/warehouse"}
    assert storage_root(fake_session("yarn", **conf)).startswith("hdfs://names/warehouse/")


def test_files_left_on_other_machines_are_noticed(spark, monkeypatch, tmp_path):
    name = "shared_folders.kept"
    replace_table(spark.range(3), name)
    # As if executors had written to disks of their own: the session sees an empty folder.
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: os.makedirs(path))
    with pytest.raises(FileNotFoundError, match=STORAGE_ROOT_CONF):
        replace_table(spark.range(5), name, root=str(tmp_path))
    assert spark.table(name).count() == 3


def test_a_table_without_rows_has_a_file(spark):
    assert replace_table(spark.range(3).where("id > 5"), "shared_folders.empty").count() == 0
    assert replace_table(spark.range(3).limit(0), "shared_folders.empty").count() == 0
