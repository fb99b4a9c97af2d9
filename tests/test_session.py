"""Where tables go when settings are missing, on one machine and on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from outcome_mart.session import WAREHOUSE_CONF, checkpoint_root, warehouse_dir


def _session(master, warehouse="file:/home/me/spark-warehouse", **settings):
    """Stands in for a session that was started in /home/me."""
    system = SimpleNamespace(getProperty={"user.dir": "/home/me"}.get)
    jvm = SimpleNamespace(java=SimpleNamespace(lang=SimpleNamespace(System=system)))
    conf = {"spark.sql.warehouse.dir": warehouse, **settings}
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master), _jvm=jvm)


def test_tables_of_a_cluster_go_to_a_shared_folder():
    shared = {"spark.checkpoint.dir": "hdfs://store/checkpoints/"}
    assert warehouse_dir(_session("spark://host:7077", **shared)) == "hdfs://store/checkpoints/outcome_mart"
    assert warehouse_dir(_session("yarn", "hdfs://store/spark-warehouse", **shared)) == "hdfs://store/spark-warehouse/outcome_mart"
    assert warehouse_dir(_session("yarn", "file:/shared/spark-warehouse")) == "file:/shared/spark-warehouse/outcome_mart"
    assert warehouse_dir(_session("yarn", **shared, **{WAREHOUSE_CONF: "hdfs://store/mart"})) == "hdfs://store/mart"
    assert warehouse_dir(_session("local[4]", **shared)) == "file:/home/me/spark-warehouse/outcome_mart"


@pytest.mark.parametrize("folder", [warehouse_dir, checkpoint_root])
def test_a_cluster_without_a_shared_folder_is_refused(folder):
    with pytest.raises(ValueError, match="all executors share"):
        folder(_session("yarn"))
