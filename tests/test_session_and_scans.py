"""Session sizing, scans and workspaces."""

import os

from shelfscope.session import cluster_settings
from shelfscope.sources import tables


def test_cluster_settings_scale_with_input():
    small = cluster_settings(total_cores=100, input_bytes=10 * 1024**3)
    large = cluster_settings(total_cores=8000, input_bytes=100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 400
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024
    assert large["spark.sql.adaptive.coalescePartitions.parallelismFirst"] == "false"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_preview_of_raw_rows_needs_no_shuffle(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    plan = tables.read_table(spark, data_dir, "transaction_data").limit(10)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan


def test_workspace_of_a_uri_does_not_depend_on_the_current_folder(spark, tmp_path, monkeypatch):
    before = tables.workspace_for(spark, "hdfs://cluster/data/retail")
    monkeypatch.chdir(tmp_path)
    assert tables.workspace_for(spark, "hdfs://cluster/data/retail/") == before
