"""Work on a batch is shared by all tasks, and growing tables stay out of the driver."""

from datetime import datetime

import pytest

from tests.test_two_batch_scenario import VIDEO_COLUMNS, feed
from tributary.operators.joins import attach_child_counts, child_counts, point_in_time_lookup
from tributary.plans.entities import VIDEOS
from tributary.plans.warehouse import Warehouse
from tributary.sources.feeds import Batch


@pytest.fixture()
def whole_partitions(spark):
    """Small partitions are not put together, as large ones would not be."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_batch_from_one_piece_of_a_file_is_landed_by_many_tasks(spark, scratch, whole_partitions):
    feed(spark, f"{scratch}/feeds", "video_feed", VIDEO_COLUMNS, [("b1", {"Id": f"v{i}", "ChannelId": "c1"}) for i in range(200)])
    one = f"{scratch}/one/video_feed.parquet"
    spark.read.parquet(f"{scratch}/feeds/video_feed.parquet").coalesce(1).write.parquet(one)
    batch = Batch("b1", "initial", datetime(2020, 1, 10), 1)
    wh = Warehouse(spark, f"{scratch}/warehouse", f"{scratch}/one", [batch])
    assert wh.land_entity(VIDEOS, batch) == 200
    landed = wh.bronze(VIDEOS)
    assert len(landed.inputFiles()) > 1
    assert landed.select("Id").distinct().count() == landed.select("_row_id").distinct().count() == 200


def test_joins_of_growing_tables_are_not_broadcast(spark):
    parents = spark.range(50).selectExpr("id as k", "timestamp_ntz'2020-01-02' as at")
    counted = attach_child_counts(parents, child_counts(spark.range(90).selectExpr("id % 30 as k"), "k", "n"), "k", "n")
    dim = spark.range(50).selectExpr("id as k", "timestamp_ntz'2020-01-01' as start", "timestamp_ntz'2021-01-01' as end", "id as version")
    for rows in (counted, point_in_time_lookup(parents, dim, "k", "at", "start", "end", ["version"])):
        assert rows.count() == 50
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
