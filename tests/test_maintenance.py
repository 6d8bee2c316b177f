"""Repairs of a filled warehouse, on small feeds whose results are worked out by hand.

Batch b1 brings a video of channel c2, which arrives only in b2, and comments by two authors.
b2 sends one comment again under another author. b3 renames c1 and holds no comments.
"""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tributary.plans.entities import COMMENTS, VIDEOS
from tributary.plans.gold import latest_snapshots
from tributary.plans.warehouse import Warehouse
from tributary.sources.feeds import Batch
from tests.test_two_batch_scenario import CHANNEL_COLUMNS, COMMENT_COLUMNS, VIDEO_COLUMNS, feed

BATCHES = [Batch(f"b{i}", "initial" if i == 1 else "incremental", datetime(2020, i, 10), i) for i in (1, 2, 3)]


def write_feeds(spark, folder, second_likes="5", second_video="v1"):
    feed(spark, folder, "channel_feed", CHANNEL_COLUMNS, [
        ("b1", {"Id": "c1", "Name": "One"}), ("b2", {"Id": "c2", "Name": "Two"}), ("b2", {"Id": "c1", "Name": "One"}), ("b3", {"Id": "c1", "Name": "First"})])
    video = lambda i, c, views, likes="1": {"Id": i, "ChannelId": c, "ViewsCount": views, "LikesCount": likes, "GrabDate": "2020-01-05", "CategoryId": "Music"}
    feed(spark, folder, "video_feed", VIDEO_COLUMNS, [
        ("b1", video("v1", "c1", "10")), ("b1", video("v2", "c2", "20")), ("b1", video("v3", "nowhere", "30")),
        ("b2", video(second_video, "c1", "40", second_likes)), ("b3", video("v2", "c2", "50"))])
    comment = lambda i, a, v="v1", likes="0": {"Id": i, "AuthorChannelId": a, "VideoId": v, "LikeCount": likes, "Text": f"by {a}"}
    feed(spark, folder, "comment_feed", COMMENT_COLUMNS, [
        ("b1", comment("m1", "ann")), ("b1", comment("m2", " bob ")), ("b1", comment("m3", "bob", likes="-1")), ("b1", comment("m4", "bob")),
        ("b2", comment("m1", "bob")), ("b2", comment("m4", "ann")), ("b2", comment("m5", "Bob"))])


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    place = tmp_path_factory.mktemp("filled")
    write_feeds(spark, f"{place}/feeds")
    Warehouse(spark, f"{place}/warehouse", f"{place}/feeds", BATCHES, compact_every=2).run()
    return place


@pytest.fixture()
def warehouse(spark, filled, scratch):
    """A copy of the filled warehouse for each test."""
    shutil.copytree(filled / "warehouse", f"{scratch}/warehouse")
    return Warehouse(spark, f"{scratch}/warehouse", f"{filled}/feeds", BATCHES, compact_every=2)


def contents(wh, keys=False):
    """All tables as sorted text, without surrogate keys unless asked for."""
    hidden = {"_row_id"} if keys else {"_row_id", "channel_sk", "video_sk", "fact_key"}
    return {name: sorted(str([r[c] for c in rows.columns if c not in hidden]) for r in rows.collect()) for name, rows in wh.tables().items()}


def assert_comment_counts(wh):
    """Counts from the log of replaced comments equal a count of the current ones after each batch."""
    for b in wh.batches:
        counted = {r.video_id: r.comments_count for r in wh.comment_counts(b).collect() if r.comments_count}
        assert counted == {r.video_id: r["count"] for r in wh.silver(COMMENTS, b).groupBy("video_id").count().collect()}


def assert_latest_snapshots(wh):
    for b in wh.batches:
        assert sorted(map(str, wh.snapshots(b).collect())) == sorted(map(str, latest_snapshots(wh.facts(b)).collect()))


def test_reset_empties_all_tables_and_keeps_their_types(warehouse):
    filled = contents(warehouse)
    types = {n: t.dtypes for n, t in (warehouse.tables() | warehouse.metadata_tables()).items()}
    warehouse.run([], reset=True)
    assert warehouse.generation == 0
    for _ in range(2):
        warehouse.reset()
        tables = warehouse.tables() | warehouse.metadata_tables()
        assert {n: t.dtypes for n, t in tables.items()} == types and len(tables) == 16
        assert {n: t.count() for n, t in tables.items() if t.count()} == {"gold.dim_channels": 1, "gold.dim_videos": 1}
    again = Warehouse(warehouse.spark, warehouse.root, warehouse.feeds, BATCHES, compact_every=2)
    assert again.generation == 2 and len(again.resume()) == 9
    assert contents(again) == filled


def test_state_does_not_depend_on_compaction(warehouse):
    with_base = {e.name: sorted(map(str, warehouse.silver(e).collect())) for e in (VIDEOS, COMMENTS)}
    warehouse.compact_every = 100
    assert {e.name: sorted(map(str, warehouse.silver(e).collect())) for e in (VIDEOS, COMMENTS)} == with_base
    assert warehouse.silver(COMMENTS, BATCHES[0]).where(F.col("comment_id") == "m1").first().author_channel_id == "ann"
