"""Queries over the small two-batch feed, against values worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.test_two_batch_scenario import B1, B2, write_feeds
from tributary.plans import feed_queries as fq
from tributary.plans import warehouse_queries as wq


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Runs a query over the feeds: its rows as a set, as none holds a row twice."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    write_feeds(spark, folder)

    def rows(query, *columns, **options):
        found = query(spark, folder, **options)
        found = [tuple(r) for r in (found.select(*columns) if columns else found).collect()]
        assert len(set(found)) == len(found)
        return set(found)

    return rows


def test_raw_rows(run):
    first, second = datetime(2020, 1, 10), datetime(2020, 2, 10)
    assert run(fq.stamped_comment_lineage) == {
        (f"{b}/comment_feed.csv", i, at, "comment_feed.csv", b, i) for b, at in ((B1, first), (B2, second)) for i in (1, 2, 3)}
    videos = "b2/video_feed.csv"
    assert run(fq.second_batch_videos) == {(videos, 1, "v1", "2020-02-01"), (videos, 2, "v5", "2020-02-10"), (videos, 3, "v6", "2020-02-01")}
    feeds = run(fq.feeds_by_name, "feed", "Id", "Name", "Title", "Text", "source_file", "file_row")
    assert len(feeds) == 21 and feeds >= {
        ("channels", "c3", "Gamma", None, None, "b2/channel_feed.csv", 3), ("videos", "v5", None, "Five", None, videos, 2),
        ("comments", "m4", None, None, "", "b2/comment_feed.csv", 1)}
    assert run(fq.referenced_channel_ids) == {("c1",), ("c2",), ("c3",), ("",)}
    assert len(run(wq.landed_video_log, "_batch_id", "_row_seq", "Id")) == 8


def test_subsets(run):
    assert run(fq.consistent_subset, n=1) == {
        ("channels", "b1/channel_feed.csv", 1), *[("videos", f"{b}/video_feed.csv", i) for b, i in ((B1, 1), (B1, 4), (B1, 5), (B2, 1), (B2, 2))],
        ("comments", "b1/comment_feed.csv", 1), ("comments", "b1/comment_feed.csv", 2), ("comments", "b2/comment_feed.csv", 1)}
    later = {(feed, b, i) for feed, file, i, part in run(fq.initial_incremental_split) for b in [file[:2]] if part == "incremental"}
    assert later == {("channels", B2, 2), ("channels", B2, 3), ("channels", B2, 4), ("videos", B2, 1), ("videos", B2, 2), ("videos", B2, 3),
                     ("comments", B2, 2), ("comments", B2, 3)}


def test_rules(run):
    def raised(query):
        """(batch, row, flag) wherever a flag is set."""
        return {(row[-len(flags) - 2][:2], row[-len(flags) - 1], flag) for row in run(query, *names[query]) for flags in [names[query][2:]]
                for flag, value in zip(flags, row[2:]) if value}

    place = ("source_file", "file_row")
    names = {fq.video_missing_ids: (*place, "id_missing", "channel_missing"),
             fq.video_unparsable_values: (*place, "views_bad", "likes_bad", "dislikes_bad", "length_bad", "grab_bad", "any_bad"),
             fq.video_negative_values: (*place, "views_negative", "likes_negative", "dislikes_negative", "length_negative")}
    assert raised(fq.video_missing_ids) == {(B2, 3, "channel_missing")}
    assert raised(fq.video_unparsable_values) == {(B2, 3, "length_bad"), (B2, 3, "any_bad")}
    assert raised(fq.video_negative_values) == {(B1, 4, "views_negative"), (B2, 3, "likes_negative")}
    assert {row[:3] for row in run(fq.repeated_keys) if row[3]} == {("channels", "b1/channel_feed.csv", 3), ("videos", "b1/video_feed.csv", 5)}
    assert run(fq.conformed_channels, "channel_id", "name", "description", "_cleansed_at", "_batch_id") == {
        ("c1", "Alpha", "", datetime(2020, 1, 10), B1), ("c2", "Beta", "", datetime(2020, 1, 10), B1), ("c1", "Aardvark", "", datetime(2020, 2, 10), B2),
        ("c2", "Beta", "changed", datetime(2020, 2, 10), B2), ("c3", "Gamma", "", datetime(2020, 2, 10), B2)}
    counts = {(B1, "channels", 3, 2, 1), (B1, "videos", 5, 3, 2), (B1, "comments", 3, 3, 0),
              (B2, "channels", 4, 3, 1), (B2, "videos", 3, 2, 1), (B2, "comments", 3, 2, 1)}
    columns = ("batch_id", "entity", "raw_count", "valid_count", "rejected_count")
    assert run(fq.reconciled_batches, *columns) == counts | {(B1, "all", 11, 8, 3), (B2, "all", 10, 7, 3)}
    assert run(wq.silver_outcomes, *columns) == counts
    assert run(wq.landed_rows) == {row[:3] for row in counts}
    assert run(fq.reject_messages) == {
        (B1, "channels", "Duplicate channel ID in batch", 1), (B1, "videos", "ViewsCount cannot be negative", 1), (B1, "videos", "Duplicate video ID in batch", 1),
        (B2, "channels", "Null channel ID", 1), (B2, "comments", "Null Video ID", 1),
        *[(B2, "videos", m, 1) for m in ("Null Channel ID", "LikesCount cannot be negative", "Data type casting failure")]}


def test_dimensions_and_lookups(run):
    assert run(wq.channel_changes) == {(B2, "c1", 1, 2)}
    assert run(wq.channel_first_versions, "channel_id", "batch_id", "name") == {("c1", B1, "Alpha"), ("c2", B1, "Beta"), ("c3", B2, "Gamma")}
    keys = dict(run(wq.video_dimension, "video_id", "video_sk"))
    assert run(wq.comment_video_keys) == {("m1", keys["v1"], True), ("m2", keys["v1"], True), ("m4", keys["v1"], True), ("m5", keys["v2"], True), ("m3", -1, False)}
    assert run(wq.orphans) == {("comment_without_video", "m3", "v9")}
    assert run(wq.videos_with_comment_counts) == {("v1", 3), ("v2", 1), ("v3", 0), ("v5", 0)}


def test_snapshots(run):
    assert run(wq.latest_video_snapshots) == {
        ("v1", B2, datetime(2020, 2, 1), 20000), ("v2", B1, datetime(2020, 1, 5), 1253), ("v3", B1, datetime(2020, 1, 5), 0), ("v5", B2, datetime(2020, 2, 10), 2700000)}
    assert run(wq.widened_latest_snapshots) == {
        ("v1", "One HD", "Music", "c1", "Alpha", 20000, Decimal("100.00")), ("v2", "Two", None, "c2", "Beta", 1253, Decimal("0.00")),
        ("v3", "Three", "Music", "UNKNOWN", "Unknown Channel", 0, Decimal("50.50")), ("v5", "Five", "Music", "c1", "Aardvark", 2700000, Decimal("200.00"))}
    assert run(wq.top_video_per_category) == {("Music", "v5", 2700000, "Five"), ("UNKNOWN", "v2", 1253, "Two")}
    assert run(wq.view_growth) == {(B1, "v1", 10000, None, None), (B1, "v2", 1253, None, None), (B1, "v3", 0, None, None),
                                   (B2, "v1", 20000, 10000, 10000), (B2, "v5", 2700000, None, None)}
    assert run(wq.stuck_on_unknown_channel) == {(B1, "v3", "c3", B2)}
    assert run(wq.snapshot_ties) == set()


def test_loads_and_exports(run):
    assert run(wq.gold_counts) == {("dim_channels", 5), ("dim_videos", 5), ("fact_video_stats", 5)}
    assert run(wq.gold_progress) == {(B1, 3, 3, 4, 3, 3), (B2, 5, 4, 5, 5, 2)}
    assert run(wq.exported_gold) == {("dim_channels", 5), ("dim_videos", 5), ("fact_video_stats", 5), ("mart_channel_performance", 3),
                                     ("mart_category_insights", 2), ("mart_kpi_summary", 1)}
    assert run(wq.silver_csv_counts) == {(B1, 3), (B2, 2)}
    assert run(wq.reject_csv_counts) == {(B1, "channels", 1), (B1, "videos", 2), (B2, "channels", 1), (B2, "videos", 1), (B2, "comments", 1)}
    assert run(wq.channel_mart_by_batch) == {
        (B1, "c1", 1, 10000, Decimal("20.00")), (B1, "c2", 1, 1253, Decimal("2.51")), (B1, "UNKNOWN", 1, 0, Decimal("0.00")),
        (B2, "c1", 2, 2720000, Decimal("5440.00")), (B2, "c2", 1, 1253, Decimal("2.51")), (B2, "UNKNOWN", 1, 0, Decimal("0.00"))}
    assert run(wq.initial_kpi) == {(1, 2, 3, 11253, 510, 2, Decimal("22.51"), Decimal("0.0473"), datetime(2020, 1, 10))}
