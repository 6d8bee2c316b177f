"""A two-batch warehouse run on a small hand-built feed, checked value by value.

Batch b1 lands three channels (one repeated id), five videos (a negative
counter and a repeated id among them) and three comments (one on a video that
never arrives). Batch b2 renames c1, changes only c2's description, adds c3,
re-sends v1 with more views and adds v5 (grabbed exactly when c1 is renamed)
and a video failing three rules. The expected figures follow the rules by hand.
"""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tributary.plans import gold
from tributary.plans.entities import VIDEOS
from tributary.plans.feed_queries import split_feed, staged_videos
from tributary.plans.integrity import audit
from tributary.plans.warehouse import Warehouse
from tributary.streaming import feed_stream
from tributary.streaming.feed_stream import streamed_comment_counts, streamed_ingest, streamed_reject_monitor
from tributary.sources.feeds import CHANNEL_COLUMNS, COMMENT_COLUMNS, VIDEO_COLUMNS

B1, B2 = "b1", "b2"


def feed(spark, folder, table, columns, rows):
    """Write a feed table: raw text columns plus batch_id, source_file and file_row."""
    full = []
    counters = {}
    for batch, values in rows:
        counters[batch] = counters.get(batch, 0) + 1
        record = {c: "" for c in columns}
        record.update(values)
        full.append((*[record[c] for c in columns], batch, f"{batch}/{table}.csv", counters[batch]))
    schema = ", ".join([f"{c} string" for c in columns] + ["batch_id string", "source_file string", "file_row long"])
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def write_feeds(spark, folder):
    spark.createDataFrame(
        [(B1, "initial", datetime(2020, 1, 10), "landing/b1"), (B2, "incremental", datetime(2020, 2, 10), "landing/b2")],
        "batch_id string, batch_type string, processed_at timestamp_ntz, source_dir string",
    ).write.mode("overwrite").parquet(f"{folder}/feed_batches.parquet")
    feed(spark, folder, "channel_feed", CHANNEL_COLUMNS, [
        (B1, {"Id": "c1", "Name": "Alpha"}), (B1, {"Id": "c2", "Name": "Beta"}), (B1, {"Id": "c1", "Name": "Copy"}),
        (B2, {"Id": "c1", "Name": "Aardvark"}), (B2, {"Id": "c2", "Name": "Beta", "Description": "changed"}),
        (B2, {"Id": "c3", "Name": "Gamma"}), (B2, {"Id": "", "Name": "Nobody"})])

    def video(i, title, length, views, likes, dislikes, cat, channel, grab):
        return {"Id": i, "Title": title, "Length": length, "ViewsCount": views, "LikesCount": likes,
                "DislikesCount": dislikes, "CategoryId": cat, "ChannelId": channel, "GrabDate": grab}

    feed(spark, folder, "video_feed", VIDEO_COLUMNS, [
        (B1, video("v1", "One", "100", "10K", "500", "20", "Music", "c1", "2020-01-05")),
        (B1, video("v2", "Two", "", "1,253", "10", "0", "", "c2", "2020-01-05")),
        (B1, video("v3", "Three", "50.5", "0", "0", "0", "Music", "c3", "2020-01-05")),
        (B1, video("v4", "Four", "10", "-5", "0", "0", "Music", "c1", "2020-01-05")),
        (B1, video("v4", "Four", "10", "5", "0", "0", "Music", "c1", "2020-01-05")),
        (B2, video("v1", "One HD", "100", "20K", "900", "30", "Music", "c1", "2020-02-01")),
        (B2, video("v5", "Five", "200", "2.7M", "1K", "0", "Music", "c1", "2020-02-10")),
        (B2, video("v6", "Six", "abc", "7", "-1", "0", "Music", "", "2020-02-01"))])
    feed(spark, folder, "comment_feed", COMMENT_COLUMNS, [
        (B1, {"Id": "m1", "VideoId": "v1"}), (B1, {"Id": "m2", "VideoId": "v1"}), (B1, {"Id": "m3", "VideoId": "v9"}),
        (B2, {"Id": "m4", "VideoId": "v1"}), (B2, {"Id": "m5", "VideoId": "v2"}), (B2, {"Id": "m6", "VideoId": ""})])


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    write_feeds(spark, folder)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), folder)
    wh.run()
    return wh


def test_rejects_carry_exact_reasons(warehouse):
    got = {(r["source_file"], r["file_row"]): r["failure_reason"] for r in warehouse.reject_log().collect()}
    assert got == {
        ("b1/channel_feed.csv", 3): "Duplicate channel ID in batch; ",
        ("b2/channel_feed.csv", 4): "Null channel ID; ",
        ("b1/video_feed.csv", 4): "ViewsCount cannot be negative; ",
        ("b1/video_feed.csv", 5): "Duplicate video ID in batch; ",
        ("b2/video_feed.csv", 3): "Null Channel ID; LikesCount cannot be negative; Data type casting failure; ",
        ("b2/comment_feed.csv", 3): "Null Video ID; ",
    }


def test_audit_has_thirteen_rows_per_batch(warehouse):
    audit = warehouse.audit_log()
    assert audit.groupBy("_batch_id").count().collect() and all(
        r["count"] == 13 for r in audit.groupBy("_batch_id").count().collect())
    neg = audit.where((F.col("_batch_id") == B1) & (F.col("rule_type") == "duplicate_check")
                      & (F.col("table_name") == "silver.videos")).collect()[0]
    assert neg["failed_records_count"] == 1 and neg["status"] == "failed"


def test_dimensions_have_five_rows_with_history(warehouse):
    dim = {(r.channel_id, r.version): r for r in warehouse.dim_channels().collect()}
    assert set(dim) == {("UNKNOWN", 1), ("c1", 1), ("c1", 2), ("c2", 1), ("c3", 1)}
    assert dim[("c1", 1)].effective_end == datetime(2020, 2, 10) and not dim[("c1", 1)].is_current
    assert dim[("c1", 2)].name == "Aardvark" and dim[("c1", 2)].effective_start == datetime(2020, 2, 10)
    assert dim[("UNKNOWN", 1)].channel_sk == -1
    assert len({r.channel_sk for r in dim.values()}) == 5
    videos = {r.video_id: r for r in warehouse.dim_videos().collect()}
    assert set(videos) == {"UNKNOWN", "v1", "v2", "v3", "v5"} and videos["v1"].title == "One HD"
    assert videos["v1"]._created_at == datetime(2020, 1, 10) and videos["v1"]._updated_at == datetime(2020, 2, 10)


def test_facts_bind_versions_and_freeze_counts(warehouse):
    facts = {(r._batch_id, r.video_id): r for r in warehouse.facts().collect()}
    expect = {
        (B1, "v1"): ("c1", 1, 10000, 2, Decimal("0.0522"), Decimal("20.00")),
        (B1, "v2"): ("c2", 1, 1253, 0, Decimal("0.0080"), Decimal("2.51")),
        (B1, "v3"): (None, None, 0, 0, None, Decimal("0.00")),
        (B2, "v1"): ("c1", 1, 20000, 3, Decimal("0.0467"), Decimal("40.00")),
        (B2, "v5"): ("c1", 2, 2700000, 0, Decimal("0.0004"), Decimal("5400.00")),
    }
    assert {k: (r.bound_channel_id, r.channel_version, r.views_count, r.comments_count, r.engagement_rate,
                r.virtual_revenue) for k, r in facts.items()} == expect
    assert facts[(B1, "v3")].channel_sk == -1


def test_marts(warehouse):
    chan = {r.channel_id: tuple(r)[1:9] for r in warehouse.mart("mart_channel_performance").collect()}
    assert chan == {
        "c1": ("Alpha", 2, 2720000, 1900, 30, 3, Decimal("5440.00"), Decimal("0.0236")),
        "c2": ("Beta", 1, 1253, 10, 0, 0, Decimal("2.51"), Decimal("0.0080")),
        "UNKNOWN": ("Unknown Channel", 1, 0, 0, 0, 0, Decimal("0.00"), None),
    }
    cat = {r.category_id: tuple(r)[1:6] for r in warehouse.mart("mart_category_insights").collect()}
    assert cat == {"Music": (3, 2720000, 1900, Decimal("116.83"), "Five"),
                   "UNKNOWN": (1, 1253, 10, Decimal("0.00"), "Two")}
    kpi = warehouse.mart("mart_kpi_summary").collect()[0]
    assert tuple(kpi)[:8] == (1, 3, 4, 2721253, 1910, 3, Decimal("5442.51"), Decimal("0.0007"))
    assert kpi.updated_at == datetime(2020, 2, 10)


def test_replaying_the_last_batch_changes_nothing(warehouse):
    before = sorted(map(tuple, warehouse.facts().collect()))
    dims = sorted(map(tuple, warehouse.dim_channels().collect()))
    warehouse.run([warehouse.last()])
    assert sorted(map(tuple, warehouse.facts().collect())) == before
    assert sorted(map(tuple, warehouse.dim_channels().collect())) == dims
    assert warehouse.pending() == []


def test_integrity_audit_counts_each_fault(warehouse):
    tables = warehouse.tables()
    assert all(r.violations == 0 for r in audit(tables).collect())
    comments = tables["silver.comments"]
    tables["silver.comments"] = comments.unionByName(comments.where(F.col("_batch_id") == B2))
    tables["gold.dim_channels"] = tables["gold.dim_channels"].where("channel_sk <> -1")
    found = {(r.table_name, r.column_name, r.constraint_type): (r.rows_checked, r.violations) for r in audit(tables).collect()}
    assert len(found) == 12
    assert {k: v for k, v in found.items() if v[1]} == {
        ("silver.comments", "comment_id", "primary_key"): (7, 2),
        ("gold.fact_video_stats", "channel_sk", "foreign_key"): (5, 1)}


def test_staging_quarantines_rejected_rows(warehouse, spark, scratch):
    judged = split_feed(spark, warehouse.feeds.folder, VIDEOS, f"{scratch}/judged")
    rejected = judged.where("verdict = 'rejected'").select("source_file", "file_row", "Id", "_reject_reason")
    assert {tuple(r) for r in rejected.collect()} == {
        ("b1/video_feed.csv", 4, "v4", "ViewsCount cannot be negative; "),
        ("b1/video_feed.csv", 5, "v4", "Duplicate video ID in batch; "),
        ("b2/video_feed.csv", 3, "v6", "Null Channel ID; LikesCount cannot be negative; Data type casting failure; ")}
    staged = staged_videos(spark, warehouse.feeds.folder)
    assert sorted((r._batch_id, r.video_id, r.views_count) for r in staged.collect()) == [
        (B1, "v1", 10000), (B1, "v2", 1253), (B1, "v3", 0), (B2, "v1", 20000), (B2, "v5", 2700000)]


def test_csv_folders_read_back_as_the_rows_text(warehouse, spark):
    rejected = warehouse.csv_folders("rejected", "videos").select("Id", "_loaded_at", "_batch_id", "_reject_reason")
    assert {tuple(r) for r in rejected.collect()} == {
        ("v4", "2020-01-10 00:00:00", B1, "ViewsCount cannot be negative; "),
        ("v4", "2020-01-10 00:00:00", B1, "Duplicate video ID in batch; "),
        ("v6", "2020-02-10 00:00:00", B2, "Null Channel ID; LikesCount cannot be negative; Data type casting failure; ")}
    staged = staged_videos(spark, warehouse.feeds.folder)
    text = staged.select(*[F.col(c).cast("string") for c in staged.columns])
    written = warehouse.csv_folders("silver_batch", "videos").select(*staged.columns)
    assert sorted(map(str, written.collect())) == sorted(map(str, text.collect()))


def test_streams_see_each_batch_once(warehouse, spark):
    rates = {tuple(r) for r in streamed_reject_monitor(spark, warehouse.feeds.folder).collect()}
    assert rates == {(B1, 5, 2, 0.4), (B2, 3, 1, 1 / 3)}
    counts = {tuple(r) for r in streamed_comment_counts(spark, warehouse.feeds.folder).collect()}
    assert counts == {("v1", 3), ("v9", 1), ("v2", 1)}
    landed = {tuple(r) for r in streamed_ingest(spark, warehouse.feeds.folder).collect()}
    assert landed == {(B1, "channels", 3, 2, 1), (B1, "videos", 5, 3, 2), (B1, "comments", 3, 3, 0),
                      (B2, "channels", 4, 3, 1), (B2, "videos", 3, 2, 1), (B2, "comments", 3, 2, 1)}


def test_a_stream_goes_on_after_a_failure(warehouse, spark, scratch):
    seen, place = [], f"{scratch}/rows"

    def handle(b, rows):
        if b.batch_id == B2 and len(seen) == 1:
            seen.append("failed")
            raise RuntimeError("stopped half-way")
        seen.append((b.batch_id, rows.count()))

    for _ in feed_stream.arrivals(spark, warehouse.feeds.folder, [VIDEOS], warehouse.batches, place):
        try:
            feed_stream.process_arrived(spark, place, f"{scratch}/progress", warehouse.batches, handle)
        except Exception as error:
            assert "stopped half-way" in str(error)
    for _ in range(2):
        feed_stream.process_arrived(spark, place, f"{scratch}/progress", warehouse.batches, handle)
    assert seen == [(B1, 5), "failed", (B2, 3)]
