"""Reject trend and column profile over a small feed made up for the test."""

from datetime import datetime

import pytest

from tributary.plans.entities import ENTITIES
from tributary.plans.monitoring import feed_profile, reject_trend


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Two batches; the second brings no rows at all."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    batches = [("b1", "initial", datetime(2024, 1, 7), "b1"), ("b2", "incremental", datetime(2024, 1, 14), "b2")]
    spark.createDataFrame(batches, "batch_id string, batch_type string, processed_at timestamp_ntz, source_dir string").write.parquet(f"{folder}/feed_batches.parquet")
    names = {"channels": [("c1", "A"), ("c1", "a "), ("", None), ("c2", "\u3000")], "videos": [], "comments": []}
    for e in ENTITIES:
        rows = [(*values, *[None] * (len(e.raw_columns) - 2), "b1", "b1/f.csv", i) for i, values in enumerate(names[e.name], 1)]
        schema = ", ".join([f"{c} string" for c in e.raw_columns] + ["batch_id string, source_file string, file_row bigint"])
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{e.feed_table}.parquet")
    return folder


def test_reject_trend(spark, feeds):
    rows = {(r.batch_id, r.entity, r.message): r for r in reject_trend(spark, feeds).collect()}
    assert len(rows) == 2 * sum(len({r.message for r in e.rules}) for e in ENTITIES)
    for message in ("Null channel ID", "Duplicate channel ID in batch"):
        r = rows["b1", "channels", message]
        assert (r.raw_count, r.rejected_count, r.reject_rate, r.message_rows, r.message_share) == (4, 2, 0.5, 1, 0.5)
        r = rows["b2", "channels", message]
        assert (r.raw_count, r.rejected_count, r.reject_rate, r.message_rows, r.message_share) == (0, 0, None, 0, None)


def test_feed_profile(spark, feeds):
    rows = {(r.batch_id, r.feed, r.column_name): tuple(r)[3:] for r in feed_profile(spark, feeds).collect()}
    assert len(rows) == 2 * sum(len(e.raw_columns) for e in ENTITIES)
    assert rows["b1", "channels", "Id"] == (4, 0, 1, 3, 2)
    assert rows["b1", "channels", "Name"] == (4, 1, 1, 3, 2)
    assert rows["b1", "channels", "Tags"] == (4, 4, 0, 0, None)
    assert rows["b2", "channels", "Id"] == rows["b1", "videos", "Id"] == (0, 0, 0, 0, None)
