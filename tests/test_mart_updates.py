"""Marts that follow each batch's changes, and lists of changes, against tables worked out anew."""

import random
from datetime import datetime

import pytest

from tests.test_two_batch_scenario import CHANNEL_COLUMNS, COMMENT_COLUMNS, VIDEO_COLUMNS, feed
from tributary.plans.change_feed import NOT_COMPARED, write_changes
from tributary.plans.warehouse import MARTS, Warehouse
from tributary.sources.feeds import Batch

BATCHES = [Batch(f"b{i}", "initial" if i == 1 else "incremental", datetime(2020, i, 10), i) for i in (1, 2, 3, 4)]


def write_random_feeds(spark, folder):
    """Videos change channel, category and length, lose views, and come with older or unknown grab times; b3 holds none."""
    draw = random.Random(5)
    feed(spark, folder, "channel_feed", CHANNEL_COLUMNS, [("b1", {"Id": "c1", "Name": "One"}), ("b2", {"Id": "c2"}), ("b4", {"Id": "c1", "Name": "First"})])
    feed(spark, folder, "comment_feed", COMMENT_COLUMNS, [("b1", {"Id": "m1", "VideoId": "v1"}), ("b4", {"Id": "m2", "VideoId": "v1"})])
    videos = [(b, {"Id": f"v{i}", "Title": f"{i} in {b}", "ChannelId": draw.choice(["c1", "c2", "c3"]), "ViewsCount": str(draw.randrange(4) * 16),
                   "LikesCount": str(draw.randrange(9)), "Length": draw.choice(["", "10.5", "7"]), "CategoryId": draw.choice(["", "Music", "News", b]),
                   "GrabDate": draw.choice(["", "2020-01-05", "2020-02-05", "2020-03-20"])})
              for b in ("b1", "b2", "b4") for i in range(16) if b == "b1" or draw.random() < 0.6]
    feed(spark, folder, "video_feed", VIDEO_COLUMNS, videos)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """The warehouse after four batches, with the batches whose marts were recomputed or needed a look at all snapshots."""
    place = tmp_path_factory.mktemp("updates")
    write_random_feeds(spark, f"{place}/feeds")
    wh = Warehouse(spark, f"{place}/warehouse", f"{place}/feeds", BATCHES, compact_every=2)
    refreshed, searched = [], []
    with pytest.MonkeyPatch.context() as patch:
        refresh, snapshots = wh.refresh_marts, wh.snapshots
        patch.setattr(wh, "refresh_marts", lambda b: (refreshed.append(b.batch_id), refresh(b)))
        patch.setattr(wh, "snapshots", lambda b: (searched.append(b.batch_id), snapshots(b))[1])
        wh.run()
    return wh, refreshed, searched


def test_updated_marts_equal_recomputed_ones(warehouse):
    wh, refreshed, searched = warehouse
    # Later batches look at all snapshots only where a category lost its top video.
    assert refreshed == ["b1"] and "b3" not in searched and len(searched) > 1
    marts = lambda b: {name: sorted(map(str, wh.mart(name, b).collect())) for name in MARTS}
    for b in BATCHES:
        updated = marts(b)
        wh.refresh_marts(b)
        assert marts(b) == updated and all(updated.values())


def test_changes_add_up_to_the_gold_tables(warehouse, spark, scratch):
    wh, _, _ = warehouse
    found = write_changes(wh, f"{scratch}/changes").collect()
    assert len({(r.batch_id, r.table_name, r.row_key) for r in found}) == len(found)
    changes = {(r.batch_id, r.row_key): (r.change, r.changed_columns) for r in found if r.table_name == "dim_channels"}
    assert changes == {("b1", "UNKNOWN|1"): ("insert", []), ("b1", "c1|1"): ("insert", []), ("b2", "c2|1"): ("insert", []),
                       ("b4", "c1|1"): ("update", ["effective_end", "is_current"]), ("b4", "c1|2"): ("insert", [])}
    assert {r.change for r in found if r.table_name == "mart_category_insights"} == {"insert", "update", "delete"}
    final = {name.removeprefix("gold."): rows for name, rows in wh.tables().items() if name.startswith("gold.")}
    assert set(final) == {r.table_name for r in found}
    for name, table in final.items():
        columns = [c for c in table.columns if c not in NOT_COMPARED and c != "_batch_id"]
        rows = {}
        for r in spark.read.parquet(f"{scratch}/changes/{name}").orderBy("_batch_id").collect():
            key = (r._batch_id, r.row_key) if name == "fact_video_stats" else r.row_key
            assert (r.change == "insert") == (key not in rows)
            rows[key] = str([r[c] for c in columns])
            if r.change == "delete":
                del rows[key]
        assert sorted(rows.values()) == sorted(str([r[c] for c in columns]) for r in table.collect())


def test_changes_behind_the_marts_are_worked_out_once(warehouse):
    changed = warehouse[0].changed_snapshots(BATCHES[1])
    assert changed.count() > 0 and "Aggregate" not in changed._jdf.queryExecution().executedPlan().toString()
