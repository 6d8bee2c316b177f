"""Operators against brute-force versions on small hand-built rows, odd rows included."""

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators import ledger
from tributary.operators.keys import assign_dense_keys
from tributary.operators.merge import current_rows, opened_versions, unknown_channel, with_validity
from tributary.operators.quality import flag_repeats
from tributary.operators.select import latest_per_key, null_last_desc_order, top_per_group


def test_repeats_match_a_window_with_hot_keys_and_copies(spark):
    rows = []
    for i in range(400):  # one hot key holds most rows, with exact copies of its first row
        rows.append(("b1", "hot", "f1", i // 2, i))
    rows += [("b1", "x", "f2", 1, 1000), ("b1", "x", "f1", 9, 1001), ("b2", "x", "f1", 1, 1002),
             ("b1", None, "f1", 1, 1003), ("b1", None, "f1", 2, 1004)]
    df = spark.createDataFrame(rows, "batch string, k string, f string, r long, rid long")
    flagged = flag_repeats(df, ["batch"], "k", ["f", "r"], "rid")
    assert "hashpartitioning" not in flagged._jdf.queryExecution().toString()  # the rows stay where they are
    got = {row.rid: row._is_duplicate for row in flagged.collect()}
    w = Window.partitionBy("batch", "k").orderBy("f", "r", "rid")
    brute = df.withColumn("d", F.when(F.col("k").isNull(), False).otherwise(F.row_number().over(w) > 1))
    assert got == {row.rid: row.d for row in brute.collect()}


def test_dense_keys_equal_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    got = assign_dense_keys(df, ["k"], 100, "sk").select("k", "sk")
    brute = df.withColumn("sk", F.row_number().over(Window.orderBy("k")) + 100)
    assert sorted(got.collect()) == sorted(brute.collect())


def test_state_takes_later_rows_with_nulls_and_never_loses_keys(spark):
    first, second = [("a", "1", 1), ("b", "2", 1)], [("b", None, 2), ("c", "3", 2)]
    for rows in (first + second, second + first, first + second + second):
        log = spark.createDataFrame(rows, "k string, v string, n int")
        assert sorted(tuple(r)[:2] for r in current_rows(log, "k", ["n"]).select("k", "v").collect()) == [("a", "1"), ("b", None), ("c", "3")]


def test_versions_open_on_tracked_changes_only(spark):
    """Batches applied one after another: a change, NULL equal to NULL, a new key, nothing new."""
    kinds = "channel_id string, name string, keywords string, tags string"
    log = unknown_channel(spark, datetime(2024, 1, 1))
    batches = [[("c", "x", None, None), ("d", "y", "k", "t")], [("c", "x", None, None), ("d", "y", None, "t")], [("d", "y", None, "t"), ("e", "z", "", "")]]
    for i, rows in enumerate(batches, 1):
        opened = opened_versions(log, spark.createDataFrame(rows, kinds), datetime(2024, 1, i))
        log = log.unionByName(opened.withColumn("channel_sk", F.lit(i).cast("bigint")))
    dim = {(r.channel_id, r.version): (r.effective_start.year, str(r.effective_end)[:10], r.is_current, r._updated_at.day) for r in with_validity(log).collect()}
    assert dim == {("UNKNOWN", 1): (1900, "9999-12-31", True, 1), ("c", 1): (1900, "9999-12-31", True, 1), ("e", 1): (1900, "9999-12-31", True, 3),
                   ("d", 1): (1900, "2024-01-02", False, 2), ("d", 2): (2024, "9999-12-31", True, 2)}


def test_latest_treats_null_time_as_latest_and_later_load_wins_ties(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    df = spark.createDataFrame([("v", t1, 1, 10), ("v", t2, 2, 20), ("v", t2, 3, 30), ("w", None, 1, 5),
                                ("w", t2, 2, 6)], "video_id string, grab_date timestamp_ntz, fk long, n long")
    got = {r.video_id: r.n for r in latest_per_key(df, ["video_id"], null_last_desc_order("grab_date", "fk")).collect()}
    assert got == {"v": 30, "w": 5}


def test_top_per_group_breaks_ties_by_smallest_id(spark):
    df = spark.createDataFrame([("m", "b", 5, "B"), ("m", "a", 5, "A"), ("m", "c", 1, "C"), ("x", "z", 0, None)],
                               "g string, id string, v long, title string")
    got = {r.g: (r.id, r.title) for r in top_per_group(df, "g", "v", "id", ["title"]).collect()}
    assert got == {"m": ("a", "A"), "x": ("z", None)}


def test_run_ledger_restarts_duplicates_and_open_runs(spark):
    def t(minute):
        return datetime(2024, 1, 1, 0, minute)

    events = spark.createDataFrame([
        # made-up run events for the test
        (1, "r1", "b1", "silver", "running", t(0), None, None, None, None, None, None),
        (2, "r1", "b1", "silver", "failed", t(1), None, None, None, None, "boom", "trace\nline"),
        (3, "r1", "b1", "silver", "running", t(5), None, None, None, None, None, None),
        (4, "r1", "b1", "silver", "success", t(7), 10, 8, 0, 2, None, None),
        (4, "r1", "b1", "silver", "success", t(7), 10, 8, 0, 2, None, None),
        (5, "r2", "b2", "gold", "running", t(9), None, None, None, None, None, None),
    ], "event_id long, run_id string, batch_id string, step string, status string, event_time timestamp_ntz, "
       "records_processed long, records_inserted long, records_updated long, records_rejected long, "
       "error_message string, stack_trace string")
    runs = {r.run_id: r for r in ledger.run_ledger(events).collect()}
    assert runs["r1"].status == "success" and runs["r1"].start_time == t(5)
    assert str(runs["r1"].duration_seconds) == "120.00" and runs["r1"].records_rejected == 2
    assert runs["r2"].status == "running" and runs["r2"].end_time is None
    assert [r.event_id for r in ledger.error_log(events).collect()] == [2]
