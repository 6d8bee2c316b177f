"""Row numbers that outlive caches, exact cuts, and folders that may be missing."""

from pyspark.sql import functions as F

from tributary.functions import normalize_metric, strip_unicode
from tributary.operators.keys import assign_dense_keys, batch_keys
from tributary.operators.select import ordered_split
from tributary.sources import files


def test_numbers_do_not_depend_on_caches(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"))
    numbered = assign_dense_keys(rows, ["k"], 10, "n")
    spark.catalog.clearCache()
    found = sorted((r.k, r.n) for r in numbered.collect())
    assert [n for _, n in found] == list(range(11, 5011))
    assert assign_dense_keys(rows.limit(0), ["k"], 0, "n").count() == 0


def test_split_takes_the_exact_share(spark):
    split = ordered_split(spark.range(90), ["id"], 0.7, "a", "b")
    assert {r.split: r["count"] for r in split.groupBy("split").count().collect()} == {"a": 63, "b": 27}


def test_counters_out_of_range_are_null(spark):
    values = ["9223372036854775807", "-9223372036854775808", "9223372036854774784", " 1.5k　"]
    row = spark.createDataFrame([(v,) for v in values], "v string").select(normalize_metric(F.col("v"))).collect()
    assert [r[0] for r in row] == [None, None, 9223372036854774784, 1500]


def test_strip_takes_every_kind_of_white_space(spark):
    value = " 　\t\x1f a b ​\r\n "
    row = spark.createDataFrame([(value,)], "v string").select(strip_unicode(F.col("v"))).first()
    assert row[0] == "a b ​"


def test_new_rows_of_a_batch_get_keys_of_their_own(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    first = {r.k: r.n for r in batch_keys(rows.repartition(7), "k", 3, "n").collect()}
    assert len(set(first.values())) == 5000 and min(first.values()) > 0
    assert first == {r.k: r.n for r in batch_keys(rows.coalesce(1), "k", 3, "n").collect()}
    assert min(r.n for r in batch_keys(rows.limit(5), "k", 4, "n").collect()) > max(first.values())


def test_files_are_seen_where_spark_reads_them(spark, scratch):
    assert not files.exists(spark, f"{scratch}/none") and files.names_in(spark, f"{scratch}/none") == []
    spark.range(1).write.parquet(f"{scratch}/table")
    assert files.is_written(spark, f"{scratch}/table") and not files.is_written(spark, scratch)
    files.create_empty(spark, f"{scratch}/marks/1")
    assert files.names_in(spark, f"{scratch}/marks") == ["1"]
