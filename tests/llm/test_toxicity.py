"""Toxicity scores on held-out labels and odd rows."""

from pyspark.sql import functions as F

from tributary.llm import toxicity
from tributary.llm.reports import toxicity_report


def test_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = toxicity_report(spark, f"{data_root}/sf0.1")
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    held = found.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in held}
    print(n)
    assert n[1, 1] > 0.7 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) < 0.01 * n[0, 0]


def test_odd_rows(spark, odd_docs):
    """Made-up insults; documents with null, repeated and missing labels."""
    texts = [(i, "you are a total blorf and a zump " * 3 if i % 3 == 0 else f"a calm line about tea number {i}") for i in range(150)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.unionByName(labels.limit(5)))
    assert toxicity.scored(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert toxicity.scored(odd_docs, unlabelled).where("score = 0").count() == odd_docs.count()
    assert toxicity.scored(odd_docs.limit(0), model).count() == 0


def test_other_columns_do_not_clash(spark, odd_docs):
    docs = odd_docs.withColumns({"toxic": F.lit("no"), "rows": F.lit(1), "weight": F.lit(2)})
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(6)], "doc_id bigint, toxic int, text string")
    assert toxicity.train(docs, labels).base_rate == toxicity.train(odd_docs, labels).base_rate
