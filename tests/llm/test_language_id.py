"""Language predictions on held-out texts and odd rows."""

from pyspark.sql import functions as F

from tributary.llm import language_id
from tributary.llm.reports import language_report


def test_held_out_accuracy(spark, data_root):
    found = language_report(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    share = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert share[0] > 0.97
    assert abs(share[0] - share[1]) < 0.05


def test_odd_rows(spark, odd_docs):
    texts = [("de", "der Hund und die Katze"), ("en", "the dog and the cat")] * 20
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id int, lang string, text string")
    model = language_id.train(docs)
    found = odd_docs.select("text", language_id.predicted(F.col("text"), model, spark).alias("p")).collect()
    for row in found:
        unknown = not any(c.isalpha() for c in row.text or "")
        assert (row.p.language == "und") == unknown and (row.p.score == 0) == unknown and row.p.score <= 1
    assert language_id.accepted(odd_docs, model, 0.0).count() == sum(r.p.language != "und" for r in found)
    nothing = language_id.train(docs.limit(0))
    assert odd_docs.select(language_id.predicted(F.col("text"), nothing, spark).alias("p")).where("p.language <> 'und'").count() == 0


def test_other_columns_do_not_clash(spark, odd_docs):
    docs = odd_docs.withColumns({"rows": F.lit(1), "grams": F.lit(2), "language": F.lit("zz"), "key": F.lit(3)})
    assert language_id.train(docs).languages == language_id.train(odd_docs).languages == ["x"]
