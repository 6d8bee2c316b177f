"""Each stage of the corpus pipeline on small documents made up for the test, odd rows included."""

import random

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rows int, toxic int"


def words(rnd, n):
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def rows_of(texts):
    """Documents with two more columns, named like working columns."""
    return [(i, text, "en", f"s{i % 2}", None if text is None else len(text), i, 0) for i, text in enumerate(texts)]


def test_unknown_languages_go(spark, corpus):
    docs = corpus("documents")
    kept = {r.doc_id for r in stages.known_languages(spark, docs.selectExpr("*", "1 as rows"), "").collect()}
    assert len(kept) > 0.95 * docs.where("text rlike '[a-z]{3}'").count()
    assert not kept & {r.doc_id for r in docs.where("text is null").collect()}


def test_each_stage_acts_on_what_it_is_given(spark, scratch):
    rnd = random.Random(7)
    shared, long, clean, asked = words(rnd, 30), words(rnd, 2000), words(rnd, 60), words(rnd, 12)
    spark.createDataFrame([("q1", asked.upper())], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def kept(apply, texts):
        found = apply(spark, spark.createDataFrame(rows_of(texts), COLUMNS), scratch)
        assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        found = {r.doc_id: r for r in found.collect()}
        assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.rows == i for i, r in found.items())
        return {i: r.text for i, r in found.items()}

    texts = [f"{shared}\nfirst", f"second\n{shared}", shared, clean, None, ""]
    assert kept(stages.without_repeated_passages, texts) == {0: texts[0], 1: "second", 3: clean, 4: None, 5: ""}
    texts = [long, clean, f"{long} more", clean, None, "", " "]
    assert kept(stages.one_of_each_group, texts) == {0: long, 1: clean, 4: None}
    texts = [clean, f"{shared} {asked} {shared}", None, "", shared]
    assert kept(stages.without_benchmarks, texts) == {0: clean, 2: None, 3: "", 4: shared}
    for apply in (stages.without_repeated_passages, stages.one_of_each_group, stages.without_benchmarks):
        assert kept(apply, []) == {}


def test_the_mix_takes_half_as_much_again(spark):
    rnd = random.Random(8)
    texts = [words(rnd, 50) for _ in range(40)]
    mix = stages.training_mix(spark, spark.createDataFrame(rows_of([*texts, None, ""]), COLUMNS), "").collect()
    assert abs(sum(len(r.text.split()) for r in mix) - 3000) <= 100
    assert all(r.n_chars == len(r.text) for r in mix)
