"""Benchmark windows in documents against a direct search."""

import re

from pyspark.sql import functions as F

from tributary.llm import decontaminate
from tributary.llm.reports import contamination_report


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    result = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items
        result.append((key, len(w), len(hit), sorted(map(str, found))))
    return sorted(result, key=str)


def found_hits(docs, items):
    found = decontaminate.find_contamination(docs, items)
    rows = found.select("doc.doc_id", "n_words", decontaminate.words_hit(F.col("spans")), "items").collect()
    return sorted(((*r[:3], list(r[3])) for r in rows), key=str)


def test_corpus(spark, data_root, corpus):
    docs, items = corpus("documents"), corpus("benchmark")
    expected = plain_hits(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert found_hits(docs, items) == expected
    assert any(r[2] for r in expected)
    report = contamination_report(spark, f"{data_root}/sf0.001")
    assert report.where("contaminated").count() == sum(bool(r[2]) for r in expected)


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame(
        [(1, "ONE, two"), (2, "b-c-d-e-f-g-h-i-j-k-l"), (2, "tail"), (3, None), (4, "!?"), (5, "x " * 30), (6, "one")], "item_id int, text string")
    assert found_hits(odd_docs, items) == plain_hits([(r.doc_id, r.text) for r in odd_docs.collect()], items.collect())
    assert found_hits(odd_docs.limit(0), items) == []
    clean = found_hits(odd_docs, items.limit(0))
    assert len(clean) == odd_docs.count() and not any(r[2] for r in clean)


def test_removal(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two three! And this."), (2, "clean")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    assert [r.doc_id for r in decontaminate.decontaminated(docs, items).collect()] == [2]
    cut = decontaminate.decontaminated(docs, items, action="spans").orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["Keep this. ! And this.", "clean"]
