import re
from collections import defaultdict
from itertools import permutations

import pyarrow as pa
from pyspark.sql import functions as F

from tributary.llm import filter_audit, reports
from tributary.llm.words import SPACED, blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, labels):
    """Each order applied to each document, one after another."""
    first, failing = {}, []
    for key, text, part in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": any(c in "#$%&*|" for c in text),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "E": text in first}
        first.setdefault(text, key)
        failing.append((part or "", {k for k, v in fails.items() if v}, labels.get(key, (0, 0))))
    found, removed_by = defaultdict(lambda: [0] * 6), defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (good, toxic) in failing:
            gone = False
            for step, name in enumerate(order, 1):
                row = found[part, order, step]
                hit = name in fails
                row[3] += fails == {name}
                row[2] += hit and gone
                if hit and not gone:
                    row[1] += 1
                    row[4] += good == 1
                    row[5] += toxic == 1
                    removed_by[part, name] += 1
                gone = gone or hit
                row[0] += not gone
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_report_matches_one_document_after_another(spark, scratch):
    long = " ".join(f"w{i}" for i in range(230))
    texts = [None, "", "", long, long, long, long + " | #", "THE CAT " * 150, "the cat " * 150, "Été 你好 \U0001f600 " * 90, long.upper(), long + "\n",
             "a" * 30000, "one", " \t ", "x y " * 120 + "$", long + " $"]
    rows = [(i, t, [None, "", "en", "fr"][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(texts), 2)}
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = reports.filter_report(spark, scratch)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected(rows, labels)


def test_distinct_words_are_compared_byte_by_byte(monkeypatch):
    texts = ["a A a aa b", "", "abcdefgh abcdefghi abcdefgh abcdefghj", "x" * 5000 + " " + "x" * 5000 + " " + "x" * 4999 + "y", "a b a"]
    block = next(blocks(pa.array(texts), SPACED))
    wanted = [len(set(t.split())) for t in texts]
    assert filter_audit.distinct_counts(block).tolist() == wanted
    monkeypatch.setattr(type(block), "hashes", lambda self: self.starts.astype("uint64") * 0)  # every hash collides
    assert filter_audit.distinct_counts(block).tolist() == wanted


def test_odd_rows(spark, odd_docs):
    filters = {"S": F.expr("words < 2")}
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1)], "doc_id bigint, good int")
    found = filter_audit.failed_combinations(odd_docs, filters, copies="C", outcomes=labels, marks=["good"]).collect()
    assert sum(r["documents"] for r in found) == odd_docs.count()
    assert {r["failed"]: (r["documents"], r["good"]) for r in found} == {"": (5, 0), "S": (4, 1), "CS": (2, 0), "C": (1, 0)}
    empty = filter_audit.failed_combinations(odd_docs.limit(0), filters, copies="C")
    assert filter_audit.interactions(empty, "SC").count() == 0
