"""The mix's shares, limits and texts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm import mixing
from tributary.llm.reports import mixing_report


def test_capped_shares():
    assert mixing.capped_shares([100, 100], [3, 1], 200, 2) == [150, 50]
    assert mixing.capped_shares([10, 100, 90], [3, 1, 2], 300, 2) == pytest.approx([20, 280 / 3, 280 * 2 / 3 if 280 * 2 / 3 <= 180 else 180], rel=0.1)
    assert mixing.capped_shares([0, 0], [1, 1], 0, 2) == [0, 0]
    shares = mixing.capped_shares([5, 50, 500, 5000], [3, 1, 2, 3], 1.5 * 5555, 2)
    assert sum(shares) == pytest.approx(1.5 * 5555) and all(s <= 2 * n for s, n in zip(shares, [5, 50, 500, 5000]))


def test_report_meets_targets(spark, data_root):
    rows = mixing_report(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing_report(spark, f"{data_root}/sf0.001").collect()))
    sources = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sources[r.source_size, r.target] += r.taken
    for (_, target), taken in sources.items():
        assert abs(taken - target) <= 1


def test_mix_holds_whole_passages_in_order(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}.{j}" for j in range(i % 40)), "ab"[i % 2], 7) for i in range(300)], "doc_id int, text string, source string, slot int")
    mix = mixing.mixed_texts(docs, (1, 2), share=1.0, block_words=50).collect()
    taken = defaultdict(list)
    for r in mix:
        taken[r.doc_id] += r.text.split()
    assert sum(map(len, taken.values())) == sum(i % 40 for i in range(300))
    for i, words in taken.items():
        assert set(words) <= {f"w{i}.{j}" for j in range(i % 40)} and max(map(words.count, words)) <= 2
    early = [r for r in mix if r.slot < max(x.slot for x in mix) / 4]
    share = sum(len(r.text.split()) for r in early if r.source == "b") / sum(len(r.text.split()) for r in early)
    assert share == pytest.approx(2 / 3, abs=0.1)


def test_odd_rows(odd_docs):
    rows, sources, pieces = mixing.mixed(odd_docs, (3, 1, 2), share=1.5)
    total = rows.agg(F.sum("size")).first()[0]
    assert rows.count() == odd_docs.count()
    assert abs(pieces.agg(F.sum("words")).first()[0] - 1.5 * total) <= 1
    assert mixing.mixed_texts(odd_docs.limit(0), (1,)).count() == 0


def test_texts_are_cut_only_once(odd_docs):
    plan = mixing.mixed_texts(odd_docs, (3, 1, 2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("passages(") == 1


def test_pieces_keep_the_white_space_around_them(spark):
    texts = ["  über  a\tb \n c  ", "", " ", "x", "\n d e f g "] * 20
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, source string").coalesce(1)
    mix = mixing.mixed_texts(docs, (1,), share=1.0, block_words=7).collect()
    taken = defaultdict(str)
    for r in sorted(mix, key=lambda r: r.slot):
        taken[r.doc_id] += r.text
    assert taken == {i: t for i, t in enumerate(texts) if t.split()}
