import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"


def by_brute_force(rows, is_anchor, count=5, least=80):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    dot = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    found = set()
    for key, vector, label, _ in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-dot(vector, v), k, lab) for k, v, lab, _ in rows if k != key)
        for s, positive, _ in [x for x in scored if x[2] == label][:count]:
            hard = [x for x in scored if x[2] != label and least * -s <= 100 * -x[0] <= 100 * -s][:count]
            found |= {(key, positive, rank, k, -s, -t) for rank, (t, k, _) in enumerate(hard, 1)}
    return found


def compare(spark, rows, monkeypatch=None):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in hn.mined_negatives(docs, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_brute_force(rows, lambda k: k % 10 == 0)
    return found


def made_up_rows(seed, n=400, clusters=6, spread=4, labels=3):
    """Rows in tight clusters, with small whole numbers so that many scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-40, 40, (clusters, 8))
    return [(i, (centres[i % clusters] + rng.integers(-spread, spread + 1, 8)).astype(float).tolist(), int(rng.integers(labels)), "x") for i in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_matches_brute_force(spark, seed):
    assert compare(spark, made_up_rows(seed, spread=1 + 3 * seed))


def test_several_trees_and_passes(spark, monkeypatch):
    monkeypatch.setattr(hn, "PASS_BYTES", 800)
    assert compare(spark, made_up_rows(5))


def test_odd_rows(spark):
    rows = made_up_rows(7, n=60)
    rows += [(None, [1.0] * 8, 1, "x"), (61, None, 1, "x"), (70, [1.0, None], 1, "x"), (71, [float("nan")] * 8, 1, "x"), (72, [float("inf")], 2, "x"),
             (80, [1.0, 2.0], None, "x"), (81, [9.0, 9.0], 1, "x"), (82, [], 1, "x"), (90, [3e9] * 8, 2, "x"), (91, [2e8 + 1] * 8, 1, "x"), (100, [0.0] * 8, 1, "x")]
    rows += [(83 + i, [20.0] * 8, i % 2, "x") for i in range(6)]  # one vector many times
    assert compare(spark, rows)
    assert hn.mined_negatives(spark.createDataFrame([], SCHEMA), F.col("id") > 0).count() == 0


def test_tree_has_least_length():
    vectors = np.random.default_rng(3).integers(0, 50, (40, 3)).astype(float)
    order, parents, edges = hn.spanning_tree(vectors)
    assert sorted(order) == list(range(40)) and parents[0] == -1 and (parents[1:] < np.arange(1, 40)).all()
    placed = vectors[order]
    assert np.allclose(edges[1:], np.linalg.norm(placed[1:] - placed[parents[1:]], axis=1))
    links = sorted((np.linalg.norm(vectors[i] - vectors[j]), i, j) for i in range(40) for j in range(i))
    group, total = list(range(40)), 0.0
    for length, i, j in links:
        if group[i] != group[j]:
            group, total = [group[i] if g == group[j] else g for g in group], total + length
    assert np.isclose(edges.sum(), total)


def test_bounds_pass_rows_over(monkeypatch):
    """On tight clusters, far fewer scores are computed than there are pairs."""
    import pyarrow as pa

    rows = made_up_rows(1, n=2000, clusters=4, spread=1)
    batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[2] for r in rows]), pa.array([r[1] for r in rows])], names=["id", "label", "vector"])
    some = [r for r in rows if r[0] % 10 == 0]
    anchors = hn.joined_anchors(np.array([r[0] for r in some]), np.array([r[2] for r in some]), np.array([r[1] for r in some]))
    scored = []
    exact = hn.scores_of
    monkeypatch.setattr(hn, "scores_of", lambda v, a: scored.append(len(v)) or exact(v, a))
    limits = lambda x, a, scores: ((anchors.vectors[a] ** 2).sum() * 0.9, np.inf)
    search = hn.best_rows(anchors, 8, lambda x, a, labels: labels == labels, limits, lambda x, a, s: np.arange(len(s)))
    list(search(iter([batch])))
    assert sum(scored) < 0.6 * len(rows) * len(some)
