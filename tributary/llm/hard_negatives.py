"""Hard negatives: rows of another label that score nearly as high for an anchor as a positive does.

The score of a row is its inner product with an anchor. Anchors are tied together in spanning
trees of least distance. If a row's score at a parent anchor is known to lie in some range,
its score at a child lies in that range plus or minus the distance of the two anchors times the
row's norm (Cauchy-Schwarz). Rows whose range misses the scores that are wanted at an anchor
are passed over; all others are scored exactly. So a result never depends on how well the
bounds work: they only save work, much of it where anchors lie close together.

Scale. The anchors are the query set of a search over all rows. They go to the tasks in passes
of at most ``PASS_BYTES``, and each task keeps a few best rows for each anchor, so neither the
anchors nor the rows of a label are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PASS_BYTES = 32 << 20
TREE_SIZE = 1024  # anchors for each spanning tree
CHUNK_ROWS = 2048
WORK = 1 << 31  # scores for each task
EXACT = 2.0**53  # whole numbers up to here are exact as doubles
BEST = "anchor_id bigint, row_id bigint, score bigint"


@dataclass
class Anchors:
    """The anchors of one pass, parents before their children."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray  # index of each one's parent, -1 for a root
    edges: np.ndarray  # distance to the parent


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prim's algorithm: vectors in the order they join the tree, their parents, the edges' lengths."""
    n = len(vectors)
    order, parents, edges = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    near, distance, open_ = np.full(n, -1), np.full(n, np.inf), np.ones(n, bool)
    here = 0
    for i in range(n):
        if i:
            here = int(np.argmin(np.where(open_, distance, np.inf)))
        order[i], parents[i], edges[i] = here, near[here], distance[here] if i else 0.0
        open_[here] = False
        new = np.sqrt(((vectors - vectors[here]) ** 2).sum(axis=1))
        closer = new < distance
        near[closer], distance[closer] = i, new[closer]
    return order, parents, edges


def joined_anchors(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Spanning trees over all anchors, ``TREE_SIZE`` at a time."""
    parts = []
    for at in range(0, len(ids), TREE_SIZE):
        order, parents, edges = spanning_tree(vectors[at : at + TREE_SIZE])
        parts.append((order + at, np.where(parents < 0, -1, parents + at), edges))
    order, parents, edges = (np.concatenate(x) for x in zip(*parts))
    return Anchors(ids[order], labels[order], vectors[order], parents, edges)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, offsets = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    result = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    result[row, np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return result


def scores_of(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * vectors.shape[1] < EXACT:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def best_rows(anchors: Anchors, width: int, wanted: Callable[[Anchors, int, np.ndarray], np.ndarray],
              limits: Callable[[Anchors, int, np.ndarray], tuple[float, float]], keep: Callable[[Anchors, int, np.ndarray], np.ndarray]):
    """For ``mapInArrow``: the best rows of each task for each anchor.

    ``wanted`` marks the labels that count, ``limits`` gives the range of scores that matter given
    the scores held so far, ``keep`` the places of the rows to hold, from scores in falling order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in anchors.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = matrix(part.column("vector"), width)
                norms = np.sqrt((vectors**2).sum(axis=1))
                low, high = np.empty((2, min(TREE_SIZE, len(anchors.ids)), len(ids)))  # for the anchors of one tree
                for a, parent in enumerate(anchors.parents):
                    here, above = a % TREE_SIZE, parent % TREE_SIZE
                    if parent < 0:
                        low[here] = high[here] = exact = scores_of(vectors, anchors.vectors[a])
                    else:
                        # A little more than the bound, for the rounding of roots and products.
                        reach = anchors.edges[a] * norms * (1 + 1e-9) + 1
                        low[here], high[here] = low[above] - reach, high[above] + reach
                    least, most = limits(anchors, a, held[a][0])
                    chosen = np.flatnonzero(wanted(anchors, a, labels) & (ids != anchors.ids[a]) & (high[here] >= least) & (low[here] <= most))
                    if parent < 0:
                        exact = exact[chosen]
                    else:
                        exact = scores_of(vectors[chosen], anchors.vectors[a])
                        low[here, chosen] = high[here, chosen] = exact
                    inside = (exact >= least) & (exact <= most)
                    if inside.any():
                        scores = np.concatenate([held[a][0], exact[inside]])
                        rows = np.concatenate([held[a][1], ids[chosen[inside]]])
                        order = np.lexsort((rows, -scores))
                        order = order[keep(anchors, a, scores[order])]
                        held[a] = scores[order], rows[order]
        sizes = [len(s) for s, _ in held]
        scores, rows = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*held))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(anchors.ids, sizes)), pa.array(rows), pa.array(scores)], names=["anchor_id", "row_id", "score"])

    return run


def usable_rows(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Rows with a key, a label and a vector of finite numbers only: ``id``, ``label``, ``vector``."""
    values = rows[f"`{vector}`"].cast("array<double>")
    known = rows.select(rows[f"`{key}`"].cast("bigint").alias("id"), rows[f"`{label}`"].cast("bigint").alias("label"), values.alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))


def mined_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                    key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its best positives.

    Vectors hold whole numbers; the shorter of two counts as filled up with zeros. Rows go by
    falling score, ties by smaller key. The positives of an anchor are the first other rows of its label; for
    each, the first rows of other labels whose score lies between ``least_percent`` percent of the positive's score and
    that score are returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. ``is_anchor`` is a condition on ``id``, the key, and ``label``.

    Rows without a key, a label or a vector, or with a component that is null or not finite, take no part. A repeated row
    is a row of its own, except that no row with an anchor's key serves that anchor; an anchor that repeats counts once,
    with its smallest label and vector.
    """
    known = usable_rows(rows, key, vector, label)
    spark = rows.sparkSession
    queries = known.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").orderBy("id")
    size = known.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.count_if(is_anchor).alias("anchors")).first()
    width = max(size["width"] or 0, 1)
    passes = 1 + size["anchors"] * width * 8 // PASS_BYTES
    tasks = 1 + size["rows"] * min(size["anchors"], PASS_BYTES // (8 * width)) // WORK
    spread = known.repartition(tasks) if tasks > 1 else known
    found = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for number in range(passes):
        batch = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        if not batch.num_rows:
            continue
        anchors = joined_anchors(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"], width))
        best = positive_rows(spread, anchors, width, positives)
        found = found.unionByName(negative_rows(spread, anchors, best, width, negatives, least_percent))
    return found


def positive_rows(rows: DataFrame, anchors: Anchors, width: int, count: int) -> DataFrame:
    """The best rows of each anchor's own label."""

    def limits(anchors: Anchors, a: int, scores: np.ndarray) -> tuple[float, float]:
        return (scores[-1] if len(scores) == count else -np.inf), np.inf

    search = best_rows(anchors, width, lambda x, a, labels: labels == x.labels[a], limits, lambda x, a, scores: np.arange(min(count, len(scores))))
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id"))
    best = rows.mapInArrow(search, BEST).withColumn("place", place).where(F.col("place") <= count)
    return best.select("anchor_id", "place", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))


def negative_rows(rows: DataFrame, anchors: Anchors, positives: DataFrame, width: int, count: int, least_percent: int) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within reach of the positive's score."""
    table = positives.orderBy("anchor_id", "place").toArrow()
    place = {int(x): i for i, x in enumerate(anchors.ids)}
    tops: list[list[int]] = [[] for _ in place]
    for anchor, score in zip(table["anchor_id"].to_pylist(), table["positive_score"].to_pylist()):
        tops[place[anchor]].append(score)

    def limits(anchors: Anchors, a: int, scores: np.ndarray) -> tuple[float, float]:
        return (tops[a][-1] * least_percent / 100 - 1, tops[a][0]) if tops[a] and tops[a][0] >= 0 else (np.inf, -np.inf)

    def keep(anchors: Anchors, a: int, scores: np.ndarray) -> np.ndarray:
        firsts = np.searchsorted(-scores, [-t for t in tops[a]])
        return np.unique(np.concatenate([np.arange(f, min(f + count, len(scores))) for f in firsts]))

    search = best_rows(anchors, width, lambda x, a, labels: labels != x.labels[a], limits, keep)
    known = rows.sparkSession.createDataFrame(table)
    within = "100 * score <= 100 * positive_score and 100 * score >= least * positive_score"
    pairs = rows.mapInArrow(search, BEST).join(known, "anchor_id").withColumn("least", F.lit(least_percent)).where(within)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
