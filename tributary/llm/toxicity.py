"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are the density of lexicon words and word stems, how often those stand near a
word that addresses the reader, and the rates of capitals, exclamation and question marks,
and symbols or digits hidden inside words. The lexicon is learned too: words and stems that
labelled toxic texts hold far more often than chance allows. Learning uses a bounded sample of
``sample_rows`` labelled texts of either kind; a third of it calibrates the trees' output to
probabilities by isotonic regression. Every text is then scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.folds import sampled
from tributary.llm.storage import packed, staged
from tributary.llm.words import ALPHANUMERIC, Block, blocks, mixed

STEMS = (0, 4, 5)  # bytes of a word that make a term; 0: the whole word
MAX_TERMS = 10_000
REACH = 5
#: Words that address the reader in English, German, French and Spanish.
ADDRESS = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "usted", "ustedes", "tú", "ti")


@dataclass
class ToxicityModel:
    lexicon: np.ndarray  # sorted hashes of terms
    trees: GBTClassificationModel | None  # None: the labels are all alike
    curve: IsotonicRegressionModel | None
    base_rate: float


def term_hashes(block: Block) -> list[np.ndarray]:
    """For each kind of term, the hash of each word's term."""
    return [mixed(block.hashes(prefix) + np.uint64(prefix)) for prefix in STEMS]


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct words and stems of a text."""

    @arrow_udf("array<bigint>")
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts, ALPHANUMERIC):
            terms = term_hashes(block)
            for a, b in zip(block.first, block.first[1:]):
                found.append(np.unique(np.concatenate([t[a:b] for t in terms])).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return run(text)


def learned_lexicon(sample: DataFrame) -> np.ndarray:
    """Terms of toxic texts whose share of toxic texts chance does not explain.

    Chance: every text with the term is toxic with the sample's share. The evidence is the
    logarithm of the odds against at least this many toxic texts (Chernoff's bound), and must
    exceed what the best of all terms reaches by luck.
    """
    texts, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    share = toxic / texts
    terms = sample.select("toxic", F.explode(distinct_terms(F.col("text"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    own = F.col("t") / F.col("n")
    clean = F.when(own < 1, (F.col("n") - F.col("t")) * F.log((1 - own) / (1 - share))).otherwise(0.0)
    evidence = F.when(own > share, F.col("t") * F.log(own / share) + clean)
    found = counts.where(own > max(0.6, share)).select("term", evidence.alias("evidence")).where(F.col("evidence") > np.log(texts) + 5)
    rows = found.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).toArrow()
    return np.sort(rows["term"].to_numpy().view(np.uint64))


def features(text: Column, lexicon: np.ndarray) -> Column:
    """The dense features of a text; all 0 for texts without words."""

    @arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        address = np.sort(next(blocks(pa.array([" ".join(ADDRESS)]), ALPHANUMERIC)).hashes())
        known = lambda table, words: table[np.minimum(np.searchsorted(table, words), len(table) - 1)] == words if len(table) else np.zeros(len(words), bool)
        found = [np.zeros((0, 8))]
        for block in blocks(texts, ALPHANUMERIC):
            total = lambda values, bounds: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]).astype(float)
            whole, *stems = [known(lexicon, terms) for terms in term_hashes(block)]
            stem = np.logical_or.reduce(stems)
            hit = whole | stem
            addressed = np.concatenate([[0], np.cumsum(known(address, block.hashes()))])
            at = np.flatnonzero(hit)
            texts_hit = block.text_of(at)
            near = np.zeros(len(hit), bool)
            near[at] = addressed[np.minimum(at + REACH + 1, block.first[texts_hit + 1])] > addressed[np.maximum(at - REACH, block.first[texts_hit])]
            raw = block.raw
            letter = (block.data >= 97) & (block.data <= 122) | (raw >= 128)
            hidden = np.zeros(len(raw), bool)
            hidden[1:-1] = letter[:-2] & letter[2:] & (np.isin(raw, np.frombuffer(b"@$*!#", np.uint8)) | (raw >= 48) & (raw <= 57))[1:-1]
            words, size = np.maximum(block.counts, 1), np.maximum(np.diff(block.bounds), 1)
            hits = total(hit, block.first)
            found.append(np.column_stack([
                np.log1p(hits), total(whole, block.first) / words, total(stem, block.first) / words, total(near, block.first) / np.maximum(hits, 1),
                total((raw >= 65) & (raw <= 90), block.bounds) / size, total((raw == 33) | (raw == 63), block.bounds) / size,
                total(hidden, block.bounds) / words, np.log1p(block.counts)]))
        values = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))

    return run(text)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", sample_rows: int = 6000, trees: int = 15, depth: int = 3) -> ToxicityModel:
    """Learn from the labelled texts; null texts and labels don't count, repeated texts count once."""
    docs = docs.select(docs[f"`{key}`"].alias(key), docs[f"`{text}`"].alias(text))  # other columns of the input can't clash
    marks = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in docs.select(key).join(marks, key).groupBy("toxic").count().collect()}
    rate = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    if not 0 < rate < 1:
        return ToxicityModel(np.zeros(0, np.uint64), None, None, float(rate))
    rows = F.when(F.col("toxic") == 1, sizes[1]).otherwise(sizes[0])
    chosen = marks.where(sampled(F.col(key), rows, sample_rows))
    weight = F.greatest(rows / sample_rows, F.lit(1.0))
    # At most about twice ``sample_rows`` keys.
    sample = docs.where(F.col(text).isNotNull()).join(F.broadcast(chosen), key).select(F.col(text).alias("text"), F.col("toxic").cast("double"), weight.alias("weight"))
    sample = staged(sample.dropDuplicates(["text"]), "labelled-sample")
    calibrates = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(3)) == 0
    lexicon = learned_lexicon(sample.where(~calibrates))
    rows = staged(sample.select("toxic", "weight", calibrates.alias("calibrates"), features(F.col("text"), lexicon).alias("values")), "labelled-features")
    rows = rows.withColumn("features", array_to_vector("values"))
    fit = rows.where("not calibrates")
    if fit.select("toxic").distinct().count() < 2 or rows.where("calibrates").isEmpty():
        return ToxicityModel(lexicon, None, None, float(rate))
    boosted = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, seed=1).fit(fit)
    raw = boosted.transform(rows.where("calibrates")).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score").fit(raw)
    return ToxicityModel(lexicon, boosted, curve, float(rate))


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document, as struct ``doc``, with its ``score`` from 0 to 1.

    Null and empty texts are scored as texts without words. Without labels of both kinds
    every score is the share of toxic labels.
    """
    if model.trees is None:
        return packed(docs, keep, score=F.lit(model.base_rate))
    rows = packed(docs, keep, values=features(docs[f"`{text}`"], model.lexicon)).withColumn("features", array_to_vector("values"))
    raw = model.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    return model.curve.transform(raw).select("doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
