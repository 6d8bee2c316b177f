"""Tell the language of texts with sparse multinomial logistic regression.

Features are the TF-IDF weights of character n-grams (one to three letters, lower-cased,
anything but letters counting as one gap), hashed to ``DIMENSIONS`` columns. The weights are
learned by following the regularised leader with L1 and L2 penalties, on a bounded sample of
``sample_rows`` texts of each language. A fifth of the sample sets the temperature that turns
the scores into calibrated probabilities. Every text is then scored whole.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.folds import sampled

DIMENSIONS = 1 << 16
BLOCK_CHARS = 1 << 17
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # [n-gram column, language], TF-IDF scaling included
    bias: np.ndarray
    temperature: float


@functools.cache
def letter_table() -> np.ndarray:
    """Whether each code point below 0x30000 is a letter; the last entry stands for all above."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x30000)), bool, 0x30000)
    table[-1] = False
    return table


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Blocks of texts: index of the first, its letters per text, and the columns of its n-grams.

    N-grams come as one array for each length; entry i belongs to the n-gram that starts at
    character i, and -1 marks those without a letter. Texts are followed by three gaps.
    """
    at, held, size = 0, [], 0

    def block() -> tuple[int, np.ndarray, list[np.ndarray]]:
        code = np.frombuffer("   ".join([*held, ""]).encode("utf-32-le"), np.uint32)
        letter = letter_table()[np.minimum(code, 0x2FFFF)]
        code = np.where(letter, code, 0)
        ends = np.cumsum([len(t) + 3 for t in held])
        columns, one, some = [], code * np.uint32(0x9E3779B1), letter
        columns.append(np.where(letter, one >> np.uint32(16), -1).astype(np.int32))
        for length in (2, 3):
            one, some = one[:-1] * np.uint32(0x85EBCA6B) + code[length - 1 :] * np.uint32(0xC2B2AE35), some[:-1] | letter[length - 1 :]
            one ^= one >> np.uint32(15)
            columns.append(np.where(some, (one * np.uint32(0x9E3779B1)) >> np.uint32(16), -1).astype(np.int32))
        return at, ends, columns

    for text in texts.to_pylist():
        held.append((text or "").lower())
        size += len(held[-1])
        if size > BLOCK_CHARS:
            yield block()
            at, held, size = at + len(held), [], 0
    if held:
        yield block()


def gram_counts(text: Column) -> Column:
    """How often each n-gram column occurs in a text."""

    @arrow_udf("array<struct<column:int,n:int>>")
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for _, ends, columns in grams(texts):
            for begin, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                own = np.concatenate([c[begin:end] for c in columns])
                column, n = np.unique(own[own >= 0], return_counts=True)
                found.append([{"column": c, "n": k} for c, k in zip(column.tolist(), n.tolist())])
        return pa.array(found, pa.list_(pa.struct([("column", pa.int32()), ("n", pa.int32())])))

    return run(text)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp = np.exp(scores - scores.max(-1, keepdims=True))
    return exp / exp.sum(-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, l1: float, l2: float, rate: float, passes: int) -> np.ndarray:
    """Weights [column, class]; the last column is the bias. Rows: columns and values."""
    z, squares = np.zeros((DIMENSIONS + 1, classes)), np.zeros((DIMENSIONS + 1, classes))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            column, value = rows[i]
            w = weights(z[column], squares[column])
            error = softmax(value @ w)
            error[labels[i]] -= 1
            gradient = value[:, None] * error
            grown = squares[column] + gradient**2
            z[column] += gradient - (np.sqrt(grown) - np.sqrt(squares[column])) / rate * w
            squares[column] = grown
    return weights(z, squares)


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample_rows: int = 400,
          l1: float = 0.02, l2: float = 0.01, rate: float = 0.2, passes: int = 4) -> LanguageModel:
    """Learn from about ``sample_rows`` texts of each language; null texts and languages don't count."""
    docs = docs.select(docs[f"`{text}`"].alias("text"), docs[f"`{language}`"].alias("language"), docs[f"`{key}`"].alias("key"))
    text, language, key = "text", "language", "key"  # other columns of the input can't clash
    labelled = docs.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull())
    sizes = labelled.groupBy(language).agg(F.count("*").alias("rows"))
    # One row per language, fewer than the model's weights, which every task gets anyway.
    sample = labelled.join(F.broadcast(sizes), language).where(sampled(F.col(key), F.col("rows"), sample_rows))
    table = sample.select(language, gram_counts(F.col(text)).alias("grams")).select("language", "grams.column", "grams.n").toArrow()
    table = table.sort_by("language").to_pydict()
    languages = sorted(set(table["language"]))
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0), 1.0)
    labels = np.searchsorted(languages, table["language"])
    columns = [np.array(c, np.int64) for c in table["column"]]
    counts = [np.array(n, float) for n in table["n"]]
    idf = np.log((1 + len(labels)) / (1 + np.bincount(np.concatenate(columns), minlength=DIMENSIONS))) + 1
    rows = [(np.append(c, DIMENSIONS), np.append(100 * n / n.sum() * idf[c], 1.0)) for c, n in zip(columns, counts)]
    check = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~check)
    weights = follow_the_leader([rows[i] for i in fit], labels[fit], len(languages), l1, l2, rate, passes)
    scores = np.array([value @ weights[column] for (column, value), c in zip(rows, check) if c]).reshape(-1, len(languages))
    truth = labels[check]
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean() if len(truth) else 0
    temperature = min(np.geomspace(0.2, 10, 60), key=lambda t: (loss(t), abs(np.log(t))))
    scaled = (100 * idf[:, None] * weights[:-1]).astype(np.float32)
    return LanguageModel(languages, scaled, weights[-1], float(temperature))


def predicted(text: Column, model: LanguageModel, spark) -> Column:
    """Struct ``language`` and ``score``, its calibrated probability.

    Texts that are null or hold no letter get ``und`` and 0, as do all texts when the model
    knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<language:string,score:double>")
    def run(texts: pa.Array) -> pa.Array:
        m = shared.value
        best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for first, ends, columns in grams(texts) if m.languages else ():
            begins = np.concatenate([[0], ends[:-1]])
            total = np.zeros((len(ends), len(m.languages)))
            n, letters = np.zeros(len(ends)), None
            for column in columns:
                some = column >= 0
                weight = m.weights[np.where(some, column, 0)]
                weight[~some] = 0
                total += np.add.reduceat(weight, begins, axis=0)
                n += np.add.reduceat(some.astype(np.int64), begins)
                letters = n > 0 if letters is None else letters
            chance = softmax((total / np.maximum(n, 1)[:, None] + m.bias) / m.temperature)
            top = chance.argmax(1)
            rows = first + np.flatnonzero(letters)
            best[rows] = np.array(m.languages, object)[top[letters]]
            score[rows] = chance.max(1)[letters]
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], names=["language", "score"])

    return run(text)


def accepted(docs: DataFrame, model: LanguageModel, min_score: float = 0.35, languages: list[str] | None = None, text: str = "text") -> DataFrame:
    """The documents whose language is one of ``languages`` (default: all learned) with at least ``min_score``."""
    guess = predicted(docs[f"`{text}`"], model, docs.sparkSession)
    wanted = languages or model.languages
    rows = docs.select(F.struct("*").alias("doc"), guess.alias("guess"))
    return rows.where(F.col("guess.language").isin(wanted) & (F.col("guess.score") >= min_score)).select("doc.*")
