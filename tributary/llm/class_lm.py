"""Score texts with a class-based bigram language model.

The probability of a text is the product, over its words and one end mark, of the
probability of the word's class after the previous class and of the word within its class.

* Word counts cover all training texts. Words that make up at least ``frequent_share`` of
  all tokens (at most 1 / ``frequent_share`` words, whatever the corpus) go to every task as a
  broadcast table; all other words of a text meet their counts in a join.
* All these frequent words are assigned to ``classes`` classes. For the ``clustered`` most frequent
  ones that is done by exchange: each moves to the class that raises the likelihood of the corpus most, until none
  moves. It runs on their bigram counts, (``clustered`` + 2)^2 numbers at most. Every further word then
  moves to its best class by the classes that stand before and after it in all training texts; these counts
  are summed and judged in Spark. The rest, rarer words form one class, and so does the end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.storage import ROW, packed, staged, staged_rows
from tributary.llm.words import SPACED, blocks

PARTS = "struct<n_words:bigint,n_known:bigint,base:double,model:double,others:array<bigint>>"


@dataclass
class ClassModel:
    """Frequent words, sorted by hash, and the class probabilities, as base-10 logarithms."""

    words: np.ndarray
    counts: np.ndarray
    word_class: np.ndarray  # of each frequent word
    emission: np.ndarray  # log-share of each one among the words of its class
    transition: np.ndarray  # [class before, class]; the last two classes: other words, end
    tokens: int
    types: int
    other_total: float  # denominator of a word's share of the other words
    texts: int

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.types + 1)


def batch_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of each batch of texts."""
    for batch in batches:
        found = [b.hashes() for b in blocks(batch.column(0), SPACED)]
        if found:
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (by hash) occurs in a one-column table of texts: (word, n)."""
    found = texts.mapInArrow(batch_word_counts, "word bigint, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def lookup(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word in a sorted table, and whether it is there."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    return at, sorted_words[at] == words


def with_ends(first: np.ndarray, values: np.ndarray, end: int) -> np.ndarray:
    """The values of a block's words with ``end`` before the first text and after each text."""
    return np.concatenate([[end], np.insert(values, first[1:], end)])


def bigram_counts(texts: DataFrame, words: np.ndarray, kinds: np.ndarray, size: int) -> np.ndarray:
    """How often the kinds of words follow each other: those of ``words``, other words, the end mark."""
    order = np.argsort(words)
    shared = texts.sparkSession.sparkContext.broadcast((words[order], kinds[order]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kind = shared.value
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), SPACED):
                at, found = lookup(known, block.hashes())
                ids = np.where(found, kind[at] if len(kind) else 0, size - 2)
                ids = with_ends(block.first, ids, size - 1)
                pairs += np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)
        some = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(pairs[some])], names=["pair", "n"])

    rows = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(size * size, np.int64)
    result[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return result.reshape(size, size)


def best_classes(joint: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """What one neighbour adds to the log-likelihood of a word, for each class that the word may take.

    Rows: the class after the word, then the class before it. ``joint`` counts pairs of classes,
    the last two of which no word may take; ``sums`` counts the words of each class.
    """
    step = np.log((joint + 0.5) / (joint.sum(1, keepdims=True) + 0.5 * len(joint)))
    free = len(joint) - 2
    return np.concatenate([step[:free].T - np.log(np.maximum(sums[:free], 1)), step[:, :free]])


def placed_words(texts: DataFrame, words: np.ndarray, kinds: np.ndarray, joint: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Classes of all ``words`` (sorted); those that have none yet get the likeliest one among their neighbours."""
    size = len(joint)
    shared = texts.sparkSession.sparkContext.broadcast((words, kinds, best_classes(joint, sums)))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kind, _ = shared.value
        for batch in batches:
            seen = [np.zeros(0, np.int64)]
            for block in blocks(batch.column(0), SPACED):
                at, found = lookup(known, block.hashes())
                own = np.where(found, kind[at], size - 2)
                steps = with_ends(block.first, own, size - 1)
                open_ = np.flatnonzero(found & (own == size - 2))
                place = open_ + 1 + block.text_of(open_)
                seen += [at[open_] * 2 * size + steps[place + 1], at[open_] * 2 * size + size + steps[place - 1]]
            pairs, n = np.unique(np.concatenate(seen), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value[2]
        for batch in batches:
            lists = batch.column("seen")
            if len(lists):
                rows, begins = lists.flatten(), (lists.offsets.to_numpy() - lists.offsets[0].as_py())[:-1]
                total = np.add.reduceat(gains[rows.field("side").to_numpy()] * rows.field("n").to_numpy()[:, None], begins)
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(total.argmax(1))], names=["word", "class"])

    counted = texts.mapInArrow(neighbours, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    # A word has at most one row for each class on either side.
    sides = counted.groupBy(F.expr(f"pair div {2 * size}").alias("word")).agg(F.collect_list(F.struct((F.col("pair") % (2 * size)).alias("side"), "n")).alias("seen"))
    found = sides.mapInArrow(choose, "word bigint, class bigint").toArrow()
    result = kinds.copy()
    result[found["word"].to_numpy()] = found["class"].to_numpy()
    return result


def entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Class of each word by exchange clustering; the last two rows of ``pairs`` keep classes of their own."""
    n = len(pairs) - 2
    classes = min(classes, max(n, 1))
    member = np.concatenate([np.arange(n) % classes, [classes, classes + 1]])
    one_hot = np.eye(classes + 2, dtype=np.int64)[member]
    joint = one_hot.T @ pairs @ one_hot
    for _ in range(rounds):
        moved = False
        for word in range(n):
            old, own = member[word], pairs[word, word]
            after = np.bincount(member, pairs[word], classes + 2).astype(np.int64)
            before = np.bincount(member, pairs[:, word], classes + 2).astype(np.int64)
            after[old] -= own
            before[old] -= own
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            # Gain of adding the word to each class: only that class's row, column and sums change.
            corner, now = np.diag(joint), entropy_terms(joint)
            rows, columns = joint + after, joint + before[:, None]
            gain = (entropy_terms(rows) - now).sum(1) + (entropy_terms(columns) - now).sum(0)
            gain += entropy_terms(corner + after + before + own) + entropy_terms(corner)
            gain -= entropy_terms(np.diag(rows)) + entropy_terms(np.diag(columns))
            for total, more in ((joint.sum(1) + before, after.sum() + own), (joint.sum(0) + after, before.sum() + own)):
                gain -= entropy_terms(total + more) - entropy_terms(total)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            if new != old:
                member[word], moved = new, True
        if not moved:
            break
    return member


def train(texts: DataFrame, clustered: int = 1000, classes: int = 50, frequent_share: float = 1e-6) -> tuple[ClassModel, DataFrame]:
    """Fit the model to a one-column table of texts; also returns the counts of all words."""
    counts = staged(word_counts(texts), "word-counts")
    types, words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.where(F.col("n") >= frequent_share * words).toArrow()
    word, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(word)
    word, n = word[order], n[order]
    common = np.lexsort((word, -n))[:clustered]
    pairs = bigram_counts(texts, word[common], np.arange(len(common)), len(common) + 2)
    member = exchange_classes(pairs, classes)
    size = int(member.max()) + 1
    one_hot = np.eye(size, dtype=np.int64)[member]
    joint, kinds = one_hot.T @ pairs @ one_hot, np.full(len(word), size - 2)
    kinds[common] = member[:-2]
    if len(common) < len(word):
        kinds = placed_words(texts, word, kinds, joint, np.bincount(kinds, n, size))
        joint = bigram_counts(texts, word, kinds, size)
    ends, other_types = int(joint[:, -1].sum()), types - len(word)
    transition = np.log10((joint + 0.5) / (joint.sum(1, keepdims=True) + 0.5 * size))
    emission = np.log10(n / np.bincount(kinds, n, size)[kinds])
    other_total = words - int(n.sum()) + 0.5 * (other_types + 1)
    model = ClassModel(word, n, kinds, emission, transition, words + ends, types + (ends > 0), other_total, ends)
    return model, counts


def score_parts(text: Column, model: ClassModel, spark) -> Column:
    """The share of frequent words in each text's scores, and its other words."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(PARTS)
    def run(texts: pa.Array) -> pa.Array:
        m = shared.value
        other, end = len(m.transition) - 2, len(m.transition) - 1
        log_counts = np.log10(m.counts + 0.5)
        sizes, known, base, own, others, cuts = [], [], [], [], [], [np.zeros(1, np.int64)]
        for block in blocks(texts, SPACED):
            words = block.hashes()
            at, found = lookup(m.words, words)
            kind = np.where(found, m.word_class[at], other) if len(m.words) else np.full(len(words), other)
            share = np.where(found, log_counts[at], 0) if len(m.words) else np.zeros(len(words))
            within = np.where(kind == other, share - np.log10(m.other_total), m.emission[at] if len(m.words) else 0)
            steps = with_ends(block.first, kind, end)
            step = m.transition[steps[:-1], steps[1:]]
            ends = block.first[1:] + np.arange(len(block.counts))  # of each text's end mark among the steps
            summed = lambda values, to: np.diff(np.concatenate([[0.0], np.cumsum(values)])[to], prepend=0.0)
            sizes.append(block.counts)
            known.append(summed(found, block.first[1:]).astype(np.int64))
            base.append(summed(share, block.first[1:]))
            own.append(summed(step, ends + 1) + summed(within, block.first[1:]))
            others.append(words[~found].view(np.int64))
            cuts.append(cuts[-1][-1] + np.concatenate([[0], np.cumsum(~found)])[block.first[1:]])
        arrays = [pa.array(np.concatenate([np.zeros(0, t), *x])) for x, t in ((sizes, np.int64), (known, np.int64), (base, float), (own, float))]
        rest = pa.ListArray.from_arrays(pa.array(np.concatenate(cuts), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *others])))
        return pa.StructArray.from_arrays([*arrays, rest], names=["n_words", "n_known", "base", "model", "others"])

    return run(text)


def scored(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with its scores.

    Returns struct ``doc`` (the input row, or its columns ``keep``), ``n_tokens`` (words and one
    end mark), ``n_known`` (tokens seen in training), ``unigram_score`` (log10 probability under
    word counts with 0.5 added to each), ``score`` (log10 probability under the class model) and
    ``perplexity``. Null texts count as empty: they hold the end mark alone.
    """
    rows = staged_rows(packed(docs, keep, part=score_parts(docs[f"`{text}`"], model, docs.sparkSession)), "scored")
    rare = rows.select(ROW, F.explode("part.others").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy(ROW).agg(F.count("n").alias("n"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("share"))
    share, tokens = F.coalesce("share", F.lit(0.0)), F.col("part.n_words") + 1
    ends = float(np.log10(model.texts + 0.5))
    return rows.join(rare, ROW, "left").select(
        "doc", tokens.alias("n_tokens"),
        (F.col("part.n_known") + F.coalesce("n", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        (F.col("part.base") + share + ends - tokens * float(np.log10(model.total))).alias("unigram_score"),
        (F.col("part.model") + share).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
