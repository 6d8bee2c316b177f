"""The language model against direct counts and sums."""

import math
import re
from collections import Counter

import numpy as np

from tributary.llm import class_lm


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def check(train, docs, **options):
    counts, n = Counter(), 0
    for r in train.collect():
        counts.update([*words(r.text), None])
    total = sum(counts.values())
    expected = []
    for r in docs.collect():
        tokens = [*words(r.text), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        expected.append((str(r.doc_id), len(tokens), sum(counts[t] > 0 for t in tokens), round(base, 4)))
    model, table = class_lm.train(train.select("text"), **options)
    found = class_lm.scored(docs, model, table).collect()
    assert sorted((str(r.doc.doc_id), r.n_tokens, r.n_known, round(r.unigram_score, 4)) for r in found) == sorted(expected)
    assert model.tokens == total
    return found


def test_corpus_scores(corpus):
    docs = corpus("documents")
    found = check(docs.where("doc_id % 5 > 0"), docs, frequent_share=1e-3, clustered=200, classes=12)
    assert sum(r.score for r in found) > sum(r.unigram_score for r in found)
    assert all(r.score < 0 and r.perplexity > 1 for r in found)


def test_odd_rows(odd_docs):
    check(odd_docs, odd_docs, frequent_share=0.01)
    check(odd_docs.limit(0), odd_docs)
    assert check(odd_docs, odd_docs.limit(0)) == []


def test_probabilities_add_up(spark):
    """All one-word texts over a closed vocabulary, with their continuations, stay below 1."""
    train = spark.createDataFrame([("a b a b c",), ("b a",)], "text string")
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["", *"abc", *(x + " " + y for x in "abc" for y in "abc")])], "doc_id int, text string")
    model, counts = class_lm.train(train, classes=2)
    assert 0.3 < sum(10**r.score for r in class_lm.scored(texts, model, counts).collect()) < 1


def likelihood(pairs, member):
    one_hot = np.eye(member.max() + 1, dtype=int)[member]
    joint = one_hot.T @ pairs @ one_hot
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return f(joint) - f(joint.sum(0)) - f(joint.sum(1))


def test_exchange_finds_alternating_classes():
    """Words of two kinds that follow each other by turns; no single move may improve the result."""
    rng = np.random.default_rng(3)
    pairs = np.zeros((14, 14), int)
    for i in range(12):
        for j in range(12):
            pairs[i, j] = rng.integers(20, 40) if i % 2 != j % 2 else rng.integers(0, 3)
    start = np.concatenate([np.arange(12) // 6, [2, 3]])
    member = class_lm.exchange_classes(pairs, 2)
    assert likelihood(pairs, member) >= likelihood(pairs, start)
    for word in range(12):
        other = member.copy()
        other[word] = 1 - other[word]
        assert likelihood(pairs, other) <= likelihood(pairs, member) + 1e-6


def test_scores_match_direct_sums_and_all_frequent_words_have_classes(corpus):
    """The whole score of each text, word by word, from the classes and plain counts."""
    docs = corpus("documents")
    model, table = class_lm.train(docs.select("text"), clustered=50, classes=8, frequent_share=1e-4)
    texts = [words(r.text) for r in docs.collect()]
    count = Counter(w for t in texts for w in t)
    names = {int(h): w for w, h in zip(count, next(class_lm.blocks(class_lm.pa.array([" ".join(count)]), class_lm.SPACED)).hashes())}
    kind = {names[int(h)]: int(c) for h, c in zip(model.words, model.word_class)}
    assert set(kind) == {w for w, n in count.items() if n >= 1e-4 * sum(count.values())} and len(kind) > 500
    assert set(kind.values()) == set(range(8))
    steps, sums = Counter(), Counter()
    for t in texts:
        path = [9, *[kind.get(w, 8) for w in t], 9]
        steps.update(zip(path, path[1:]))
        sums.update(path[1:-1])
    before = Counter()
    for (a, _), n in steps.items():
        before[a] += n
    rare = sum(w not in kind for w in count)

    def direct(t):
        path = [9, *[kind.get(w, 8) for w in t], 9]
        moves = sum(math.log10((steps[a, b] + 0.5) / (before[a] + 5)) for a, b in zip(path, path[1:]))
        return moves + sum(math.log10(count[w] / sums[kind[w]] if w in kind else (count[w] + 0.5) / (sums[8] + 0.5 * (rare + 1))) for w in t)

    found = {r.doc.doc_id: r.score for r in class_lm.scored(docs, model, table).collect()}
    for r in docs.collect():
        assert math.isclose(found[r.doc_id], direct(words(r.text)), rel_tol=1e-9, abs_tol=1e-6)


def test_further_words_join_the_class_of_their_like(spark):
    """Made-up texts of two kinds of words by turns; only the most frequent four are clustered by exchange."""
    rng = np.random.default_rng(0)
    often = np.array([30, 28] + [3] * 18) / 112
    texts = [(" ".join(f"{'ab'[i % 2]}{rng.choice(20, p=often)}" for i in range(30)),) for _ in range(300)]
    model, _ = class_lm.train(spark.createDataFrame(texts, "text string"), clustered=4, classes=2)
    names = [f"{x}{i}" for x in "ab" for i in range(20)]
    hashes = next(class_lm.blocks(class_lm.pa.array([" ".join(names)]), class_lm.SPACED)).hashes()
    kind = dict(zip(model.words.tolist(), model.word_class.tolist()))
    found = [kind[int(h)] for h in hashes]
    assert len(set(found[:20])) == len(set(found[20:])) == 1 and found[0] != found[20]
