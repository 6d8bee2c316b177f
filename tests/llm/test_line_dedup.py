"""Shared passages are cut from later documents, and only there."""

import random

from pyspark.sql import functions as F

from tributary.llm import line_dedup
from tributary.llm.line_dedup import matches, repeated_lines


def words(rnd, n):
    return " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(n))


def test_alignment():
    assert matches(list("abcdef"), list("xabydef")) == [(0, 1), (1, 2), (3, 4), (4, 5), (5, 6)]
    assert matches(list("aabb"), list("aab")) == [(0, 0), (1, 1), (2, 2)]
    assert matches([], [1]) == matches([1], []) == []
    # Swapped and repeated passages are found on later passes.
    assert repeated_lines([1, 2, 3, 4], [3, 4, 9, 1, 2, 1, 2], [10] * 7, 20) == [0, 1, 3, 4, 5, 6]
    assert repeated_lines([1, 2], [1, 9, 2], [10] * 3, 20) == []


def common_lines(a, b, words, min_words):
    """By comparing every stretch of ``b`` with every stretch of ``a``."""
    stretches = {tuple(a[i:k]) for i in range(len(a)) for k in range(i + 1, len(a) + 1)}
    found = set()
    for i in range(len(b)):
        for k in range(i + 1, len(b) + 1):
            if sum(words[i:k]) >= min_words and tuple(b[i:k]) in stretches:
                found.update(range(i, k))
    return sorted(found)


def test_every_common_passage_is_found():
    assert repeated_lines(list("abzba"), list("ba"), [12, 12], 20) == [0, 1]
    rnd = random.Random(3)
    for _ in range(3000):
        size = {line: rnd.randint(1, 14) for line in "abcdefg"}
        a, b = (rnd.choices("abcdefg", k=rnd.randint(0, 12)) for _ in range(2))
        sizes = [size[line] for line in b]
        assert repeated_lines(a, b, sizes, 20) == common_lines(a, b, sizes, 20)


def test_documents_of_repeated_lines(spark):
    """Each document against all earlier ones, with few different lines in every order."""
    rnd = random.Random(4)
    lines = {line: words(rnd, rnd.randint(2, 14)) for line in "abcdefgh"}
    docs = [rnd.choices("abcdefgh", k=rnd.randint(0, 7)) for _ in range(60)]
    table = spark.createDataFrame([(i, "\n".join(lines[x] for x in doc)) for i, doc in enumerate(docs)], "doc_id int, text string")
    found = {r.doc_id: r.n_lines_cut for r in line_dedup.deduplicated_lines(table).select("doc.doc_id", "n_lines_cut").collect()}
    for i, doc in enumerate(docs):
        sizes = [len(lines[x].split()) for x in doc]
        assert found[i] == len({j for earlier in docs[:i] for j in common_lines(earlier, doc, sizes, 20)})


def test_shared_passages(spark):
    rnd = random.Random(5)
    passages = [[words(rnd, 30), words(rnd, 25)] for _ in range(4)]
    short, docs = words(rnd, 6), []
    for i in range(60):
        own = [[words(rnd, 12)] for _ in range(5)]
        docs.append((i, "\n".join(line for part in rnd.sample([*own, passages[i % 4], passages[i % 3], [short]], 8) for line in part)))
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    assert len(found) == 60
    for a, b in passages:
        for line in (a, b):
            holders = [i for i, text in docs if line in text]
            assert [i for i in found if line in found[i].split("\n")] == holders[:1]
    for i, text in docs:
        # The short line goes only where it is next to a shared passage in both documents.
        shared = {short} | {line for passage in passages for line in passage}
        assert [x for x in text.split("\n") if x not in shared] == [x for x in found[i].split("\n") if x not in shared]


def test_lines_first_seen_elsewhere(spark):
    """A repeated passage goes although each of its lines, or its long line, has an earlier holder."""
    rnd = random.Random(8)
    a, b, c, d = words(rnd, 12), words(rnd, 12), words(rnd, 25), words(rnd, 3)
    own = [words(rnd, 9) for _ in range(8)]
    texts = [[a, own[0]], [own[1], b], [own[2], a, b], [a, b, own[3]], [c, own[4]], [d, own[5]], [own[6], c, d], [c, d, own[7]]]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {**dict(enumerate(texts)), 3: [own[3]], 6: [own[6], d], 7: [own[7]]}


def test_odd_rows(odd_docs):
    found = line_dedup.deduplicated_lines(odd_docs, min_words=5)
    assert found.count() == odd_docs.count()
    cut = found.where("n_lines_cut > 0").select("doc.text").collect()
    assert [r.text for r in cut] == [""]  # the repeated twelve-word text
    assert line_dedup.without_repeated_lines(odd_docs, 5).count() == odd_docs.count() - 1
    assert line_dedup.without_repeated_lines(odd_docs.limit(0)).columns == odd_docs.columns
