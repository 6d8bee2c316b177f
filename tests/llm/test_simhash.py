"""SimHash groups against a direct computation over all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from tributary.llm import simhash


def plain_fingerprint(text, k=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints, bits):
    """Smallest reachable fingerprint of each distinct fingerprint."""
    left, roots = set(prints), {}
    while left:
        start = min(left)
        left.remove(start)
        queue = [start]
        roots[start] = start
        while queue:
            x = queue.pop()
            near = {y for y in left if (x ^ y).bit_count() <= bits}
            left -= near
            queue += near
            roots |= dict.fromkeys(near, start)
    return roots


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    roots = plain_roots(prints, 4)
    smallest = {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            smallest[roots[p]] = min(smallest.get(roots[p], r.doc_id), r.doc_id)
    expected = sorted(((r.doc_id, p, smallest.get(roots[p])) for r, p in zip(rows, prints)), key=str)
    found = simhash.near_duplicate_groups(docs).select("doc.doc_id", "print", "component_id").collect()
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in found), key=str) == expected


def test_corpus_groups(corpus):
    check(corpus("documents"))


def test_odd_rows(odd_docs):
    check(odd_docs)
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_long_text_fingerprint(spark):
    text = " ".join(random.Random(1).choices(["ab", "cde", "f"], k=3000))
    row = spark.createDataFrame([(text,)], "text string").select(simhash.fingerprint(F.col("text"))).first()
    assert row[0] % 2**64 == plain_fingerprint(text)


def test_links_of_crowded_fingerprints(spark, monkeypatch):
    """Many fingerprints around one centre, with groups cut into small chunks."""
    monkeypatch.setattr(simhash, "CHUNK", 16)
    rnd = random.Random(7)
    centre = rnd.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for _ in range(400)}
    prints |= {rnd.getrandbits(64) for _ in range(100)}
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "print bigint")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(frame, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    groups = {p: {p} for p in prints}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for p in groups[b]:
                groups[p] = groups[a]
    roots = plain_roots(prints, 4)
    assert {p: min(groups[p]) for p in prints} == roots


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert len({plain_fingerprint(r.text) for r in kept.collect()}) == kept.count() == len({plain_fingerprint(r.text) for r in odd_docs.collect()})
