import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tributary.llm import text_fingerprints as tf

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(rng, words=120, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def varied(spark):
    """600 made-up texts; common words stand in all of them."""
    rng = random.Random(1)
    texts = ["the of and " + made_up_text(rng) for _ in range(600)]
    return texts, spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")


def test_band_holds_terms_by_document_frequency(varied):
    texts, docs = varied
    band = tf.term_band(docs, lowest=5, highest=7)
    frequency = Counter(w for t in texts for w in set(WORD.findall(t)))
    words = sorted(frequency)
    block = next(tf.blocks(pa.array([" ".join(words)]), tf.SPACED))
    bucket = [h >> (64 - tf.BUCKET_BITS) for h in block.hashes().tolist()]
    alone = Counter(bucket)
    wanted = {w: 5 <= math.log2(len(texts) / frequency[w]) <= 7 for w, b in zip(words, bucket) if alone[b] == 1}
    found = dict(zip(words, band.holds(block.hashes()).tolist()))
    assert {w: found[w] for w in wanted} == wanted
    assert len(wanted) > 2900 and 0 < sum(wanted.values()) < len(wanted)


def test_signatures_match_a_direct_computation(varied):
    texts, docs = varied
    band = tf.term_band(docs, lowest=5, highest=7)
    mask = 2**64 - 1

    def mix(h):
        h = (h ^ h >> 32) * 0xD6E8FEB86659FD93 & mask
        return (h ^ h >> 29) * 0xBF58476D1CE4E5B9 & mask ^ h

    def direct(text):
        block = next(tf.blocks(pa.array([text]), tf.SPACED))
        terms = sorted(set(block.hashes()[band.holds(block.hashes())].tolist()))
        level = int(math.log2(len(terms)))
        signs = []
        for rate in (level, level + 1):
            for subset in range(tf.SUBSETS):
                drawn = [mix(t ^ (subset + 1) * tf.MULTIPLIER & mask) for t in terms]
                inside = [d for d in drawn if d < 2 ** (64 - rate)]
                signs.append(mix(sum(map(mix, inside)) & mask) % 65535 + 1 if inside else 0)
        return f"{level + 1:02x}" + "".join(f"{s:04x}" for s in signs)

    assert tf.fingerprints(pa.array(texts[:40]), band).to_pylist() == [direct(t) for t in texts[:40]]


def test_edits_stay_near_and_other_texts_do_not(varied):
    texts, docs = varied
    band = tf.term_band(docs)
    own = tf.fingerprints(pa.array(texts), band)
    cut = [t[: len(t) * 3 // 4] + n[: len(t) // 4] for t, n in zip(texts, texts[1:] + texts[:1])]
    edited = tf.likenesses(own, tf.fingerprints(pa.array(cut), band)).to_pylist()
    others = tf.likenesses(own, pa.array(own.to_pylist()[1:] + own.to_pylist()[:1])).to_pylist()
    assert sum(e > 0.5 for e in edited) > 0.95 * len(texts)
    assert sum(o < 0.3 for o in others) > 0.95 * len(texts)


def test_order_repeats_and_common_words_do_not_matter(varied):
    _, docs = varied
    band = tf.term_band(docs, lowest=3, highest=8)
    a, b, c = tf.fingerprints(pa.array(["w1 w2 w3 the", "w3 of w1\nw2 w1", "w1 w2 w4"]), band).to_pylist()
    assert a == b != c


def test_odd_texts(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("print", "fingerprint")
    rows = tf.document_fingerprints(docs).select("text", "fingerprint").collect()
    assert len(rows) == docs.count()
    prints = {}
    for r in rows:
        assert prints.setdefault(r["text"], r["fingerprint"]) == r["fingerprint"]
    assert prints[None] == prints[""] == prints[" \t\n"] == "0" * len(prints["one"])
    assert len(set(prints.values())) == len(prints) - 2
    assert tf.document_fingerprints(docs.limit(0)).count() == 0


def test_likeness_of_odd_fingerprints():
    zero = "00" + "0" * 2 * tf.SUBSETS * tf.SIGNATURE_DIGITS
    some = "03" + "0001" * 2 * tf.SUBSETS
    assert tf.likenesses(pa.array([zero, None, zero, some]), pa.array([zero, zero, some, "05" + some[2:]])).to_pylist() == [1.0, None, 0.0, 0.0]
