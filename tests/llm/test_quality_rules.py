"""Counts against direct counts; clean texts stay, texts unlike any language fail."""

import random
import re

from tributary.llm import quality_rules
from tributary.llm.reports import quality_report


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    places = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    hit = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def counts(rows):
    return sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)


def test_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    rows = quality_report(spark, f"{data_root}/sf0.01").collect()
    assert counts(rows) == sorted((str(r.doc_id), *plain(r.text)) for r in docs)
    passed = [r for r in rows if not r.base_failed]
    assert sum(r.kept for r in passed) > 0.85 * len(passed)


def test_odd_rows(spark, odd_docs):
    found = quality_rules.judged(odd_docs)
    rows = found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert counts(rows) == sorted((str(r.doc_id), *plain(r.text)) for r in odd_docs.collect())
    assert quality_rules.judged(odd_docs.limit(0)).count() == 0


def test_unlike_any_language(spark):
    prose = "The cat sat in the house and the dog looked for it with that look of old friends. "
    docs = [(i, prose * (i % 5 + 3), "en") for i in range(50)] + [(99, "#$ 73%% <> 00|11 " * 40, "en"), (100, "#1 short", "en"), (101, "QXZ VRT KLP " * 60, None)]
    found = quality_rules.judged(spark.createDataFrame(docs, "doc_id int, text string, lang string"))
    assert sorted(r.doc.doc_id for r in found.where("not typical").collect()) == [99, 101]


def test_without_common_words(spark):
    """Made-up texts: sentences pass, lists of rare words fail, and a language without spaces is not judged by words."""
    rnd = random.Random(4)
    rare = lambda n: ["".join(rnd.choices("abcdefghinorst", k=7)) for _ in range(n)]
    sentence = lambda: " ".join(f"{rnd.choice(['the', 'of', 'and', 'to'])} {a} {b}," for a, b in zip(rare(40), rare(40)))
    docs = [(i, sentence(), "en") for i in range(60)] + [(100 + i, ", ".join(rare(120)), ["en", None][i]) for i in range(2)]
    docs += [(200 + i, " ".join(rare(120)), "th") for i in range(20)]
    found = quality_rules.judged(spark.createDataFrame(docs, "doc_id int, text string, lang string"))
    assert sorted(r.doc.doc_id for r in found.where("not typical").collect()) == [100, 101]
