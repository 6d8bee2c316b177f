"""Quality rules that compare texts with their language: histograms and Jensen-Shannon distance.

Two histograms describe a text: its characters by class (lower case, upper case, digits, white
space, common punctuation, anything else), and its words by whether and which common word they
are. The references are the same histograms summed over all texts of each language. A text
fails when it is far from every reference in either histogram. Texts under ``MIN_CHARS``
characters or ``MIN_WORDS`` words are too short to judge that way and pass.

The common words of a language are those that make up at least ``COMMON_SHARE`` of all words in
its texts, without case and punctuation. How far a text without any of them lies from the
reference depends on how much of the language they cover. The limit is a part of that distance,
so such a text always fails. Texts of a language whose common words cover less than
``MIN_COVERED``, as without spaces between words, are judged by their characters alone.

All of it is DataFrame functions: one pass over the texts counts the words of each language,
another shrinks each text to its counts.
"""

from __future__ import annotations

from functools import reduce
from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import packed, staged

#: What each class removes from a text to leave its own characters; the rest is the last class.
CHARACTER_CLASSES = (r"\P{Ll}+", r"\P{Lu}+", r"\P{Nd}+", r"[^\s]+", r"""[^.,;:!?'"()-]+""")
MIN_CHARS, MIN_WORDS = 100, 30
COMMON_SHARE, MIN_COVERED = 0.005, 0.1
MAX_CHARACTER_DISTANCE = 0.28
#: As a part of the distance of a text without common words.
MAX_WORD_DISTANCE = 0.9
WINDOW = 5


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.coalesce(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), F.array().cast("array<string>"))


def bare_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; none for null."""
    return F.coalesce(F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != ""), F.array().cast("array<string>"))


def common_words(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, dict[str, float]]:
    """For each language its common words, each with its share of all words."""
    words = docs.select(docs[f"`{language}`"].alias("language"), F.explode(bare_words(docs[f"`{text}`"])).alias("word"))
    counts = staged(words.where("language is not null").groupBy("language", "word").agg(F.count("*").alias("n")), "language-words")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "language").where(F.col("n") >= COMMON_SHARE * F.col("total"))
    found: dict[str, dict[str, float]] = {r.language: {} for r in totals.collect()}
    for r in common.orderBy("language", "word").collect():
        found[r.language][r.word] = r.n / r.total
    return found


def word_windows(words: Column) -> Column:
    """Hash and place of each run of five words.

    ``words`` must be a column of its own, not an expression, as each window refers to it.
    """
    count = F.size(words)
    starts = F.when(count >= WINDOW, F.sequence(F.lit(1), count - WINDOW + 1))
    return F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(words, i + k - 1) for k in range(WINDOW)]).alias("hash"), i.alias("at")))


def repeated_places(windows: Column) -> Column:
    """Sorted places of the windows that have an equal one; ``windows``: a column, sorted by hash."""

    def repeated(window: Column, i: Column) -> Column:
        return F.coalesce(F.get(windows, i - 1)["hash"] == window["hash"], F.lit(False)) | F.coalesce(F.get(windows, i + 1)["hash"] == window["hash"], F.lit(False))

    return F.sort_array(F.transform(F.filter(windows, repeated), lambda w: w["at"]))


def covered(places: Column) -> Column:
    """Number of words that windows at these sorted places cover."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda s, at: F.struct((at + WINDOW).alias("end"), (s["n"] + F.least(F.lit(WINDOW), at + WINDOW - s["end"])).alias("n"))
    return F.coalesce(F.aggregate(places, start, step, lambda s: s["n"]), F.lit(0).cast("long"))


def measured(docs: DataFrame, listed: list[str], text: str = "text", language: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """The counts of each text: what the rules look at, its characters by class, and the ``listed`` words."""
    value = docs[f"`{text}`"]
    rows = packed(docs, keep, language=docs[f"`{language}`"], text=value, words=split_words(value))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("windows", F.sort_array(word_windows(F.col("words"))))
    rows = rows.withColumn("places", repeated_places(F.col("windows")))
    rows = rows.withColumn("bare", bare_words(F.col("text")))
    rows = rows.withColumn("common", F.filter("bare", lambda w: w.isin(*listed)))
    classes = [F.length(F.regexp_replace("text", pattern, "")) for pattern in CHARACTER_CLASSES]
    each = F.array(*map(F.lit, listed)).cast("array<string>")
    counts = F.transform(each, lambda word: (F.size("common") - F.size(F.array_remove("common", word))).cast("long"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return rows.select(
        "doc", "language", F.size("words").cast("long").alias("n_words"),
        zero(F.length(F.array_join("words", ""))).alias("word_chars"),
        zero(F.regexp_count("text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        zero(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        covered(F.col("places")).alias("n_repeat_words"),
        zero(F.length("text")).alias("n_chars"),
        F.array(*[zero(c) for c in classes]).alias("characters"),
        F.size("bare").cast("long").alias("n_bare"), counts.alias("common"),
    )


def with_rest(counts: Column, total: Column) -> Column:
    """A histogram with the rest of the total as its last entry."""
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)))


def references(counts: DataFrame) -> list[list[float]]:
    """Characters by class over all texts of each language, as shares."""
    sums = [F.sum(F.col("characters")[i]).alias(f"c{i}") for i in range(len(CHARACTER_CLASSES))]
    rows = counts.where("language is not null").groupBy("language").agg(F.sum("n_chars").alias("n_chars"), F.sum("n_words").alias("n_words"), *sums).collect()
    shares = lambda values, total: [*[v / total for v in values], 1 - sum(values) / total]
    return [shares([r[f"c{i}"] for i in range(len(CHARACTER_CLASSES))], r.n_chars) for r in rows if r.n_words]


def distance(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram of counts and reference shares."""

    def part(count: Column, share: Column) -> Column:
        own = count / total
        middle = (own + share) / 2
        term = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return (term(own) + term(share)) / 2

    parts = F.zip_with(counts, F.array(*[F.lit(float(s)) for s in reference]), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def bare_distance(covered_share: float) -> float:
    """Distance of a text without common words from a language of which they cover this share."""
    rest = 1 - covered_share
    middle = (1 + rest) / 2
    return sqrt((covered_share - log2(middle) + (rest * log2(rest / middle) if rest > 0 else 0)) / 2)


def nearest_words(common: dict[str, dict[str, float]], listed: list[str]) -> Column:
    """Distance from the language whose common words fit best: (part, distance), null without any language.

    ``part`` is the distance as a part of that of a text without common words.
    """
    total, place, found = F.greatest("n_bare", F.lit(1)), {word: i for i, word in enumerate(listed)}, []
    for shares in common.values():
        covered_share = min(sum(shares.values()), 1.0)
        own = F.transform(F.array(*[F.lit(place[word]) for word in shares]), lambda i: F.get("common", i))
        far = distance(with_rest(own, total), total, [*shares.values(), 1 - covered_share])
        found.append(F.struct((far / bare_distance(covered_share)).alias("part"), far.alias("distance")))
    return F.array_min(F.array(*found)) if found else F.lit(None).cast("struct<part:double,distance:double>")


def judged(docs: DataFrame, text: str = "text", language: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Every text with its counts, its least distances from any language, and ``typical``.

    Null texts have no words. Texts too short to judge, and all texts when no language is
    known, are typical and have null distances.
    """
    languages = common_words(docs, text, language)
    common = {name: shares for name, shares in languages.items() if sum(shares.values()) >= MIN_COVERED}
    listed = sorted({word for shares in common.values() for word in shares})
    counts = staged(measured(docs, listed, text, language, keep), "text-counts")
    known = references(counts)
    long = (F.col("n_chars") >= MIN_CHARS) & (F.col("n_words") >= MIN_WORDS)
    nearest = lambda parts: reduce(lambda a, b: F.least(a, b), parts) if parts else F.lit(None).cast("double")
    characters = nearest([distance(with_rest(F.col("characters"), F.col("n_chars")), F.col("n_chars"), c) for c in known])
    by_words = long & ~F.coalesce(F.col("language").isin([name for name in languages if name not in common]), F.lit(False))
    found = counts.withColumn("character_distance", F.when(long, characters)).withColumn("words", F.when(by_words, nearest_words(common, listed)))
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("words.part") > MAX_WORD_DISTANCE)
    return found.withColumn("word_distance", F.col("words.distance")).withColumn("typical", ~F.coalesce(far, F.lit(False))).drop("words")
