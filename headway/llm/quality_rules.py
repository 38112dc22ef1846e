"""Quality rules: divergence of a document from what its language usually looks like.

Every language has two reference histograms, taken over all documents in it:
the kinds of characters, and its most common words. A document is compared with
each language by the Jensen-Shannon distance and judged by the closest. Plain
counts (words, symbols, repeated lines and passages) come with the verdict.
Everything is a column expression over one pass of the texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

COMMON_WORDS = 30
#: A text without any common word is about 0.38 from its language.
#: Distances (0 to 1) beyond which a document is rejected, and the words it must have to be compared at all.
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.37
LEAST_WORDS = 50
REPEAT_WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, split at white space."""
    return F.array_remove(F.split(text, _SPACE), "")


#: Characters that most of a text consists of, and that no count below asks for.
_PLAIN = r"[a-z\x20\x09-\x0D]+"


def _count(rest: Column, characters: str) -> Column:
    """How many characters of a regular-expression class are among ``rest``."""
    return F.length(F.regexp_replace(rest, f"[^{characters}]+", ""))


def character_kinds(length: Column, n_word_chars: Column, rest: Column) -> Column:
    """Counts of capitals, digits, punctuation and symbols, other characters, and white space.

    ``rest`` is the text without ``_PLAIN``, a small part of it in most languages.
    """
    return once(F.array(_count(rest, "A-Z"), _count(rest, "0-9"), _count(rest, r"!-/:-@\[-`{-~")), lambda k: F.array(
        k[0], k[1], k[2], n_word_chars - k[0] - k[1] - k[2], length - n_word_chars).cast("array<double>"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside any run of ``REPEAT_WINDOW`` words that occurs twice or more, the first included."""
    size = REPEAT_WINDOW  # a power of two: runs of 1, 2, 4, ... words join into runs of twice the size

    def joined(runs: Column, step: int) -> Column:
        return once(runs, lambda x: F.zip_with(F.slice(x, 1, F.size(x) - step), F.slice(x, step + 1, F.size(x) - step),
                                               lambda a, b: F.xxhash64(a, b)))

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for step in (2**k for k in range(size.bit_length() - 1)):
        runs = joined(runs, step)
    placed = lambda runs: F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = once(runs, lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), once(placed(runs), _covered)).otherwise(0))
    return F.when(F.size(words) > size, count).otherwise(0)


def _covered(runs: Column) -> Column:
    """Words in those of the runs (sorted pairs of hash and place) that have an equal neighbour."""
    same = lambda x, k: F.coalesce(x["h"] == F.get(runs, k)["h"], F.lit(False))
    again = F.sort_array(F.transform(F.filter(runs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    return F.aggregate(again, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, i: F.struct(
        (done["n"] + F.least(F.lit(REPEAT_WINDOW), i + REPEAT_WINDOW - done["end"])).alias("n"),
        (i + REPEAT_WINDOW).alias("end")), lambda done: done["n"])


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The plain counts of every document, with its words and character kinds."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split("content", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select(*keep, content.alias("content"))
            .withColumns({"words": words_of(F.col("content")), "lines": lines,
                          "rest": F.regexp_replace("content", _PLAIN, "")})
            .withColumn("word_chars", F.length(F.array_join("words", "")))
            .select(*keep, "words", F.size("words").cast("bigint").alias("n_words"),
                    F.col("word_chars").cast("bigint").alias("word_chars"),
                    _count(F.col("rest"), "#*$%&|<>").cast("bigint").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
                    character_kinds(F.length("content"), F.col("word_chars"), F.col("rest")).alias("kinds")))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> list[dict]:
    """Each language's common words with their shares, and its shares of character kinds, over all documents."""
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.coalesce(text, F.lit("")).alias("content"))
    known = known.withColumns({"words": words_of(F.lower("content")), "rest": F.regexp_replace("content", _PLAIN, "")})
    kinds = character_kinds(F.length("content"), F.length(F.array_join("words", "")), F.col("rest"))
    totals = (known.select("lang", F.size("words").alias("n"), kinds.alias("kinds")).groupBy("lang")
              .agg(F.sum("n").alias("n"), *[F.sum(F.col("kinds")[i]).alias(f"k{i}") for i in range(5)]))
    common = (known.select("lang", F.explode("words").alias("word")).groupBy("lang")
              .agg(F.expr(f"approx_top_k(word, {COMMON_WORDS})").alias("top")))
    found = []
    for r in totals.join(common, "lang").where("n > 0").orderBy("lang").collect():
        shares = [x["count"] / r.n for x in r.top]
        size = sum(r[f"k{i}"] for i in range(5))
        found.append({"lang": r.lang, "words": [x["item"] for x in r.top], "shares": [*shares, max(0.0, 1 - sum(shares))],
                      "kinds": [r[f"k{i}"] / size for i in range(5)]})
    return found


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 if equal, 1 if they have nothing in common."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(docs: DataFrame, references: list[dict], keep: list[str], text: str = "text") -> DataFrame:
    """Counts, distances and verdict of every document.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated runs. The others are ``kept`` unless they are long
    enough to compare and too far from every language. Null counts as empty.
    """
    schema = "array<struct<lang:string,words:array<string>,shares:array<double>,kinds:array<double>>>"
    known = F.from_json(F.lit(json.dumps(references)), schema)
    every = sorted({w for r in references for w in r["words"]})
    common = F.filter("words", lambda w: F.lower(w).isin(every)) if every else F.expr("cast(array() as array<string>)")
    share = lambda n, total: F.when(total > 0, n / total).otherwise(0.0)

    def compare(common: Column, r: Column) -> Column:
        counts = F.transform(r["words"], lambda w: share(F.size(common) - F.size(F.array_remove(common, w)), F.col("n_words")))
        words = once(counts, lambda p: F.concat(p, F.array(F.greatest(
            F.lit(0.0), 1 - F.aggregate(p, F.lit(0.0), lambda s, x: s + x)))))
        return F.struct(distance(words, r["shares"]).alias("words"), distance(F.col("shares"), r["kinds"]).alias("characters"),
                        r["lang"].alias("lang"))

    found = (measured(docs, keep, text)
             .withColumn("shares", once(F.aggregate("kinds", F.lit(0.0), lambda s, x: s + x),
                                        lambda total: F.transform("kinds", lambda n: share(n, total))))
             .withColumn("closest", once(F.transform(common, F.lower), lambda common: F.array_min(
                 F.transform(known, lambda r: compare(common, r)))))
             .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    far = (F.col("n_words") >= LEAST_WORDS) & ((F.col("closest.words") > MOST_WORD_DISTANCE)
                                               | (F.col("closest.characters") > MOST_CHARACTER_DISTANCE))
    return found.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
                        F.col("closest.words").alias("word_distance"), F.col("closest.characters").alias("character_distance"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, path, "documents")
    return judge(docs, language_references(docs), ["doc_id"])
