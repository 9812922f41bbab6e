"""Keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into buckets.  Two multinomials over the
buckets, one from trusted documents and one from the whole corpus, give every
bucket a log-likelihood ratio.  A document's score is its mean ratio per
hashed word or pair, and every document is kept or rejected by the same
threshold.  Before that, plain counts reject texts that are too short or
repeat themselves.

Trusted documents are a bounded sample: the ``TRUSTED_DOCUMENTS`` with the
smallest hashes among those labelled good and not toxic.  The corpus model and
the scores cover every document.

Defined cases: a NULL or empty text has no words and is rejected as too short;
without trusted labels all scores are 0 and only the plain rules decide;
repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import joined_hashes, stored, without_rows, word_hashes, words

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 10_000
#: Lowest mean log ratio (natural logarithm) of a kept document.
MIN_SCORE = -0.1
MIN_WORDS = 20
#: Words in repeated windows of eight words, at most this part of 100.
REPEAT_WINDOW, MAX_REPEATED = 8, 30


def _hashed(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``words``, their ``hashes`` and those of neighbours, ``pairs``."""
    return (docs.withColumn("words", words(F.col("text"))).drop("text")
                .withColumn("hashes", word_hashes(F.col("words")))
                .withColumn("pairs", joined_hashes("hashes", 2)))


def _bucket(hash_value: Column) -> Column:
    return hash_value.bitwiseAND(BUCKETS - 1).cast("int")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of eight that occurs at
    least twice in the text.

    Most texts don't even repeat four words, which a count of distinct runs
    of four shows; only the others are looked at more closely.
    """
    repeats = F.size(F.array_distinct("_fours")) < F.size("_fours")
    # Sorted by hash, equal windows are neighbours.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter("_placed", lambda w, i: (
        (w["h"] == F.get("_placed", i - 1)["h"]) | (w["h"] == F.get("_placed", i + 1)["h"])))
    # A window adds its words up to the start of the next one.
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["i"])),
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda seen, start: F.struct(start.alias("last"), (
            seen["n"] + F.least(F.lit(REPEAT_WINDOW), start - seen["last"])).alias("n")))["n"]
    return (df.withColumn("_fours", joined_hashes("pairs", 2, step=2))
              .withColumn("_windows", F.when(repeats, joined_hashes("_fours", 2, step=4)))
              .withColumn("_placed", placed)
              .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
              .drop("_fours", "_windows", "_placed"))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """``doc_id`` of at most ``limit`` documents labelled good and not toxic."""
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The log ratio of trusted and raw probability of each of the ``BUCKETS``.

    Both are smoothed by one count per bucket."""
    trusted = F.broadcast(trusted.select(F.col("doc_id").alias("_trusted")))
    grams = _hashed(docs.join(trusted, F.col("doc_id") == F.col("_trusted"), "left").select(
        F.col("_trusted").isNotNull().cast("int").alias("is_trusted"), "text")).select(
        "is_trusted", F.explode(F.concat("hashes", "pairs")).alias("hash"))
    counts = grams.groupBy(_bucket(F.col("hash")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("raw"), F.sum("is_trusted").alias("trusted")).collect()
    raw, of_trusted = sum(c.raw for c in counts), sum(c.trusted for c in counts)
    ratios = [math.log((raw + BUCKETS) / (of_trusted + BUCKETS))] * BUCKETS
    for c in counts:
        ratios[c.bucket] += math.log((c.trusted + 1) / (c.raw + 1))
    return ratios if of_trusted else [0.0] * BUCKETS


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``text_hash``, the plain counts, ``base_failed``,
    the mean log ratio ``score`` and ``kept``."""
    # Given as text, the table becomes one constant that all rows share.
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in bucket_ratios(docs, trusted_ids(labels)))), ",") \
              .cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = _hashed(docs.select("doc_id", "text", lines.alias("lines")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "text"))

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda acc, h: acc + F.get(ratios, _bucket(h)))

    n_words = F.size("words").cast("long")
    mean = F.try_divide(total("hashes") + total("pairs"), F.size("hashes") + F.size("pairs"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (_with_repeated_words(counted).withColumn("n_words", n_words)
            .withColumn("score", F.coalesce(F.round(mean, 9), F.lit(0.0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= MIN_SCORE))
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "score", "kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents; all columns stay."""
    # Stored first: a filter pushed below the steps above would repeat them per word.
    judged = stored(document_quality(docs, labels), "quality")
    rejected = judged.filter(~F.col("kept"))
    return without_rows(docs, rejected, {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")})
