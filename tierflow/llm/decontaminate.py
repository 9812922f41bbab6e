"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words (a shorter item is
one window).  A document contains a window only if it contains every shingle
of it, so one necessary shingle is enough to find candidates.  The join takes
the one that is rarest in the documents.  The shingle's place in the window
then fixes where the window must start in the document; windows that would
reach beyond the text are dropped and the rest is compared word by word.

Defined cases: a NULL or empty text has no words and no hits; items without
words are ignored; repeated items and rows are all reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import (BROADCAST_ROWS, NOT_ALPHANUMERIC, ascii_lower, joined_hashes, stored,
                                 without_rows, word_hashes, words)

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: A document is contaminated if at least one in so many words is hit.
CONTAMINATED_PART = 20


def _words(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key), F.xxhash64("text").alias("text_hash"),
                     words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("words")
                     ).withColumn("hashes", word_hashes(F.col("words")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (``window``, its ``length`` and the ``items`` that have
    it), one row for every shingle: its ``shingle`` hash, number of words
    ``shingle_words`` and 0-based place ``at`` in the window."""
    items = _words(benchmark, "item_id").filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)))
    found = items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(WINDOW_WORDS)).alias("window"))
    found = found.groupBy("window").agg(F.collect_set("item_id").alias("items")).withColumn(
        "length", F.size("window")).withColumn(
        "shingle_words", F.least(F.lit(SHINGLE_WORDS), F.col("length"))).withColumn(
        "hashes", word_hashes(F.col("window")))
    shingles = F.coalesce(*[F.when(F.col("shingle_words") == n, joined_hashes("hashes", n))
                            for n in range(1, SHINGLE_WORDS + 1)])
    return found.select("*", F.posexplode(shingles).alias("at", "shingle")).drop("hashes")


def _shingles(docs: DataFrame, n: int, every_document: bool = False) -> DataFrame:
    """Every ``n``-word shingle of the documents with its 1-based place.

    With ``every_document`` there is one more row per document, at place 0
    and without a shingle.  The word array travels by reference: the rows
    are consumed by a broadcast join in the same stage.
    """
    # Hashed after the explode, where the expression is compiled; a lambda isn't.
    shingle = F.xxhash64(*[F.get("hashes", F.col("place") + (k - 1)) for k in range(n)])
    fits = F.col("place") <= F.size("hashes") - (n - 1)
    if every_document:
        starts = F.concat(F.array(F.lit(None).cast("bigint")), "hashes")
        rows = docs.select("*", F.posexplode(starts).alias("place", "word"))
        return rows.filter((F.col("place") == 0) | fits).withColumn(
            "shingle", F.when(F.col("place") > 0, shingle)).drop("word")
    rows = docs.select("*", F.posexplode("hashes").alias("place", "word"))
    return rows.withColumn("place", F.col("place") + 1).filter(fits).withColumn(
        "shingle", shingle).drop("word")


def necessary_shingles(docs: DataFrame, candidates: DataFrame, lengths: list[int]) -> DataFrame:
    """``candidates`` reduced to the rarest shingle of every window."""
    wanted = candidates.select("shingle").distinct()
    counts = [_shingles(docs.select("hashes"), n).select("shingle").join(
        F.broadcast(wanted), "shingle").groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
        for n in lengths]
    counts = reduce(DataFrame.unionByName, counts).groupBy("shingle").agg(F.sum("uses").alias("uses"))
    ranked = candidates.join(counts, "shingle", "left").groupBy("window").agg(F.min(F.struct(
        F.coalesce("uses", F.lit(0)), "shingle", "at", "shingle_words", "length", "items"))
        .alias("rarest"))
    return ranked.select("window", "rarest.shingle", "rarest.at", "rarest.shingle_words",
                         "rarest.length", "rarest.items")


def contamination(docs: DataFrame, benchmark: DataFrame,
                  block_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per document row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``
    (words inside an occurring window) and ``items`` (ids, sorted as text).

    The benchmark is sent to every executor in blocks of at most about
    ``block_rows`` windows; a larger benchmark means more passes.
    """
    docs = _words(docs, "doc_id")
    candidates = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r[0] for r in candidates.select("shingle_words").distinct().collect())
    blocks = -(-candidates.count() // block_rows) or 1
    chosen = []
    for block in range(blocks):
        of_block = candidates.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        if lengths:
            chosen.append(necessary_shingles(docs, of_block, lengths))
    keys = stored(reduce(DataFrame.unionByName, chosen), "benchmark-keys") if chosen else \
        candidates.select("window", "shingle", "at", "shingle_words", "length", "items")
    keys = keys.withColumnRenamed("shingle", "key")

    found = []
    for n in lengths or [SHINGLE_WORDS]:
        for block in range(blocks):
            part = keys.filter((F.col("shingle_words") == n)
                               & (F.pmod(F.col("key"), F.lit(blocks)) == block))
            first = not found
            start = F.col("place") - F.col("at")
            fits = (start >= 1) & (start + F.col("length") - 1 <= F.size("words"))
            same = F.slice("words", F.greatest(start, F.lit(1)), F.col("length")) == F.col("window")
            rows = _shingles(docs, n, every_document=first).join(
                F.broadcast(part), F.col("shingle") == F.col("key"), "left" if first else "inner")
            is_document = F.col("place") == 0 if first else F.lit(False)
            found.append(rows.filter(is_document | F.coalesce(fits & same, F.lit(False))).select(
                "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                is_document.cast("int").alias("rows"),
                F.when(~is_document, F.struct(start.alias("start"), "length", "items")).alias("hit")))
    hits = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash", "n_words").agg(
        F.sum("rows").alias("rows"), F.sort_array(F.collect_set("hit")).alias("hits"))

    # Hits may overlap: walk them by start and count what lies beyond the last end.
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def cover(seen, hit):
        end = hit["start"] + hit["length"] - 1
        new = end - F.greatest(seen["end"], hit["start"] - 1)
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["words"] + F.greatest(new, F.lit(0))).alias("words"))

    ids = F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))
    return hits.select(
        "doc_id", "text_hash", "n_words",
        F.aggregate("hits", nothing, cover)["words"].cast("long").alias("n_hit"),
        F.array_sort(ids.cast("array<string>")).alias("items"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def is_contaminated():
    return (F.col("n_hit") > 0) & (CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, the SHA-256 of
    the comma-joined item ids, and whether it is ``contaminated``."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; all columns stay."""
    rejected = contamination(docs, benchmark).filter(is_contaminated())
    return without_rows(docs, rejected, {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")})
