"""Find groups of near-duplicate documents: sketches, banding, exact check.

Each document is the set of its word shingles.  A fast similarity sketch has
``BANDS * ROWS`` bins.  In every round each shingle is hashed into one bin with a
value; earlier rounds win, and the smallest value of a round stays.  After as
many rounds as there are bins, each further round fills one bin from all
shingles, so no bin stays empty, however small the set.  Two sketches agree in
a bin with the probability of the sets' similarity.

Documents that agree in all rows of a band become candidates.  At the least
similarity of 0.8 a pair is missed with probability ``(1 - 0.8**6)**54``, below
1e-7, while sets that share one passage hardly ever meet.

Identical sets are merged first, so exact copies cost one row each.  Candidates
form loose clusters, and within these all links are confirmed on full sets.  A
large cluster is cut into blocks; each task compares two blocks and returns at
most one link per document.

Defined cases: a text with fewer words than a shingle is one shingle; a NULL or
empty text has none and is linked with nothing; rows that repeat a document id
belong to one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tierflow.llm.common import ascii_lower, row_of, sized_broadcast, stored, windows, words
from tierflow.llm.components import components

SHINGLE_WORDS = 5
BANDS, ROWS = 54, 6
#: Least similarity in percent.
SIMILARITY = 80
#: Shingles compared at once in one task, on each side.
BLOCK_SHINGLES = 500_000
EMPTY = np.uint64(2**64 - 1)


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of SplitMix64)."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sketches(sets: list[np.ndarray], bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``bins`` values per set; rows of empty sets stay ``EMPTY``."""
    out = np.full((len(sets), bins), EMPTY)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    live = np.flatnonzero(sizes)
    if not len(live):
        return out
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets).astype(np.int64).view(np.uint64)
    for turn in range(2 * bins):
        h = _mix(shingles, turn + 1)
        place = (h >> np.uint64(32)) % np.uint64(bins) if turn < bins else turn - bins
        value = np.uint64(turn << 32) | (h & np.uint64(2**32 - 1))
        np.minimum.at(out.reshape(-1), owner * bins + np.asarray(place, dtype=np.int64), value)
        full = (out[live] != EMPTY).all(axis=1)
        if full.any():
            done = np.zeros(len(sets), dtype=bool)
            done[live[full]] = True
            live = live[~full]
            if not len(live):
                break
            rest = ~done[owner]
            owner, shingles = owner[rest], shingles[rest]
    return out


@F.pandas_udf(ArrayType(LongType()))
def _band_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for sets in batches:
        keys = []
        for start in range(0, len(sets), 2000):
            part = list(sets.iloc[start:start + 2000])
            rows = sketches(part).reshape(len(part), BANDS, ROWS)
            key = np.zeros((len(part), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                key = _mix(key ^ rows[:, :, row], row + 1)
            key = _mix(key ^ np.arange(BANDS, dtype=np.uint64), ROWS + 1).view(np.int64)
            keys += [k if len(s) else k[:0] for k, s in zip(key, part)]
        yield pd.Series(keys, index=sets.index)


def shingle_set(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` by its set of shingle hashes, ``shingles``, in order."""
    docs = docs.withColumn("words", words(ascii_lower(F.col("text")))).drop("text")
    short = F.size("words").between(1, shingle_words - 1)
    return docs.withColumn("shingles", F.when(short, F.array(F.xxhash64("words"))).otherwise(
        F.sort_array(F.array_distinct(windows(F.col("words"), shingle_words))))).drop("words")


def linked(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For every set the first one it is connected to by similar pairs."""
    n = len(sets)
    label, sizes = np.arange(n), np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(label, sizes), uses[column] > 1
    column = (np.cumsum(uses > 1) - 1)[column[shared]].astype(np.uint64)
    bits = np.zeros((n, int(column.max(initial=np.uint64(0)) >> np.uint64(6)) + 1), dtype=np.uint64)
    np.bitwise_or.at(bits, (owner[shared], (column >> np.uint64(6)).astype(np.int64)),
                     np.uint64(1) << (column & np.uint64(63)))
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        others = others[(label[others] != label[i])
                        & (100 * np.minimum(sizes[others], sizes[i])
                           >= similarity * np.maximum(sizes[others], sizes[i]))]
        for some in np.array_split(others, len(others) * bits.shape[1] // 2**21 + 1):
            common = np.bitwise_count(bits[some] & bits[i]).sum(axis=1, dtype=np.int64)
            close = some[100 * common >= similarity * (sizes[some] + sizes[i] - common)]
            if len(close):
                joined = np.unique(np.append(label[close], label[i]))
                label[np.isin(label, joined)] = joined[0]
    return label


def _links_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for _, part in rows.groupby("cluster_task", sort=False):
        node = part["node"].to_numpy()
        first = linked(list(part["shingles"]))
        far = first != np.arange(len(first))
        found.append(pd.DataFrame({"a": node[far], "b": node[first[far]]}))
    return pd.concat(found)


def _confirmed_links(docs: DataFrame, clusters: DataFrame, shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents of each cluster.

    ``clusters`` has ``node``, ``component`` and ``n_shingles``.
    """
    sizes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    members = stored(clusters.join(sizes, "component").select(
        "node", "component", "total", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")), "near-duplicate-members")
    small = members.filter("blocks = 1").select("component", "total").distinct()
    packs = int((small.agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                               lambda b: (b != F.col("block")) | (F.col("blocks") == 1)))
    sets = docs.select("doc_id", "text").join(
        sized_broadcast(members), F.col("doc_id") == F.col("node")).drop("doc_id")
    tasks = shingle_set(sets, shingle_words).select("*", other.alias("other")).select(
        "node", "shingles", "blocks", "component", F.xxhash64(
            "component", F.least("block", "other"), F.greatest("block", "other")).alias("cluster_task"))
    # Small clusters share tasks; every pair of blocks of a large one has its own.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))) \
            .otherwise(F.col("cluster_task"))
    return tasks.select(task.alias("task"), "cluster_task", "node", "shingles").groupBy(
        "task").applyInPandas(_links_in_task, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id it is connected to) and ``kept`` (it is that document itself)."""
    sets = shingle_set(docs.select("doc_id", "text"), shingle_words)
    rows = stored(sets.select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"),
        F.xxhash64("shingles").alias("print"), F.hash("shingles").alias("print2"),
        _band_keys("shingles").alias("bands")), "near-duplicate-sketches")
    same = ["n_shingles", "print", "print2"]
    first = stored(rows.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")),
                   "near-duplicate-sets")
    copies = rows.join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"), "bands")
    nodes = copies.filter("doc_id = node and n_shingles > 0")

    keys = nodes.select("node", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")) \
        .filter("leader < last").select("band", "leader")
    candidates = keys.join(leaders, "band").filter("node > leader").select(
        F.col("node").alias("a"), F.col("leader").alias("b"))
    clusters = components(candidates).join(
        first.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    # A repeated id may have several texts: its rows meet in one component.
    several = rows.filter("n_shingles > 0").join(first, same).filter("doc_id != node") \
        .join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = components(_confirmed_links(docs, clusters, shingle_words).unionByName(several))
    result = copies.drop("bands").join(groups, "node", "left").withColumn(
        "component_id", F.coalesce("component", "node"))
    return result.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of every near-duplicate group; all columns stay.

    Different texts are different documents, also if they share an id or have
    none.  Of rows with the same id and text, one stays, the same in every run.
    """
    rows = docs.select("doc_id", "text", row_of(docs).alias("row"))
    repeated = stored(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
                      .select(F.col("doc_id").alias("repeated")), "repeated-ids")
    shared = F.col("doc_id").isNull() | F.col("repeated").isNotNull()
    # Such rows are told apart by numbers above the usual ids, so that a document
    # with an id of its own stands for its group.
    own = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), F.col("doc_id").isNull(),
                                          "text"), 2) + F.lit(2**62)
    keyed = rows.join(sized_broadcast(repeated), F.col("doc_id") == F.col("repeated"), "left").select(
        "row", "text", shared.alias("shared"), F.when(shared, own).otherwise(F.col("doc_id")).alias("key"))
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words)
    dropped = stored(found.filter(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct(),
                     "near-duplicate-ids")
    kept = keyed.join(sized_broadcast(dropped), "key", "left_anti")
    copies = kept.filter("shared").groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return kept.filter("not shared").select("row").unionByName(copies.select("row")).select("row.*")


def similarity_of(a: Column, b: Column) -> Column:
    """Exact similarity of two ``shingles`` columns, in [0, 1]; 0 for empty sets."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))),
                      F.lit(0.0))
