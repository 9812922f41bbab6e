"""Mix documents of many sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all document rates that
reach the targets, entropy balancing takes those closest to "every document
once": the rate of a document is ``exp(tilt * size)``, at most ``max_repeats``,
with one tilt per source.  Newton steps on the convex dual find the tilts; each
step is one aggregation over a histogram of document sizes.

Rates become whole copies by adding a fixed fraction per document (a hash of
its id) and rounding down.  A shift per source moves the rounding border to where
the words taken are nearest the target.  What is still missing, or too much, is
settled by single documents: each time, the one whose size fits best is taken
once more, or once less.

Defined cases: a document without words keeps its rate of 1 and takes no words;
a NULL source is a source of its own, ordered last; rows that repeat an id and a
size are mixed alike; an empty table gives an empty mix; results don't depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import free_name, row_of, stored, words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Newton steps at most, and the relative error at which a source is done;
#: the rounding shift removes what is left.
STEPS, TOLERANCE = 40, 1e-4
#: Shifts tried at once, in each of two passes.
SHIFTS = 64
NO_CORRECTIONS = "array<struct<key: bigint, words: bigint>>"
#: Documents per source taken once more or less, to settle the rest.
CORRECTIONS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` per source.

    Sources take the ``weights`` in turn, in code point order with NULL last,
    and share the words of all documents.  No target exceeds ``max_repeats``
    times its source; the excess goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    # One row per source from here on.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filling = Window.orderBy(F.col("source_size") / F.col("weight"),
                             F.col("source").asc_nulls_last())
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    # If every source before this one is full, the rest gets this much per
    # weight.  The level rises up to the first source that isn't full.
    level = (F.sum("source_size").over(Window.partitionBy())
             - F.col("full") + F.col("most")) / F.sum("weight").over(after)
    return (totals.withColumn("weight", F.get(cycle, place % len(weights)))
                  .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
                  .withColumn("full", F.sum("most").over(filling.rowsBetween(
                      Window.unboundedPreceding, 0)))
                  .withColumn("level", level)
                  .select("source", "source_size", F.least(
                      "most", F.col("weight") * F.max("level").over(Window.partitionBy()))
                      .alias("target")))


def _rate(size: Column, max_repeats: int) -> Column:
    """Exponentially tilted rate; a full source repeats everything."""
    tilted = F.exp(F.least(F.col("tilt") * size / F.col("mean_size"), F.lit(50.0)))
    return F.when(F.col("is_full"), F.lit(float(max_repeats))) \
            .otherwise(F.least(tilted, F.lit(float(max_repeats))))


def _on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def balance(sizes: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``targets`` with the tilt of each source: ``tilt``, ``mean_size``, ``is_full``."""
    histogram = stored(sizes.filter("size > 0").groupBy("source", "size").agg(
        F.count(F.lit(1)).alias("n")), "mix-sizes")
    means = histogram.groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    targets = targets.withColumnRenamed("source", "_target_source")
    state = targets.join(means, F.col("source").eqNullSafe(F.col("_target_source")), "left").select(
        F.col("_target_source").alias("source"), "source_size", "target",
        F.coalesce("mean_size", F.lit(1.0)).alias("mean_size"),
        (F.col("target") >= max_repeats * F.col("source_size") * (1 - 1e-9)).alias("is_full"),
        F.lit(0.0).alias("tilt")).withColumns({
            "low": -50 * F.col("mean_size"), "high": 50 * F.col("mean_size"),
            "done": F.col("is_full")})
    state = stored(state, "mix-tilts")
    for _ in range(STEPS):
        if state.filter(~F.col("done")).isEmpty():
            break
        rate = _rate(F.col("size"), max_repeats)
        words_taken = F.col("n") * F.col("size") * rate
        sums = _on_source(histogram, state.filter(~F.col("done"))).groupBy("source").agg(
            F.sum(words_taken).alias("taken"),
            F.sum(F.when(rate < max_repeats, words_taken * F.col("size") / F.col("mean_size"))
                  .otherwise(0.0)).alias("slope"))
        sums = sums.withColumnRenamed("source", "_sum_source")
        gap = F.col("taken") - F.col("target")
        step = (state.join(sums, F.col("source").eqNullSafe(F.col("_sum_source")), "left")
                     .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
                     .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
                     .withColumn("newton", F.col("tilt") - F.try_divide(gap, F.col("slope"))))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        done = F.col("done") | F.coalesce(F.abs(gap) <= TOLERANCE * F.col("target"), F.lit(True))
        # Rounded, so that the order of summation can't show in the tilt.
        state = stored(step.withColumn("done", done).withColumn("tilt", F.when(
            F.col("done"), F.col("tilt")).otherwise(F.round(F.when(inside, F.col("newton")).otherwise(
                (F.col("low") + F.col("high")) / 2), 9))).select(state.columns), "mix-tilts")
    return state.drop("low", "high", "done")


def _copies(size: Column, doc_id: Column, shift: Column, max_repeats: int) -> Column:
    fraction = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.floor(F.round(_rate(size, max_repeats), 9) + fraction + shift)
    return F.greatest(F.lit(0), F.least(F.lit(max_repeats), copies)).cast("int")


def _corrected_copies(size: Column, doc_id: Column, max_repeats: int) -> Column:
    """Copies after the corrections of the document's source."""
    key = F.xxhash64(doc_id, size)
    more = F.size(F.filter("corrections", lambda c: (c["key"] == key) & (c["words"] > 0)))
    less = F.size(F.filter("corrections", lambda c: (c["key"] == key) & (c["words"] < 0)))
    return _copies(size, doc_id, F.col("shift"), max_repeats) + more - less


def _correct(sizes: DataFrame, state: DataFrame, max_repeats: int) -> DataFrame:
    """Add the one correction per source that leaves the smallest gap."""
    size, gap = F.col("size"), F.col("gap")
    copies = _corrected_copies(size, F.col("doc_id"), max_repeats)
    change = F.when(gap > 0, size).otherwise(-size)
    possible = F.when(gap > 0, copies < max_repeats).otherwise(copies > 0)
    # Rows without an id can't be told apart.
    useful = possible & F.col("doc_id").isNotNull() & (F.abs(gap - change) < F.abs(gap))
    best = _on_source(sizes, state).groupBy("source").agg(F.min(F.when(useful, F.struct(
        F.abs(gap - change).alias("left"), F.xxhash64("doc_id", "size").alias("key"),
        change.alias("words")))).alias("best")).withColumnRenamed("source", "_best_source")
    added = F.when(F.col("best").isNotNull(), F.array(F.struct("best.key", "best.words"))) \
             .otherwise(F.array().cast(NO_CORRECTIONS))
    return state.join(best, F.col("source").eqNullSafe(F.col("_best_source")), "left").withColumns({
        "corrections": F.concat("corrections", added),
        "gap": gap - F.coalesce(F.col("best.words"), F.lit(0))}).select(state.columns)


def fit_mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
            max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Everything needed to mix, one row per source.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words) per document.
    """
    state = balance(sizes, source_targets(sizes, weights, max_repeats), max_repeats)
    state = state.withColumns({"shift": F.lit(-1.0), "gap": F.lit(0.0),
                               "corrections": F.array().cast(NO_CORRECTIONS)})
    width = 2.0
    for _ in range(2):
        width /= SHIFTS
        taken = F.array(*[F.sum(F.col("size") * _copies(
            F.col("size"), F.col("doc_id"), F.col("shift") + i * width, max_repeats))
            for i in range(SHIFTS + 1)])
        trials = _on_source(sizes, state).groupBy("source").agg(taken.alias("trials"))
        trials = trials.withColumnRenamed("source", "_trial_source")
        # The last shift that doesn't exceed the target; in the last pass the nearest.
        below = F.size(F.filter("trials", lambda t: t <= F.col("target")))
        place = F.greatest(below - 1, F.lit(0))
        nearer = (F.get("trials", place + 1) - F.col("target")
                  < F.col("target") - F.get("trials", place))
        last = width < 2.0 / SHIFTS
        if last:
            place = place + F.coalesce(nearer, F.lit(False)).cast("int")
        state = stored(state.join(trials, F.col("source").eqNullSafe(F.col("_trial_source")), "left")
                       .withColumn("shift", F.col("shift") + F.coalesce(place, F.lit(0)) * width)
                       .withColumn("gap", F.coalesce(F.col("target") - F.get("trials", place), F.lit(0.0)))
                       .select(state.columns), "mix-shifts")
    for _ in range(CORRECTIONS):
        state = stored(_correct(sizes, state, max_repeats), "mix-corrections")
    return state.drop("gap")


def with_copies(sizes: DataFrame, mix: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target``, the tilted ``rate`` and the whole
    number of ``copies`` to every row of ``sizes``; its other columns stay."""
    return (_on_source(sizes, mix)
            .withColumn("rate", _rate(F.col("size"), max_repeats))
            .withColumn("copies", _corrected_copies(F.col("size"), F.col("doc_id"), max_repeats))
            .drop("tilt", "mean_size", "is_full", "shift", "corrections"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words per document, stored."""
    return stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long")
                              .alias("size")), "mix-documents")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it.
    ``copy`` numbers the repeats from 1; if ``docs`` has such a column, the number
    is called ``copy_``."""
    mix = fit_mix(document_sizes(docs))
    keyed = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                        row_of(docs).alias("row"))
    return (with_copies(keyed, mix).filter("copies > 0")
            .select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(
                free_name("copy", docs))))


def document_mix(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, the
    words ``taken`` (repeats counted), ``rate`` and ``copies``."""
    sizes = document_sizes(docs)
    return with_copies(sizes, fit_mix(sizes)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")
