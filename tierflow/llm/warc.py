"""Write pages to WARC archives and read archives back.

Of pages with the same payload only one is stored; the others become revisit
records that refer to it.

An archive is read in pieces that start right after each ``WARC/1.1`` line.  Such a
line may also stand inside a payload.  A piece's header says how long its record
is, hence where the next one must start.  Pieces whose successor is the next
piece form chains, and chains are followed from the start of each file by
pointer jumping.  Only records that are reached are real.  The rest belongs to
the payload of the record before it.

Files are read in splits by many tasks; only headers and lengths are sorted by
file.  Defined cases: a NULL page is an empty payload; an archive that breaks off
yields the records up to its last whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.common import sized_broadcast, stored

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z",
                   revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Among equal payloads of at least ``revisit_bytes``, the page with the largest
    id holds the payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("n_bytes"))
    repeated = stored(rows.filter(F.col("n_bytes") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
        "warc-payloads")
    rows = rows.join(sized_broadcast(repeated), "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    header = F.concat_ws(
        "\r\n", line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")), line("WARC-Date", captured),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("Payload-Length", F.col("n_bytes").cast("string")),
        F.when(revisit, line("WARC-Refers-To", record_id("holder"))),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("n_bytes").cast("string"))))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    (rows.select(F.concat(F.lit(MAGIC), header, F.lit(GAP), body).alias("value"))
         .write.option("lineSep", GAP).option("compression", "none").text(path))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Text after every magic line, in file order: ``file``, ``block``, ``place``, ``value``."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def _reached(runs: DataFrame) -> DataFrame:
    """``file`` and ``run`` of every chain that can be reached from a file's first.

    ``runs`` has ``file``, ``run`` and the run that follows it, ``next``.
    """
    reached = runs.groupBy("file").agg(F.min("run").alias("run"))
    jumps = runs.filter("next is not null").select("file", "run", "next")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"))
        reached = stored(reached.union(further).distinct(), "warc-reached")
        onward = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("far"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "run", F.col("far").alias("next")),
                       "warc-jumps")
    return reached


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    ``file``, ``offset`` (of the record in bytes), ``place`` and ``last_place`` (its
    pieces), the ``header``, its ``content_length`` and the SHA-1 of the content as
    read, ``content_sha1``.
    """
    head = F.substring_index("value", GAP, 1)
    pieces = _pieces(spark, path).select(
        "file", "block", "place", F.octet_length("value").alias("size"),
        F.when(F.instr("value", GAP) > 0, head).alias("header"), F.col("value").cast("binary").alias("raw"))
    length = _field("Content-Length").try_cast("long")
    start = F.octet_length("header") + len(GAP)
    whole = F.col("size") >= start + length
    pieces = stored(pieces.select("file", "block", "place", "size", "header", length.alias("length"), F.when(
        whole, F.sha1(F.substr("raw", (start + 1).cast("int"), length.cast("int")))).alias("sha1")),
        "warc-pieces")
    in_file = Window.partitionBy("file").orderBy("block", "place")
    magic = len(MAGIC)
    ends = F.sum(F.col("size") + magic).over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    placed = pieces.withColumn("end", ends - magic).withColumn(
        "offset", F.col("end") - F.col("size") - magic).withColumn(
        "follows", F.col("offset") + magic + F.octet_length("header") + F.col("length") + 2 * len(GAP))
    # The text before the first magic line is no record.
    placed = stored(placed.filter("offset >= 0").withColumn(
        "linked", F.coalesce(F.lag("follows").over(in_file) == F.col("offset"), F.lit(False))).withColumn(
        "leads", F.coalesce(F.lead("offset").over(in_file) == F.col("follows"), F.lit(False))), "warc-chains")

    # A chain also starts where a record that skips pieces continues.
    entries = placed.filter("not leads and follows is not null").select(
        "file", F.col("follows").alias("offset")).distinct().withColumn("entry", F.lit(True))
    chained = placed.join(entries, ["file", "offset"], "left").withColumn(
        "run", F.sum(F.when(F.col("linked") & F.col("entry").isNull(), 0).otherwise(1)).over(in_file))
    chained = stored(chained.select("file", "block", "place", "offset", "follows", "header", "length",
                                    "sha1", "run"), "warc-runs")
    starts = chained.groupBy("file", "run").agg(
        F.min("offset").alias("offset"), F.max_by("follows", "offset").alias("follows"))
    after = starts.select("file", F.col("offset").alias("follows"), F.col("run").alias("next"))
    real = _reached(starts.join(after, ["file", "follows"], "left").select("file", "run", "next"))
    records = chained.join(real.withColumn("real", F.lit(True)), ["file", "run"], "left")
    # Pieces up to the next record belong to this one.
    upto = F.min(F.when(F.col("real"), F.col("place"))).over(
        in_file.rowsBetween(1, Window.unboundedFollowing))
    records = stored(records.withColumn("next_place", upto).filter("real and length is not null"),
                     "warc-records")
    split = records.filter("sha1 is null")
    contents = read_contents(spark, path, split).select(
        F.col("file").alias("_file"), F.col("offset").alias("_offset"), F.sha1("content").alias("_sha1"))
    joined = records.join(contents, (F.col("file") == F.col("_file")) & (F.col("offset") == F.col("_offset")),
                          "left")
    # A record that is cut off has no digest.
    return joined.select("file", "offset", "place", "next_place", "header",
                         F.col("length").alias("content_length"),
                         F.coalesce("sha1", "_sha1").alias("content_sha1"))


def read_contents(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """``file``, ``offset`` and the binary ``content`` of some of the ``records`` of ``path``."""
    length = F.col("content_length") if "content_length" in records.columns else F.col("length")
    wanted = records.select(F.col("file").alias("_file"), "offset", "header", length.alias("length"),
                            F.col("place").alias("_first"), F.col("next_place").alias("_next"))
    pieces = _pieces(spark, path).join(sized_broadcast(stored(wanted, "warc-wanted")), (
        F.col("file") == F.col("_file")) & (F.col("place") >= F.col("_first")) & (
        F.col("_next").isNull() | (F.col("place") < F.col("_next"))))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))),
                                    lambda p: p["value"]), MAGIC)
    whole = pieces.groupBy("file", "offset", "header", "length").agg(text.cast("binary").alias("raw"))
    start = F.octet_length("header") + len(GAP)
    return whole.filter(F.octet_length("raw") >= start + F.col("length")).select(
        "file", "offset", F.substr("raw", (start + 1).cast("int"), F.col("length").cast("int")).alias("content"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What archives written by ``write_archives`` say about each page.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and, for revisits, the page it ``refers_to``.  Stored payloads
    are measured and hashed as read, not taken from the header.
    """
    stored_here = _field("WARC-Type") == "response"
    page = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d*)>", 1).try_cast("long")
    return read_records(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(stored_here, F.col("content_length")).otherwise(_field("Payload-Length").try_cast("long"))
        .alias("payload_bytes"),
        F.when(stored_here, F.col("content_sha1")).otherwise(
            F.regexp_extract(_field("WARC-Payload-Digest"), r"sha1:(\w+)", 1)).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
