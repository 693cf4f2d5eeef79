"""WARC archives: writing web pages, and reading records by verified boundaries.

A reader that starts in the middle of an archive can only look for the text that
begins a record, which payloads may hold too. So every task lists its candidates
with the place where each says the next record begins. Following these places from
the start of each file, by pointer jumping, keeps the true records alone.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import checkpoint_root, materialize
from paddock.llm.small import broadcast_if_few

MAGIC = "WARC/1.0\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
END = "\r\n\r\n"  # of a header, and after a payload

_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits make four of its digits."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def first_copies(pages: DataFrame, smallest: int) -> DataFrame:
    """Pages whose payload another page archives: ``page`` and ``refers_to``.

    ``pages`` holds ``page`` and ``payload``. Of equal payloads of at least
    ``smallest`` bytes the page with the largest id keeps the payload.
    """
    seen = materialize(pages.where(F.octet_length("payload") >= smallest)
                       .select("page", F.sha2("payload", 256).alias("digest")))
    kept = (seen.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    return materialize(seen.join(kept, "digest").where("page != refers_to")
                       .select("page", "refers_to").distinct())


def write_archive(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url",
                  html: str = "html", smallest: int = 0) -> None:
    """Write each page as a record of uncompressed WARC files below ``folder``.

    The payload is the page in UTF-8, empty for null. Pages whose payload another
    page holds become ``revisit`` records without one. Ids are unique and not null;
    an empty table makes files without records. URLs are written without line breaks.
    """
    pages = pages.select(F.col(id).cast("long").alias("page"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("payload"))
    copies = broadcast_if_few(first_copies(pages, smallest))
    again = F.col("refers_to").isNotNull()
    payload = F.when(again, "").otherwise(F.col("payload"))

    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page")), line("WARC-Date", F.lit(written)),
        F.when(again, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)),
                               line("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to"))))
        .otherwise(""),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))),
        line("X-Payload-Length", F.octet_length("payload").cast("string")),
        line("Content-Length", F.octet_length(payload).cast("string")), F.lit("\r\n"))
    # The text writer ends each value with a line feed, the last byte of the record.
    (pages.join(copies, "page", "left")
     .select(F.concat(header, payload, F.lit(END[:-1])).alias("value"))
     .write.mode("errorifexists").text(folder))


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Everything between two magics: file, block of the file, order, and the bytes."""
    parts = spark.read.option("lineSep", MAGIC).text(folder)
    return parts.select(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("part"), "value")


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)


def successors(parts: DataFrame) -> DataFrame:
    """Offset of each candidate, and the offset at which it says the next record begins.

    ``inside`` tells whether the payload ends before the next magic. Payloads are
    not kept, only what their header and bytes give.
    """
    header = F.substring_index("value", END, 1)
    begin = F.octet_length("header") + len(END)
    size = _field("Content-Length").try_cast("long")
    body = F.expr("substring(cast(value as binary), cast(begin + 1 as int), cast(size as int))")
    known = (parts.withColumn("header", header).withColumn("size", size).withColumn("begin", begin)
             .select("file", "block", "part", (F.octet_length("value") + len(MAGIC)).alias("length"),
                     (F.col("begin") + F.col("size") + len(END) + len(MAGIC)).alias("step"),
                     _field("WARC-Type").alias("type"), _field("WARC-Record-ID").alias("record_id"),
                     _field("WARC-Refers-To").alias("refers_to"),
                     _field("WARC-Target-URI").alias("url"),
                     F.when(_field("WARC-Type") == "revisit", F.substring(
                         _field("WARC-Payload-Digest"), 6, 32)).otherwise(sha1_base32(body))
                     .alias("payload_digest"),
                     F.when(_field("WARC-Type") == "revisit", _field("X-Payload-Length").try_cast(
                         "long")).otherwise(F.col("size")).alias("payload_bytes")))
    known = materialize(known)
    blocks = known.groupBy("file", "block").agg(F.sum("length").alias("bytes"))
    # A file's text before its first magic is empty, so the first part has no magic.
    base = blocks.select("file", "block", (F.sum("bytes").over(
        Window.partitionBy("file").orderBy("block")) - F.col("bytes") - len(MAGIC)).alias("base"))
    order = Window.partitionBy("file", "block").orderBy("part")
    placed = (known.withColumn("before", F.sum("length").over(order) - F.col("length"))
              .join(base, ["file", "block"]).withColumn("offset", F.col("base") + F.col("before")))
    return placed.where("offset >= 0").select(
        "file", "block", "part", "offset", (F.col("offset") + F.col("step")).alias("next"),
        (F.col("step") <= F.col("length")).alias("inside"), "type", "record_id", "refers_to", "url",
        "payload_digest", "payload_bytes")


def reachable(records: DataFrame) -> DataFrame:
    """The ``records`` (``file``, ``offset``, ``next``, ``block``) on the chain from offset 0.

    Neighbours in a block that follow each other form a run, broken also where any
    record jumps to. Only runs take part in the jumping, and each round doubles how
    far it sees, so its cost depends on the number of blocks and false magics.
    """
    order = Window.partitionBy("file", "block").orderBy("offset")
    records = records.withColumn("linked", F.coalesce(F.lag("next").over(order) == F.col("offset"),
                                                      F.lit(False)))
    records = records.withColumn("jumps", ~F.coalesce(F.lead("offset").over(order) == F.col("next"),
                                                      F.lit(False)))
    targets = records.where("jumps").select("file", F.col("next").alias("offset")).distinct() \
        .withColumn("target", F.lit(True))
    records = records.join(targets, ["file", "offset"], "left")
    head = F.when(~F.col("linked") | F.col("target").isNotNull(), F.col("offset"))
    records = materialize(records.withColumn("run", F.last(head, True).over(order))
                          .drop("linked", "jumps", "target"))
    runs = (records.groupBy("file", "run").agg(F.max_by("next", "offset").alias("next"))
            .withColumn("reached", F.col("run") == 0))
    runs, count = materialize(runs), -1
    while (now := runs.where("reached").count()) != count:
        count = now
        ahead = runs.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        hit = (runs.where("reached").select("file", F.col("next").alias("run")).distinct()
               .withColumn("hit", F.lit(True)))
        runs = materialize(
            runs.join(ahead, ["file", "next"], "left").join(hit, ["file", "run"], "left")
            .select("file", "run", F.col("after").alias("next"),
                    (F.col("reached") | F.col("hit").isNotNull()).alias("reached")))
    return records.join(runs.where("reached").select("file", "run"), ["file", "run"]).drop("run")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the uncompressed WARC files in ``folder``.

    Returns ``file``, ``offset``, ``type``, ``record_id``, ``refers_to``, ``url``,
    ``payload_digest`` and ``payload_bytes``; for a revisit the last two describe the
    payload that it refers to. Text inside a payload that looks like a record is part
    of the payload. Files without records give no rows.
    """
    parts = candidates(spark, folder)
    true = materialize(reachable(successors(parts)))
    whole = true.where("inside")
    cut = true.where("not inside")
    if not cut.isEmpty():
        whole = whole.unionByName(join_payloads(parts, true, cut))
    return whole.select("file", "offset", "type", "record_id", "refers_to", "url",
                        "payload_digest", "payload_bytes")


def join_payloads(parts: DataFrame, true: DataFrame, cut: DataFrame) -> DataFrame:
    """``cut`` with the digests of payloads that hold a magic, from all their parts."""
    order = Window.partitionBy("file").orderBy("block", "part")
    starts = true.select("file", "block", "part", F.struct("offset", "inside").alias("owner"))
    owned = (parts.select("file", "block", "part").join(starts, ["file", "block", "part"], "left")
             .withColumn("owner", F.last("owner", True).over(order)).where("not owner.inside"))
    pieces = (parts.join(owned, ["file", "block", "part"])
              .groupBy("file", F.col("owner.offset").alias("offset"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                  F.struct("block", "part", "value"))), lambda p: p["value"]), MAGIC).alias("value")))
    begin = F.octet_length(F.substring_index("value", END, 1)) + len(END) + 1
    body = F.expr("substring(cast(value as binary), cast(begin as int), cast(payload_bytes as int))")
    return (cut.drop("payload_digest").join(pieces, ["file", "offset"]).withColumn("begin", begin)
            .withColumn("payload_digest", sha1_base32(body)).drop("begin", "value"))


def archive_pages(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
                  smallest: int = 0) -> DataFrame:
    """Archive ``pages`` in a new folder beside the checkpoints and read it back.

    Returns ``id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the id of the response that a revisit repeats) and ``url``.
    """
    spark = pages.sparkSession
    folder = checkpoint_root(spark, f"warc-{uuid.uuid4()}")
    write_archive(pages, folder, id, url, html, smallest)
    number = r"<urn:page:(-?\d+)>"
    return read_archive(spark, folder).select(
        F.regexp_extract("record_id", number, 1).cast("long").alias(id), "payload_bytes",
        "payload_digest", F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"), "url")
