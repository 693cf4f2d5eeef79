"""Mix sources to target weights by a low-discrepancy schedule.

A schedule of equal blocks says which source comes next: the points of a van der Corput
sequence, which fill the unit interval evenly from the start, are looked up in the
cumulative weights. The n-th block of a source in the schedule holds the n-th stretch of
its shuffled documents, read from the start again when they end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.running import running_totals
from paddock.llm.small import broadcast_if_few
from paddock.llm.words import groups

BITS = 48  # of a schedule's point, enough for 2**48 blocks


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [np.diff(texts.find_words().first) for _, texts in groups(column)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return count(text)


def van_der_corput(n: Column) -> Column:
    """Point ``n`` of the sequence, from 0 to below 1: its binary digits in reverse."""
    digits = F.reverse(F.lpad(F.bin(n), BITS, "0"))
    return F.conv(digits, 2, 10).cast("double") / 2 ** BITS


def targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``size``, ``weight``).

    All sizes together are shared by weight. No target exceeds ``repeats`` times the
    source's size; what others leave is shared again by weight. One pass over the
    sources finds those at their limit for a given rate of words per weight; passes end
    when no more join them.
    """
    limit, rate, free = F.col("size") * repeats, 0.0, -1
    while True:
        open_ = limit > F.col("weight") * rate
        now = sources.agg(F.sum("size").alias("size"), F.count_if(open_).alias("n"),
                          F.sum(F.when(open_, F.col("weight"))).alias("weight"),
                          F.sum(F.when(~open_, limit)).alias("held")).first()
        if not now["n"] or now["n"] == free:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * rate))
        free, rate = now["n"], (now["size"] - (now["held"] or 0)) / now["weight"]


def schedule(sources: DataFrame) -> DataFrame:
    """Blocks in mixed order: ``slot``, ``source`` and ``block``, which counts a source's blocks.

    ``sources`` has ``source`` and ``blocks``, the number that it gets. The sequence
    gives each source its number but for a few; missing ones follow at the end.
    """
    spark = sources.sparkSession
    shares = materialize(running_totals(
        sources.where("blocks > 0").select("source", "blocks").withColumn("all", F.lit(0)), "all",
        ["source"], "blocks").drop("all"))
    size = shares.agg(F.max("total").alias("slots"), F.count("*").alias("sources")).first()
    slots = size["slots"] or 0
    # A source is found by the cell of the range that a point is in.
    cell = max(slots // (4 * max(size["sources"], 1)), 1)
    cells = shares.select("source", "before", (F.col("before") + F.col("blocks")).alias("end"),
                          F.explode(F.expr(f"sequence(before div {cell}, (before + blocks - 1) div {cell})"))
                          .alias("cell"))
    point = F.floor(van_der_corput(F.col("id")) * slots)
    drawn = (spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
             .withColumn("cell", F.expr(f"point div {cell}")).join(broadcast_if_few(cells), "cell")
             .where("point >= before and point < end").select("slot", "source", F.lit(1).alias("one")))
    ranked = running_totals(drawn, "source", ["slot"], "one")
    drawn_blocks = ranked.select("slot", "source", F.col("before").alias("block"))
    counts = ranked.groupBy("source").agg(F.count("*").alias("drawn"))
    missing = (shares.join(counts, "source", "left").fillna(0, ["drawn"]).where("drawn < blocks")
               .withColumn("block", F.explode(F.expr("sequence(drawn, blocks - 1)")))
               .select((F.col("before") + F.col("block") + slots).alias("slot"), "source", "block"))
    return (drawn_blocks.join(broadcast_if_few(shares.select("source", "blocks")), "source")
            .where("block < blocks").select("slot", "source", "block").unionByName(missing))


def mix(docs: DataFrame, weights: DataFrame, *, repeats: int = 3, block: int = 1024) -> DataFrame:
    """Pieces of documents in the order of the mix.

    ``docs`` has ``row`` (unique), ``source`` (a struct, so that null is a source too),
    ``size`` in words and ``order``, which shuffles the documents of a source;
    ``weights`` is the result of ``targets``. Returns ``slot``, ``row``, ``start`` (word
    of the document) and ``words``. A source gives its target, to the word; none of its
    documents is read more than ``repeats`` times.
    """
    stream = running_totals(docs.where("size > 0"), "source", ["order", "row"], "size")
    goals = materialize(weights.select("source", F.round("target").cast("long").alias("goal")))
    plan = schedule(goals.select("source", F.ceil(F.col("goal") / block).alias("blocks")))
    # Each reading of a document covers words ``low .. high`` of its source's stretch.
    read = (stream.join(broadcast_if_few(goals), "source")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
            .withColumn("low", F.col("pass") * F.col("total") + F.col("before"))
            .withColumn("high", F.least(F.col("low") + F.col("size"), "goal")).where("low < high")
            .withColumn("block", F.explode(F.expr(
                f"sequence(low div {block}, (high - 1) div {block})"))))
    first = F.greatest("low", F.col("block") * block)
    last = F.least("high", (F.col("block") + 1) * block)
    pieces = read.select("source", "block", "row", (first - F.col("low")).alias("start"),
                         (last - first).alias("words"))
    return plan.join(pieces, ["source", "block"]).select("slot", "row", "start", "words")


def mixed_amounts(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                  *, cycle: int = 3, repeats: int = 3, block: int = 1024) -> DataFrame:
    """Mix all documents and say how much of each the mix takes.

    Sources, in the order of their names with null last, weigh 1 to ``cycle``, again and
    again. Returns per row ``id``, ``size`` (words), ``source_size``, ``target`` (words of
    its source in the mix) and ``taken`` (its own). Null, empty and blank texts have no
    words and are never taken; repeated rows count each. The same table always gives the
    same mix, an empty one an empty result.
    """
    sized = materialize(docs.select(
        F.col(id).alias("id"), F.struct(F.col(source).alias("name")).alias("source"),
        word_count(F.col(text)).alias("size")))
    rows = sized.select(F.monotonically_increasing_id().alias("row"), "*",
                        F.xxhash64("id").alias("order"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size"))
    numbered = running_totals(sizes.withColumn("all", F.lit(0)).withColumn("one", F.lit(1)), "all",
                              [F.col("source.name").asc_nulls_last()], "one")
    sources = materialize(targets(materialize(numbered.select(
        "source", "size", (F.col("before") % cycle + 1).alias("weight"))), repeats))
    taken = (mix(rows.select("row", "source", "size", "order"), sources, repeats=repeats, block=block)
             .groupBy("row").agg(F.sum("words").alias("taken")))
    totals = sources.select("source", F.col("size").alias("source_size"), "target")
    return (rows.join(taken, "row", "left").join(broadcast_if_few(totals), "source")
            .select(F.col("id").alias(id), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))
