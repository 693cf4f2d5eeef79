"""How the sources of a language differ in their choice of words.

Every source is a sparse vector of term counts. For each pair of sources a task merges
the two sorted vectors: terms of both, of one of them and of neither are priced apart,
and the sum holds for either direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.running import running_totals
from paddock.llm.small import broadcast_if_few
from paddock.llm.words import NOT_LETTER, Texts, groups, span_hash

SCALE_STEPS = (1000, 1000, 1000)  # shares are in billionths
SMOOTHING = 5  # added to every count
SLICE = 1 << 16  # terms of a vector that one task merges


def share(count: np.ndarray, words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Smoothed share of a term in billionths, rounded down, plus one.

    Long division in steps keeps it exact for groups of up to 9 * 10**15 words.
    """
    whole = np.maximum(words + SMOOTHING * terms, 1)
    rest, out = count + SMOOTHING, np.zeros_like(count + words)
    for step in SCALE_STEPS:
        out = out * step + rest * step // whole
        rest = rest * step % whole
    return out + 1


def share_column(count: str | Column, words: str, terms: str) -> Column:
    """``share`` of each row."""

    @F.arrow_udf("long")
    def apply(count: pa.Array, words: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array(share(*[c.to_numpy(zero_copy_only=False) for c in (count, words, terms)]))

    return apply(count, words, terms)


def _strings(texts: Texts, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans ``start .. end`` as strings, with A-Z in lower case."""
    offset = np.append(0, np.cumsum(end - start))
    data = texts.data[np.repeat(start - offset[:-1], end - start) + np.arange(offset[-1])]
    data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offset.astype(np.int32)),
                                       pa.py_buffer(data))


def term_counts(docs: DataFrame) -> DataFrame:
    """Terms of each ``lang`` and ``source``: ``count``, and ``docs`` that have the term.

    Terms are runs of ASCII letters and characters beyond ASCII. Counts are summed
    inside each task before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            known = {name: i for i, name in enumerate(dict.fromkeys(names))}
            number = np.array([known[name] for name in names], np.int64)
            langs, sources = (pa.array([n[i] for n in known], pa.string()) for i in (0, 1))
            for low, texts in groups(batch.column("text"), 4 << 20):
                words = texts.find_words(NOT_LETTER)
                if not len(words):
                    continue
                key = span_hash(texts.prefix_hash(lower=True), words.start, words.end)
                doc = words.text()
                group = number[low + doc]
                order = np.lexsort((key, group))  # stable, so documents stay in order
                key, doc, group = key[order], doc[order], group[order]
                new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
                at = np.flatnonzero(new)
                new_doc = new | np.append(True, doc[1:] != doc[:-1])
                example = order[at]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(group[at])), sources.take(pa.array(group[at])),
                     _strings(texts, words.start[example], words.end[example]),
                     pa.array(np.diff(np.append(at, len(key)))),
                     pa.array(np.add.reduceat(new_doc.astype(np.int64), at))],
                    names=["lang", "source", "term", "count", "docs"])

    return (docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def merge(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
    """Merge two vectors: the summed gap of terms that either has, and their number.

    The terms of the shorter vector are sought in the longer one by bisection.
    """
    gaps, seen = [], []
    for left, right, size in zip(a, b, sizes):
        sides = []
        for vector, side in ((left, "a"), (right, "b")):
            pairs = vector.values.flatten() if vector.is_valid else [pa.array([], pa.int64())] * 2
            term, count = (x.to_numpy() for x in pairs)
            words, terms = size[f"words_{side}"].as_py(), size["terms"].as_py()
            sides.append((term, share(count, words, terms), size[f"rest_{side}"].as_py()))
        (short, p, p_rest), (long, q, q_rest) = sorted(sides, key=lambda side: len(side[0]))
        at = np.searchsorted(long, short)
        both = at < len(long)
        both[both] = long[at[both]] == short[both]
        alone = np.ones(len(long), bool)
        alone[at[both]] = False
        gaps.append(int(np.abs(p[both] - q[at[both]]).sum() + np.abs(p[~both] - q_rest).sum()
                        + np.abs(q[alone] - p_rest).sum()))
        seen.append(len(long) + int((~both).sum()))
    return pa.StructArray.from_arrays([pa.array(gaps, pa.int64()), pa.array(seen, pa.int64())],
                                      names=["gap", "seen"])


def pair_gaps(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """Summed gap between any two sources of a language: ``lang``, ``a``, ``b``, ``gap``.

    ``vectors`` has slices of sorted (term, count) arrays by ``lang``, ``source`` and
    ``slice``; ``members`` the sizes of all sources. Each slice of a pair is a task of
    its own.
    """
    side = {s: members.select("lang", "terms", F.col("source").alias(s), F.col("words").alias(f"words_{s}"),
                              F.col("rest").alias(f"rest_{s}")) for s in "ab"}
    pairs = materialize(side["a"].join(side["b"].drop("terms"), "lang").where("a < b"))
    ends = [pairs.select("lang", "a", "b").join(
        vectors.select("lang", F.col("source").alias(s), "slice", F.col("vector").alias(f"vector_{s}")),
        ["lang", s]) for s in "ab"]
    sizes = F.struct("words_a", "words_b", "rest_a", "rest_b", "terms")
    merged = (ends[0].join(ends[1], ["lang", "a", "b", "slice"], "full")
              .join(broadcast_if_few(pairs), ["lang", "a", "b"])
              .select("lang", "a", "b", F.arrow_udf(merge, "gap long, seen long")("vector_a", "vector_b", sizes)
                      .alias("found"))
              .groupBy("lang", "a", "b").agg(F.sum("found.gap").alias("gap"), F.sum("found.seen").alias("seen")))
    absent = F.col("terms") - F.coalesce("seen", F.lit(0))
    return pairs.join(merged, ["lang", "a", "b"], "left").select(
        "lang", "a", "b", (F.coalesce("gap", F.lit(0)) + absent * F.abs(F.col("rest_a") - F.col("rest_b")))
        .alias("gap"))


def _ranked(rows: DataFrame, part: str, item: str | Column, value: str | Column) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    item, value = (F.col(c) if isinstance(c, str) else c for c in (item, value))
    return rows.select("lang", "source", F.lit(part).alias("part"), item.alias("item"),
                       value.alias("value")).withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      *, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the word use of all sources of a language with each other.

    Terms in fewer than ``min_docs`` documents of the language are left out. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    every other source as item, and how far both lie apart: the sum, over all terms, of
    the difference of their smoothed shares in billionths. Part ``term`` has the ``top``
    terms that the source uses more than its language does, and by how much. Equal
    values rank by item.

    Null texts and names count as empty ones; a source without terms is compared all the
    same. Repeated rows count each. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(n) for n, c in (
        ("text", text), ("lang", lang), ("source", source))])
    counts = materialize(term_counts(docs))
    terms = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= min_docs).select("lang", "term", "lang_count", F.lit(1).alias("one")))
    terms = materialize(running_totals(materialize(terms), "lang", ["term"], "one").select(
        "lang", "term", "lang_count", F.col("before").alias("id")))
    kept = materialize(counts.drop("docs").join(terms, ["lang", "term"]))

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_words"))
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    members = (docs.select("lang", "source").distinct().join(sizes, "lang", "left")
               .join(words, ["lang", "source"], "left").fillna(0, ["terms", "lang_words", "words"]))
    members = materialize(members.withColumn("rest", share_column(F.lit(0).cast("long"), "words", "terms")))

    entry = F.struct(F.col("id"), F.col("count"))
    vectors = materialize(kept.groupBy("lang", "source", F.expr(f"id div {SLICE}").alias("slice"))
                          .agg(F.sort_array(F.collect_list(entry)).alias("vector")))
    gaps = materialize(pair_gaps(vectors, members))
    pairs = gaps.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "gap").unionByName(
        gaps.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "gap"))

    shares = (kept.join(broadcast_if_few(members), ["lang", "source"])
              .withColumn("p", share_column("count", "words", "terms"))
              .withColumn("q", share_column("lang_count", "lang_words", "terms")).where("p > q"))
    return _ranked(pairs, "pair", "item", "gap").unionByName(
        _ranked(shares, "term", "term", F.col("p") - F.col("q")).where(F.col("rank") <= top))
