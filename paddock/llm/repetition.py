"""Quality rules on repetition inside a text, from a suffix array over its words.

Neighbouring suffixes in sorted order share their longest common prefixes, so
the array of those lengths holds every repeated passage. The union of the
passages gives the repeated share of a text, the longest common prefix its
longest repeat; a text with too much of either is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import Texts, groups, per_text, span_hash

SYMBOLS = "#*$%&|<>"

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_NOT_LINE_FEED = np.arange(256) == 10
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a code point in UTF-8


def sorted_suffixes(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array over the words of each text, and common prefix lengths.

    ``word`` holds a hash per word. Suffixes end with their text; those of one
    text are neighbours in the result. ``common[i]`` is the number of words that
    suffixes ``order[i - 1]`` and ``order[i]`` share, 0 across texts. Prefixes of
    1, 2, 4, ... words are ranked in turn, each round only where ranks still tie.
    """
    n = len(word)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    last = np.repeat(first[1:], np.diff(first))

    def ranks(order: np.ndarray, new: np.ndarray, base: np.ndarray) -> np.ndarray:
        begin = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        return base + begin

    order = np.lexsort((word, text))
    new = np.ones(n, bool)
    new[1:] = (word[order[1:]] != word[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = ranks(order, new, np.zeros(n, np.int64))
    levels, step = [rank], 1
    tied = ~new
    tied[:-1] |= ~new[1:]
    at = np.flatnonzero(tied)  # places in ``order`` whose suffix still ties with another
    while len(at):
        suffix = order[at]
        after = suffix + step
        # A text's end sorts first; two suffixes of a text never end together.
        key = np.where(after < last[suffix], rank[np.minimum(after, n - 1)], -1)
        old = rank[suffix]
        by = np.lexsort((key, old))
        suffix, key, old = suffix[by], key[by], old[by]
        order[at] = suffix
        new = np.ones(len(at), bool)
        new[1:] = (old[1:] != old[:-1]) | (key[1:] != key[:-1])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        rank = rank.copy()
        rank[suffix] = at[begin]
        levels.append(rank)
        step *= 2
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = at[tied]
    common = np.zeros(n, np.int64)
    # Equal ranks of 2**k words mean 2**k equal words: add them from the longest down.
    pair = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1 if n else at
    a, b = order[pair - 1].copy(), order[pair].copy()
    found = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < last[order[pair - 1]]) & (b < last[order[pair]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        a, b, found = a + (same << k), b + (same << k), found + (same << k)
    common[pair] = found
    return order, common


def repeated_from(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Per word, the length of the longest passage that begins there and occurs again."""
    best = np.zeros(len(order), np.int64)
    best[order] = np.maximum(common, np.append(common[1:], 0))
    return best


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Per word, whether a repeated passage of at least ``least`` words covers it."""
    start = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + longest[start], -1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(texts: Texts, total: np.ndarray) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    lines = texts.find_words(_NOT_LINE_FEED)
    words = texts.find_words()
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    text, line = lines.text()[filled], span_hash(total, lines.start, lines.end)[filled]
    order = np.lexsort((line, text))
    again = np.zeros(len(order), bool)
    again[1:] = (line[order[1:]] == line[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return np.bincount(text[order[again]], minlength=len(texts))


def measure(texts: Texts, window: int, least: int) -> dict[str, np.ndarray]:
    """Counts per text; see ``repetition`` for their meaning."""
    words = texts.find_words()
    total = texts.prefix_hash()
    order, common = sorted_suffixes(span_hash(total, words.start, words.end), words.first)
    longest = repeated_from(order, common)
    peak = np.zeros(len(texts), np.int64)
    np.maximum.at(peak, words.text(), longest)
    code_points = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(_FIRST_BYTE[texts.data], out=code_points[1:])
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(code_points[words.end] - code_points[words.start], words.first),
        "n_symbols": texts.count_in(_SYMBOL),
        "n_dup_lines": repeated_lines(texts, total),
        "n_repeat_words": per_text(covered(longest, window), words.first),
        "n_covered_words": per_text(covered(longest, least), words.first),
        "longest_repeat": peak,
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_covered_words", "longest_repeat")


def repetition(text: Column, window: int = 8, least: int = 16) -> Column:
    """Struct of counts for each text; null counts as empty, and empty gives zeros.

    Words are runs without ASCII white space. ``n_words``; ``word_chars``, their
    code points; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words`` and ``n_covered_words``, words covered by
    passages of at least ``window`` or ``least`` words that occur again;
    ``longest_repeat``, the words of the longest such passage.
    """
    schema = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

    @F.arrow_udf(schema)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [measure(texts, window, least) for _, texts in groups(column)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64())
                 for c in COUNTS], names=list(COUNTS))

    return counts.asNondeterministic()(text)  # so that Spark runs it once per row


def base_failed(counts: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in passages that occur again."""
    return ((counts["n_words"] < min_words)
            | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))


def passes(counts: Column, max_covered: float = 0.25, max_longest: float = 0.2) -> Column:
    """Whether long repeats cover little of the text and none is a large part of it."""
    return ((counts["n_covered_words"] <= max_covered * counts["n_words"])
            & (counts["longest_repeat"] <= F.greatest(F.lit(16), max_longest * counts["n_words"])))


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text both rules accept, columns unchanged.

    Null, empty and very short texts go; repeated rows are judged alike.
    """
    mark = "_repetition"
    while mark in docs.columns:
        mark += "_"
    counts = F.col(mark)
    return (docs.withColumn(mark, repetition(F.col(text)))
            .filter(~base_failed(counts) & passes(counts)).drop(mark))
