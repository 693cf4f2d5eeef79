"""Benchmark decontamination by pigeonhole pieces and bit-parallel edit distance.

An item that a document repeats with at most k edits, cut into k + 1 pieces, keeps
one piece whole. All pieces are sought at once; around each hit the edit distance
of the whole item tells whether the document really holds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
_ASCII_SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> str:
    """The text in lower case, with one space for each run of other ASCII than letters and digits."""
    words = (text or "").encode("utf-8").translate(_ASCII_SPACES).split(b" ")
    return b" ".join(filter(None, words)).decode("utf-8").lower()


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends.

    Myers' algorithm: the bits of one number hold a column of the distance table.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(level | up)), up & level
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~((same | down) | more)), more & (same | down)
        if distance < best:
            best, end = distance, at
    return best, end


class ItemSearch:
    """Finds benchmark items in normalized text, allowing one edit in ``per_edit`` characters.

    Items with fewer than ``exact_below`` characters must stand there unchanged, in whole words.
    """

    def __init__(self, items: list[tuple[int, str]], per_edit: int, exact_below: int):
        self.items, self.per_edit, self.exact_below = items, per_edit, exact_below
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            parts = len(item) // per_edit + 1 if len(item) >= exact_below else 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for low, high in zip(cuts, cuts[1:]):
                pieces.setdefault(item[low:high], []).append((number, high))
        self.machine = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.machine.add_word(piece, owners)
        self.machine.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """By item number: distance, start and end of its closest part of ``text``."""
        found: dict[int, tuple[int, int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for end, owners in self.machine.iter(text):
            for number, high in owners:
                item = self.items[number][1]
                if len(item) < self.exact_below:
                    start = end + 1 - high
                    if number not in found and not text[start - 1:start].isalnum() \
                            and not text[end + 1:end + 2].isalnum():
                        found[number] = 0, start, end + 1
                    continue
                edits = len(item) // self.per_edit
                begin = end + 1 - high
                if (number, begin) in seen or found.get(number, (1,))[0] == 0:
                    continue
                seen.add((number, begin))
                low = max(0, begin - edits)
                part = text[low:begin + len(item) + edits]
                distance, stop = closest(item, part)
                if distance <= edits and distance < found.get(number, (edits + 1,))[0]:
                    _, back = closest(item[::-1], part[:stop][::-1])
                    found[number] = distance, low + stop - back, low + stop
        return found


def source_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Where ``start .. end`` of the normalized text lies in ``text``, in whole words."""
    at, low, high = 0, None, 0
    for word in _WORD.finditer(text):
        size = len(word[0].lower())
        if at + size > start and low is None:
            low = word.start()
        if at < end:
            high = word.end()
        at += size + 1
    return low or 0, high


def contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", *, per_edit: int = 20,
                 exact_below: int = 30, block_chars: int = 4_000_000) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Returns ``id``, ``item_id``, ``distance`` (edits between normalized texts),
    ``start`` and ``end`` (code points of ``text``) of the closest passage. Case,
    ASCII punctuation and white space never count; one edit is allowed per ``per_edit``
    characters. Items with fewer than ``exact_below`` characters match without edits and
    as whole words only. Null and empty texts match nothing. Equal rows of either table
    each report their match.

    The benchmark is searched in blocks of about ``block_chars`` characters, each
    small enough for every task; the documents are scanned once per block.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item"),
                             F.col(item_text).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    schema = "doc long, item long, distance int, start int, end int"

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known = [(r["item"], p) for r in own if (p := plain(r["text"]))]

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            machine = ItemSearch(known, per_edit, exact_below) if known else None
            for batch in batches if machine else ():
                out = []
                for doc, value in zip(batch.column("doc").to_pylist(), batch.column("text")):
                    value = value.as_py() or ""
                    for number, (distance, start, end) in machine.find(plain(value)).items():
                        out.append((doc, known[number][0], distance,
                                    *source_span(value, start, end)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*out) if out else [[]] * 5,
                        [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()])],
                    names=["doc", "item", "distance", "start", "end"])

        return rows.mapInArrow(find, schema)

    found = reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
    return found.withColumnsRenamed({"doc": id, "item": item_id})
