"""Best-fit packing of token sequences, with gaps filled by exact complements.

How pieces share sequences depends only on how many there are of each length,
so the plan is made from that histogram, whose size the sequence length bounds.
Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.tokens import word_tokens
from paddock.llm.words import groups

CAPACITY = 2048


def complement(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to ``gap``, or nothing.

    ``left`` counts the pieces of each length that are still to be placed.
    """
    def enough(lengths: list[int]) -> bool:
        return all(left[x] >= lengths.count(x) for x in lengths)

    def pair(total: int, third: list[int]) -> list[int]:
        a = np.arange(1, total // 2 + 1)
        fit = np.minimum(left[a], left[total - a])
        for i in np.argsort(-fit, kind="stable")[:4]:
            if fit[i] and enough([int(a[i]), total - int(a[i]), *third]):
                return [total - int(a[i]), int(a[i]), *third]
        return []

    if left[gap]:
        return [gap]
    found = pair(gap, []) if gap > 1 else []
    if found or gap < 3:
        return found
    some = (left[:gap + 1] > 0).astype(np.float32)
    sums = np.convolve(some, some)[:gap + 1] > 0.5
    for a in np.flatnonzero((some > 0) & sums[gap - np.arange(gap + 1)])[::-1]:
        if found := pair(gap - int(a), [int(a)]):
            return found
    return []


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Rows are (length, first, count, sequence, offset): of the pieces of that
    length, numbers ``first`` and on go to as many successive sequences. From the
    longest down, pieces are joined with an exact complement while one is
    available; the rest go where the least room is left over. No row is made per
    piece, so the work depends on the number of lengths alone.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    rows, used, sequences = [], np.zeros(capacity + 1, np.int64), 0

    def place(length: int, times: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], times, sequence, offset))
        used[length] += times

    rest = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            others = complement(left, capacity - length) if length < capacity else []
            left[length] += 1
            if length < capacity and not others:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            together = [length, *others]
            times = min(int(left[x]) // together.count(x) for x in together)
            offset = 0
            for x in together:
                place(x, times, sequences, offset)
                left[x] -= times
                offset += x
            sequences += times

    rooms: list[tuple[int, int, int]] = []  # (room, sequence, count), sorted
    for length, n in rest:
        while n:
            i = bisect_left(rooms, (length, -1, 0))
            if i < len(rooms):
                room, sequence, count = rooms.pop(i)
                times = min(n, count)
                if times < count:
                    insort(rooms, (room, sequence + times, count - times))
            else:
                room, sequence, times = capacity, sequences, -(-n // (capacity // length))
                sequences += times
            place(length, times, sequence, capacity - room)
            if room > length:
                insort(rooms, (room - length, sequence, times))
            n -= times
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, id: str, text: str, tokenizer: str,
                 capacity: int) -> DataFrame:
    """Every document's ids, then a 0, cut after each ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = word_tokens(tokenizer)
        store.reset()
        for batch in batches:
            row, piece, length, crc = [], [], [], []
            for low, texts in groups(batch.column("text")):
                ids, first = store.encode(texts)
                ids = ids.astype("<u4", copy=False)
                for i, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    for k, at in enumerate(range(start, end, capacity)):
                        part = ids[at:min(at + capacity, end)]
                        row.append(low + i)
                        piece.append(k)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row, pa.int64())), pa.array(piece),
                 pa.array(piece.astype(np.int64) * capacity), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64())],
                names=["doc", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        cut, "doc long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", *,
                   tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack tokenized documents into few sequences of at most ``capacity`` ids.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` in that sequence. Only longer
    documents are cut. Null and empty texts are a single end-of-document id; repeated
    rows are packed each; an empty table gives no rows. ``tokenizer`` is the path of
    a tokenizer file that splits at white space, by default the one for
    lower-case words in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, id, text, tokenizer, capacity))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]

    # Number the pieces of each length: inside parts of bounded size, then across them.
    parts = max(counts.values(), default=0) // 4096 + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc", "piece"), F.lit(parts)))
    before = (pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(
                  Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc", "piece"))
    pieces = (pieces.withColumn("number", number - 1).join(before, ["length", "part"])
              .withColumn("number", F.col("number") + F.col("before")))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        # (length, number) as one sortable value; the last row not above it holds the place.
        most = places[:, 1].max(initial=0) + places[:, 2].max(initial=0) + 1
        at = np.searchsorted(places[:, 0] * most + places[:, 1], length * most + number, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(places[at, 3] + number - places[at, 1]), pa.array(places[at, 4])],
            names=["sequence_id", "offset"])

    return (pieces.withColumn("place", place.asNondeterministic()("length", "number"))
            .select(F.col("doc").alias(id), "piece", "start", "length", "ids_crc32",
                    "place.sequence_id", "place.offset"))
