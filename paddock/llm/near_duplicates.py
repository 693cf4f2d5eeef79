"""Near duplicates by circulant MinHash, banding and exact Jaccard similarity.

All coordinates of a signature come from two permutations of 32-bit positions:
the first scatters a document's shingles, the second, shifted circularly by one
more step for each coordinate, orders them. Documents that agree in a band of
coordinates are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.components import connected_components
from paddock.llm.words import Texts, groups, mix, span_hash

BAND_WIDTH = 4
MISSED = 0.00003  # part of the pairs at the threshold that may agree in no band

BLOCK = 512  # documents compared with as many others in one group

_CELLS = 4096 * 80  # shingles times coordinates per step, so that the temporary matrix stays small


def band_count(percent: int) -> int:
    """Bands that nearly every pair of this similarity agrees in one of; 20 at least.

    A pair of similarity 0.8 agrees in a band of 4 with probability 0.41.
    """
    if percent <= 0:
        raise ValueError("percent must be above 0: all documents are similar by 0 percent")
    if percent >= 80:
        return 20
    return ceil(log(MISSED) / log(1 - (percent / 100) ** BAND_WIDTH))


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 32-bit positions, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The least position of any shingle under each shift of the second permutation.

    Only its lower 16 bits are kept, so that the coordinates of a band fit a long.
    """
    position = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shift = np.arange(bands * BAND_WIDTH, dtype=np.uint32)[:, None]
    least = np.full(len(shift), 0xFFFFFFFF, np.uint32)
    step = max(_CELLS // len(shift), 1)
    for low in range(0, len(position), step):
        shifted = _second_permutation(position[low:low + step] - shift)
        np.minimum(least, shifted.min(axis=1), out=least)
    return least.astype(np.uint16)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct word ``size``-grams.

    ASCII letters count as lower case. A text of fewer words has its whole
    sequence as its only shingle; a text without words has none.
    """
    words = texts.find_words()
    word = span_hash(texts.prefix_hash(lower=True), words.start, words.end)
    factor = np.uint64(0x9E3779B97F4A7C15)
    gram = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for k in range(size):
        gram = mix(gram * factor + word[k:k + len(gram)])
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= size:
            yield np.unique(gram[low:high - size + 1])
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for k in range(low, high):
                whole = mix(whole * factor + word[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def sketches(docs: DataFrame, id: str, text: str, size: int, n_bands: int) -> DataFrame:
    """Per row: ``doc``, set size ``n_shingles``, ``set_key`` naming the set, and ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, key, bands = [], [], []
            for _, texts in groups(batch.column("text")):
                for found in shingle_sets(texts, size):
                    n.append(len(found))
                    if len(found):
                        # Sum and mixed sum name the set, whatever the order.
                        key.append(f"{len(found)}-{found.sum():x}-{mix(found).sum():x}")
                        bands.append(signature(found, n_bands).view(np.int64))
                    else:
                        key.append(None)
                        bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n, pa.int64()), pa.array(key, pa.string()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(
        sketch, "doc long, n_shingles long, set_key string, bands array<long>")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough.

    ``texts`` holds ``doc`` and ``text``, one row per document.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(found for _, texts in groups(batch.column(c))
                      for found in shingle_sets(texts, size)) for c in ("text_a", "text_b")]
            keep = [_similar(x, y, percent) for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs
    for end in ("a", "b"):
        side = texts.select(F.col("doc").alias(end), F.col("text").alias(f"text_{end}"))
        joined = joined.join(side, end)
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def open_blocks(member: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that still hold several components, dealt into blocks.

    ``first`` and ``second`` name two blocks whose members are to be compared,
    ``block`` the one that the row is in. Members of the component that the
    bucket's leader is in are linked already, so their blocks only meet others.
    """
    now = (member.join(labels, member["doc"] == labels["node"], "left")
           .select("band", "value", "doc", "leader", F.coalesce("component", "doc").alias("component")))
    main = (now.where("doc = leader")
            .select("band", "value", F.col("component").alias("main")))
    now = now.join(main, ["band", "value"]).withColumn("other", F.col("component") != F.col("main"))
    count = now.groupBy("band", "value").agg(
        F.ceil(F.count_if("other") / BLOCK).cast("int").alias("p"),
        F.ceil(F.count_if(~F.col("other")) / BLOCK).cast("int").alias("q")).where("p > 0")
    block = F.when(F.col("other"), F.expr("cast(pmod(xxhash64(doc), p) as int)")).otherwise(
        F.expr("cast(p + pmod(xxhash64(doc), q) as int)"))
    meets = F.when(F.col("other"), F.expr(
        "transform(sequence(0, p + q - 1), k -> struct(least(k, block) as first,"
        " greatest(k, block) as second))")).otherwise(F.expr(
            "transform(sequence(0, p - 1), k -> struct(k as first, block as second))"))
    return (now.join(count, ["band", "value"]).withColumn("block", block)
            .withColumn("meets", F.explode(meets))
            .select("band", "value", "meets.first", "meets.second", "block", "doc", "component"))


def links_across(blocks: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components inside each pair of blocks, enough to connect what is linked.

    Two members are compared where they first agree in a band, if their whole
    signatures agree nearly as often as linked documents do (the allowance of
    0.2 is 4.5 standard deviations), unless earlier links connect them.
    """
    least = int((percent / 100 - 0.2) * band_count(percent) * BAND_WIDTH)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        band, first, second = key[0].as_py(), key[2].as_py(), key[3].as_py()
        doc = table["doc"].to_numpy()
        bands = np.stack(table["bands"].to_numpy(zero_copy_only=False))
        block, component = table["block"].to_numpy(), table["component"].to_numpy()
        coordinates = np.ascontiguousarray(bands).view(np.uint16)
        right = np.flatnonzero(block == second)
        found = []
        for x in np.flatnonzero(block == first):
            agree = (coordinates[right] == coordinates[x]).sum(axis=1)
            near = (agree >= least) & (component[right] != component[x])
            near &= (bands[right, :band] != bands[x, :band]).all(axis=1)
            near &= (doc[right] > doc[x]) | (first != second)
            found += [(-n, x, y) for n, y in zip(agree[near], right[near])]
        sets: dict[int, np.ndarray] = {}
        root: dict[int, int] = {}

        def top(c: int) -> int:
            while root.get(c, c) != c:
                c = root[c]
            return c

        def shingles(i: int) -> np.ndarray:
            if i not in sets:
                (_, texts), = groups(table["text"].slice(i, 1))
                sets[i] = next(shingle_sets(texts, size))
            return sets[i]

        links = []
        for _, x, y in sorted(found):
            a, b = top(component[x]), top(component[y])
            if a != b and _similar(shingles(x), shingles(y), percent):
                root[a] = b
                links.append((doc[x], doc[y]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return (blocks.join(profiles, "doc").groupBy("band", "value", "first", "second")
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", *,
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent``, from 1 to 100.

    The lower ``percent``, the more bands a document has: 20 from 80 on, 162 at 50.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (distinct word
    ``size``-grams), ``component_id`` (smallest id reachable over links) and
    ``kept`` (the row has that id). Null, empty and wordless texts have no
    shingles and stay alone. Ids are whole numbers, unique and not null. An empty
    table gives an empty result.

    Equal sets are grouped first. Each bucket of a band then compares its members
    with one of them, its leader. Where a bucket still holds several components,
    their members are compared with each other in blocks, so that no link is lost
    and a group of copies never makes all its pairs.
    """
    sketch = materialize(sketches(docs, id, text, size, band_count(percent)))
    sets = materialize(
        sketch.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc").alias("doc"), F.first("bands").alias("bands")))
    member = sets.select("doc", F.posexplode("bands").alias("band", "value"))
    buckets = (member.groupBy("band", "value")
               .agg(F.min("doc").alias("leader"), F.count("*").alias("n"))
               .where("n > 1"))
    member = materialize(member.join(buckets, ["band", "value"]))
    texts = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    profiles = materialize(member.select("doc").distinct().join(sets.select("doc", "bands"), "doc")
                           .join(texts, "doc"))

    tried = member.where("doc != leader").select(
        F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
    links = materialize(similar_pairs(tried, profiles, size, percent))
    labels = materialize(connected_components(links))
    # In a bucket of two, the leader has met the only other member.
    blocks = open_blocks(member.where("n > 2"), labels)
    more = materialize(links_across(blocks, profiles, size, percent))
    if not more.isEmpty():
        labels = materialize(connected_components(links.unionByName(more)))

    group = (sets.join(labels, sets["doc"] == labels["node"], "left")
             .select("set_key", F.coalesce("component", "doc").alias("component")))
    component = F.coalesce("component", "doc")
    return (sketch.drop("bands").join(group, "set_key", "left")
            .select(F.col("doc").alias(id), "n_shingles", component.alias("component_id"),
                    (F.col("doc") == component).alias("kept")))
