"""URL filter: host and path rules, then a list of URLs behind a blocked Bloom filter.

The filter is a small table of bit blocks. A URL looks at one block only; those whose
bits are all set may be listed and go on to an exact join, which removes the false
hits. All others are known not to be listed and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize

LANES = 4  # 64-bit words of a block; a URL sets one bit in each
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null and without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.coalesce(F.translate(found, _UPPER, _LOWER) if part == 1 else found, F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query without scheme, ``www.``, fragment, tracking and last slashes."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.concat(F.regexp_replace(url_part(url, 1), "^www[.]", ""),
                    F.regexp_replace(url_part(url, 2), "/+$", ""),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct ``rule`` and ``verdict`` of the longest (host, path, verdict) that fits, or null."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _bits(key: str) -> list[Column]:
    """The bit that a key sets in each lane of its block."""
    return [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64('bits', {key}), {6 * i}) & 63"
                   " as int))") for i in range(LANES)]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter over column ``key`` of ``listed``: one row per block that has a bit set."""
    lanes = {f"lane{i}": bit for i, bit in enumerate(_bits("key"))}
    return (listed.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"),
                          *[bit.alias(name) for name, bit in lanes.items()])
            .groupBy("block").agg(*[F.bit_or(name).alias(name) for name in lanes]))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]],
               id: str = "page_id", url: str = "url", *, max_blocks: int = 1 << 17) -> DataFrame:
    """Say for every row of ``pages`` whether its URL may be crawled.

    Returns ``id``, ``host``, ``path``, ``rule`` (like ``net/``, else null), ``listed``
    and ``verdict``. The longest rule decides; without one, a URL whose canonical form
    is that of a URL in ``listed`` is ``block``, any other ``allow``. Null and malformed
    URLs have an empty host and path and are allowed. Repeated rows stay.

    The filter is broadcast: its size is bounded by ``max_blocks`` rows of 40 bytes.
    A longer list only lets more URLs through to the exact join.
    """
    key = canonical_url(F.col(url))
    exact = materialize(listed.select(key.alias("key")).where("key != ''").distinct())
    blocks = min(max_blocks, exact.count() // 16 + 1)
    filter = bloom_blocks(exact, blocks)
    rows = pages.select(F.col(id).alias("_id"), url_part(F.col(url), 1).alias("host"),
                        url_part(F.col(url), 2).alias("path"), F.coalesce(key, F.lit("")).alias("key"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    probed = rows.join(F.broadcast(filter), "block", "left")
    possible = F.lit(True)
    for i, bit in enumerate(_bits("key")):
        possible &= F.coalesce(F.col(f"lane{i}").bitwiseAND(bit) != 0, F.lit(False))
    probed = probed.select("_id", "host", "path", "key", possible.alias("possible"))
    hits = (probed.where("possible").join(exact.withColumn("listed", F.lit(True)), "key", "left")
            .select("_id", "host", "path", F.coalesce("listed", F.lit(False)).alias("listed")))
    judged = hits.unionByName(probed.where("not possible").select(
        "_id", "host", "path", F.lit(False).alias("listed")))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    return (judged.withColumn("found", rule).select(
        F.col("_id").alias(id), "host", "path", F.col("found.rule").alias("rule"), "listed",
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
        .alias("verdict")))
