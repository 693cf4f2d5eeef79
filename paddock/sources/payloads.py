"""Landed results-API payloads: scan, parse, validate and pick versions.

A landed row is one fetch of one URL. Retried landings repeat a fetch_id with
identical content. Bodies are parsed once, row by row, with the declared
schema and carried as a struct; repeated landings classify identically, so
they are collapsed where it is cheap: on narrow columns for reports, and by
the per-race version pick for the current payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.functions import to_int
from paddock.sources.tables import read_table

REJECT_REASONS = ("http_status", "malformed_json", "empty_mrdata", "empty_races", "missing_key")

# Required keys of a good payload (absent or null rejects it).
RACE_REQUIRED = ("raceName", "date", "time", "Circuit.circuitName",
                 "Circuit.Location.locality", "Circuit.Location.country")
ENTRY_REQUIRED = ("number", "position", "Driver.driverId", "Driver.permanentNumber",
                  "Driver.code", "Driver.givenName", "Driver.familyName",
                  "Constructor.constructorId", "Constructor.name")
RESULT_REQUIRED = ("grid", "points", "status")


def landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed fetches as landed; a retried landing repeats its fetch_id."""
    return read_table(spark, root, "race_payloads")


# Landed JSON files are named <series>/<season>/<round>/<endpoint>.json.
PAYLOAD_FILE_PATTERN = r"([^/]+)/([^/]+)/([^/]+)/(qualifying|results)\.json$"


def scan_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON documents (one per file) in the landed-payload layout.

    Each file is one fetch, read whole. The URL segments come from the file
    path, fetched_at is the file's modification time, fetch_id a 64-bit hash
    of the path, and http_status 200 (only successful fetches land as
    files). Files that do not follow the naming pattern are ignored.
    """
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .text(path)
             .select(F.col("value").alias("body"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    seg = [F.regexp_extract("file_path", PAYLOAD_FILE_PATTERN, i) for i in range(1, 5)]
    return (files.filter(F.col("file_path").rlike(PAYLOAD_FILE_PATTERN))
            .select(F.xxhash64("file_path").alias("fetch_id"),
                    seg[0].alias("series"), seg[1].alias("season"), seg[2].alias("round"),
                    seg[3].alias("endpoint"), F.col("file_path").alias("url"),
                    F.lit(200).alias("http_status"), "fetched_at", "body"))


def parse_payloads(landed: DataFrame) -> DataFrame:
    """Add what the body holds.

    ``doc`` is the body in the declared schema, ``parsed`` whether the body is
    one JSON object with nothing before or after it but white space, and
    ``has_mrdata`` whether its MRData object has keys.
    A body with a race table is read once; only others are read again, to
    tell why. Inside brackets, text after the object makes the whole array
    malformed, so the array is parsed and its only element taken. Filters on
    these columns would repeat the parse if Spark could push them below it;
    the explode of a single-element array keeps them above.
    """
    inside = F.concat(F.lit("["), "body", F.lit("]"))
    docs = landed.select("*", F.explode(F.array(F.from_json(inside, T.ArrayType(schemas.BODY))))
                         .alias("_docs"))
    doc = F.when(F.size("_docs") == 1, F.col("_docs")[0])
    sound = doc["MRData"]["RaceTable"].isNotNull()
    alone = (F.json_array_length(inside) == 1) & F.col("body").rlike(r"^\s*\{")
    keys = F.size(F.json_object_keys(F.get_json_object("body", "$.MRData"))) > 0
    return docs.select(
        *landed.columns, doc.alias("doc"),
        F.when(sound, True).otherwise(F.coalesce(alone, F.lit(False))).alias("parsed"),
        F.when(sound, True).otherwise(keys).alias("has_mrdata"))


def _any_null(x: Column, paths: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in paths:
        field = x
        for part in p.split("."):
            field = field.getField(part)
        cond = cond | field.isNull()
    return cond


def _missing_key(doc: Column, endpoint: Column) -> Column:
    table = doc["MRData"]["RaceTable"]

    def entry_bad(e: Column) -> Column:
        return _any_null(e, ENTRY_REQUIRED)

    def result_bad(e: Column) -> Column:
        return _any_null(e, ENTRY_REQUIRED + RESULT_REQUIRED)

    def race_bad(r: Column) -> Column:
        entries = F.when(endpoint == "qualifying",
                         F.exists(F.coalesce(r["QualifyingResults"], F.array()), entry_bad))
        entries = entries.when(endpoint == "results",
                               F.exists(F.coalesce(r["Results"], F.array()), result_bad))
        return _any_null(r, RACE_REQUIRED) | F.coalesce(entries.otherwise(F.lit(False)), F.lit(False))

    return (table["season"].isNull() | table["round"].isNull()
            | F.exists(table["Races"], race_bad))


def reject_reason(df: DataFrame) -> Column:
    """The first reason a parsed landed row is bad, or null for a good one."""
    doc = F.col("doc")
    races = doc["MRData"]["RaceTable"]["Races"]
    return (F.when(~F.col("http_status").between(200, 299), F.lit("http_status"))
            .when(~F.col("parsed"), F.lit("malformed_json"))
            .when(~F.coalesce("has_mrdata", F.lit(False)), F.lit("empty_mrdata"))
            .when(races.isNull() | (F.size(races) == 0), F.lit("empty_races"))
            .when(_missing_key(doc, F.col("endpoint")), F.lit("missing_key")))


def classify_payloads(landed: DataFrame) -> DataFrame:
    """Parsed landed rows with ``reject_reason`` (null for good payloads)."""
    parsed = parse_payloads(landed)
    return parsed.withColumn("reject_reason", reject_reason(parsed))


def quarantine_payloads(classified: DataFrame) -> DataFrame:
    """Distinct bad landed rows with their single reject reason."""
    return (classified.filter(F.col("reject_reason").isNotNull())
            .select("fetch_id", "series", "season", "round", "endpoint", "fetched_at",
                    "reject_reason")
            .distinct())


def good_payloads(classified: DataFrame) -> DataFrame:
    """Good payloads keyed by race: series (landed), season_year, race_round."""
    table = F.col("doc.MRData.RaceTable")
    return (classified.filter(F.col("reject_reason").isNull())
            .select("series",
                    to_int(table["season"]).alias("season_year"),
                    to_int(table["round"]).alias("race_round"),
                    "endpoint", "fetch_id", "fetched_at",
                    table["Races"].alias("races")))


def current_payloads(good: DataFrame) -> DataFrame:
    """The payload in force per race and endpoint: latest fetched_at, then larger fetch_id.

    One grouped ``max_by`` over the race key: it pre-aggregates on the map
    side, so a race fetched very often (or landed many times) is reduced
    before the shuffle instead of loading one task, and repeated landings of
    the winning fetch collapse to one row.
    """
    key = ["series", "season_year", "race_round", "endpoint"]
    version = F.struct("fetched_at", "fetch_id")
    pick = F.max_by(F.struct("fetch_id", "fetched_at", "races"), version).alias("w")
    return good.groupBy(*key).agg(pick).select(*key, "w.fetch_id", "w.fetched_at", "w.races")


def race_rows(payloads: DataFrame) -> DataFrame:
    """One row per race of each payload, with the race struct as ``race``."""
    return (payloads
            .select("*", F.explode("races").alias("race"))
            .drop("races"))


def flatten_entries(payloads: DataFrame, array_field: str | None = None) -> DataFrame:
    """Unnest races, then entries, carrying the race down.

    ``array_field`` is 'QualifyingResults' or 'Results'; by default each
    payload's endpoint picks its array. ``entry_index`` is 1-based. Empty or
    absent arrays give no rows.
    """
    races = race_rows(payloads)
    if array_field is None:
        # The two arrays hold different struct types, so unnest them
        # separately and keep the fields they share.
        q = (races.filter(F.col("endpoint") == "qualifying")
             .select("*", F.posexplode(F.col("race.QualifyingResults")).alias("pos", "entry")))
        r = (races.filter(F.col("endpoint") == "results")
             .select("*", F.posexplode(F.col("race.Results")).alias("pos", "entry")))
        common = ["number", "position", "Driver", "Constructor"]
        q = q.withColumn("entry", F.struct(*[F.col("entry")[f].alias(f) for f in common]))
        r = r.withColumn("entry", F.struct(*[F.col("entry")[f].alias(f) for f in common]))
        out = q.unionByName(r)
    else:
        out = races.select("*", F.posexplode(F.col(f"race.{array_field}")).alias("pos", "entry"))
    return out.withColumn("entry_index", (F.col("pos") + 1).cast("int")).drop("pos")
