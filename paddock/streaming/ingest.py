"""Stream landed payload files into result and qualifying tables.

The landed folder is read as a file stream with the declared schema. Each
micro-batch is parsed once, quarantined, flattened by the incremental rules
(null watermark) and merged into tables stored by season. A race's rows always come
from one payload, the newest (fetched_at, then fetch_id): a late-landed older
fetch never wins, a replay changes nothing, and an entry that a newer fetch
withdraws is gone, whatever the order of the batches.

Each batch rewrites only the seasons it holds, and makes both tables current in
one commit named by the batch id. A batch re-run after a failure starts again
from the commit before its own. The stream checkpoint records which files were consumed: a
restart resumes with unseen files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.plans import race_tables
from paddock.sources import payloads as pl
from paddock.plans.loads import INCREMENTAL_QUALIFYING_SCHEMA, INCREMENTAL_RESULTS_SCHEMA
from paddock.sources.store import SeasonTables, is_file

RACE_KEY = ["series", "season_year", "race_round"]
VERSION = ["fetched_at", "fetch_id"]
TABLE_SCHEMAS = {name: T.StructType([*schema, T.StructField("fetched_at", T.TimestampType()),
                                     T.StructField("fetch_id", T.LongType())])
                 for name, schema in (("results", INCREMENTAL_RESULTS_SCHEMA),
                                      ("qualifying", INCREMENTAL_QUALIFYING_SCHEMA))}


def with_race_versions(entries: DataFrame, current: DataFrame, endpoint: str) -> DataFrame:
    """``entries`` plus one row per race of ``current`` that holds its version alone.

    That row, with a null ``race_id``, remembers a newest fetch without entries.
    """
    races = current.filter(F.col("endpoint") == endpoint).select(*RACE_KEY, *VERSION)
    return entries.unionByName(races, allowMissingColumns=True)


def newest_per_race(rows: DataFrame) -> DataFrame:
    """The rows of each race's newest payload; repeated landings count once."""
    newest = (rows.groupBy(*RACE_KEY).agg(F.max(F.struct(*VERSION)).alias("newest"))
              .select(*RACE_KEY, *[F.col("newest")[c].alias(c) for c in VERSION]))
    return rows.join(newest, [*RACE_KEY, *VERSION], "left_semi").distinct()


class PayloadIngest:
    """A restartable stream from a landed payload folder into keyed tables under ``target``."""

    def __init__(self, spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.target = target.rstrip("/")
        self.checkpoint = checkpoint
        self.max_files = max_files_per_trigger
        self.tables = SeasonTables(spark, f"{self.target}/tables")

    def _stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.RACE_PAYLOADS)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        source = self.source.rstrip("/")
        if is_file(self.spark, source):
            # A file stream watches a folder; a single landed file is read
            # as its folder filtered to that file name.
            folder, name = source.rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder)
        # Landing folders may nest files in sub-folders (by day, by batch).
        return reader.option("recursiveFileLookup", "true").parquet(source)

    def _merged(self, table: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """The seasons of ``table`` that ``rows`` are in, each race from its newest payload."""
        seasons = [r[0] for r in rows.select("season_year").distinct().collect()]
        stored = self.tables.read(table, TABLE_SCHEMAS[table], seasons, before=batch_id)
        return newest_per_race(stored.unionByName(rows))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = pl.classify_payloads(batch).persist()
        try:
            pl.quarantine_payloads(classified).withColumn("batch_id", F.lit(batch_id)) \
                .write.mode("overwrite").parquet(f"{self.target}/quarantine/batch_id={batch_id}")
            current = pl.current_payloads(pl.good_payloads(classified))
            results = race_tables.incremental_results(current, None, keep_version=True)
            qualifying = race_tables.incremental_qualifying(current, None, keep_version=True)
            self.tables.commit({
                name: self._merged(name, with_race_versions(rows, current, name), batch_id)
                for name, rows in (("results", results), ("qualifying", qualifying))}, batch_id)
        finally:
            classified.unpersist()

    def _writer(self):
        return (self._stream().writeStream
                .foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint))

    def run_available(self, timeout_s: float | None = None) -> None:
        """Process every landed file not yet consumed, then stop."""
        query = self._writer().trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run continuously, picking up newly landed files every ``every``.

        Returns the running query; stop it with ``query.stop()``. A restart
        with the same checkpoint resumes where it stopped.
        """
        return self._writer().trigger(processingTime=every).start()

    def _read(self, table: str, columns: list[str]) -> DataFrame:
        return (self.tables.read(table, TABLE_SCHEMAS[table]).filter("race_id is not null")
                .select(*columns))

    def read_results(self) -> DataFrame:
        """The results table after the processed batches, in the incremental layout."""
        return self._read("results", race_tables.INCREMENTAL_RESULTS_COLUMNS)

    def read_qualifying(self) -> DataFrame:
        """The qualifying table after the processed batches, in the incremental layout."""
        return self._read("qualifying", race_tables.INCREMENTAL_QUALIFYING_COLUMNS)
