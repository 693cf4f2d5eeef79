"""Session settings and shared storage locations.

Jobs never invent machine-local folders. Written tables go below the output
root, taken from ``spark.paddock.output.dir`` or else the session's
``spark.sql.warehouse.dir``; lineage cuts and stream checkpoints go below the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.paddock.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle partition counts at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Delete checkpoint files once the plans that used them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batch jobs need no web UI.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Runtime settings every job relies on: UTC clocks and partition-level
# overwrite change results; adaptive execution (partition coalescing,
# skewed-join splitting, runtime join choice) keeps hot keys from stalling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on in ``spark``'s session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession, *parts: str) -> str:
    """Shared folder for snapshots, staging and warehouse tables."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        base = _join(spark.conf.get("spark.sql.warehouse.dir"), "paddock")
    return _join(base, *parts)


def checkpoint_root(spark: SparkSession, *parts: str) -> str:
    """Shared checkpoint folder named by the cluster; an error when unset."""
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder")
    return _join(base, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    path = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where several branches of one plan read the same derived table: it
    is computed once, survives executor loss, and cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_date() -> _dt.date:
    """The extract date of a run: today in UTC."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def source_tag(root: str) -> str:
    """A stable folder name for outputs derived from the landing folder ``root``.

    Runs over different landing folders must not share stream checkpoints or
    warehouse partitions, so each gets its own output folder.
    """
    import hashlib
    import re

    clean = root.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "root"
    return f"{name}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


def job_area(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of ``job`` run over the landing folder ``root``."""
    return output_root(spark, job, source_tag(root))
