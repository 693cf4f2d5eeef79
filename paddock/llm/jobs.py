"""Jobs over a folder of corpus tables. Each takes ``(spark, root)``.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
Models learn only from documents outside a held-out part, which a checksum of the id
picks, so that their scores can be judged on the rest.
"""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import apply_job_conf, materialize
from paddock.llm.decontamination import contaminated
from paddock.llm.divergence import source_divergence
from paddock.llm.language import LanguageModel
from paddock.llm.manifest import fold, leaf_hash, prove, siblings
from paddock.llm.mixing import mixed_amounts
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.packing import pack_documents
from paddock.llm.quality_model import QualityModel, document_statistics
from paddock.llm.repetition import base_failed, passes, repetition
from paddock.llm.site_style import extract_main_text
from paddock.llm.toxicity import ToxicityModel
from paddock.llm.warc import archive_pages
from paddock.sources.tables import table_path


def prepare(spark: SparkSession) -> None:
    """Settings of all text jobs.

    Texts go to Python in batches of at most 8 MB, and Python workers look for this
    package where the driver found it.
    """
    apply_job_conf(spark)
    home = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, home]))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def in_part(of: int, part: int, id: str = "doc_id") -> Column:
    """Whether the checksum of an id puts a row into ``part`` of ``of`` parts."""
    return F.crc32(F.col(id).cast("string")) % of == part


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and list the records read back."""
    return archive_pages(corpus_table(spark, root, "pages"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(corpus_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (corpus_table(spark, root, name) for name in ("documents", "labels"))
    held_out = in_part(3, 1)
    found = ToxicityModel.fit(docs, labels.where(~held_out)).judge(F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.kinds"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(corpus_table(spark, root, "documents"), size=4, percent=80)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents repeat, with the passages."""
    return contaminated(corpus_table(spark, root, "documents"),
                        corpus_table(spark, root, "benchmark"))


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document, and whether the quality rules keep it."""
    counts = F.col("counts")
    return (corpus_table(spark, root, "documents")
            .select("doc_id", repetition(F.col("text")).alias("counts"))
            .select("doc_id", "counts.*", base_failed(counts).alias("base_failed"),
                    (~base_failed(counts) & passes(counts)).alias("kept")))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs, held_out = corpus_table(spark, root, "documents"), in_part(5, 0)
    model = LanguageModel.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return pack_documents(corpus_table(spark, root, "documents"), capacity=2048)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = (corpus_table(spark, root, name) for name in ("documents", "labels"))
    held_out = in_part(5, 0)
    measured = materialize(docs.select(
        "doc_id", document_statistics(F.col("text")).alias("statistics")))
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = QualityModel.fit(measured.join(known, "doc_id")).score(F.col("statistics"))
    return (measured.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against one hash of them all, and find altered ones.

    Documents whose id has a checksum that three divides are presented with their text
    in lower case; their proofs fail wherever that changes them.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaf = leaf_hash(*columns)
    leaves = corpus_table(spark, root, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"),
        F.when(altered, leaf_hash(*columns[:-1], lower)).otherwise(leaf).alias("presented"))
    return (prove(leaves, "doc_id", "lang", "leaf")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                    fold(F.col("presented"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to target weights and say how much of each is taken."""
    return mixed_amounts(corpus_table(spark, root, "documents"))


def divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Compare the word use of the sources of each language."""
    return source_divergence(corpus_table(spark, root, "documents"))
