"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and works on all documents that the stage
before it kept; ``root`` is the folder with the labels and the benchmark. All but the
last return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.config import checkpoint_root, materialize
from paddock.llm.decontamination import contaminated
from paddock.llm.jobs import corpus_table, in_part, prepare
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.packing import pack_documents
from paddock.llm.quality_model import QualityModel, drop_low_quality, labelled_statistics
from paddock.llm.repetition import drop_repetitive
from paddock.llm.small import broadcast_if_few


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_few(materialize(ids.distinct())), "doc_id", "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    prepare(spark)
    return drop_repetitive(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that look like those labelled bad."""
    labels = corpus_table(spark, root, "labels").where(~in_part(5, 0))
    model = QualityModel.fit(labelled_statistics(docs, labels, "doc_id", "text", "quality"))
    return drop_low_quality(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    prepare(spark)
    return _without(docs, near_duplicates(docs).where("not kept").select("doc_id"))


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, contaminated(docs, corpus_table(spark, root, "benchmark")).select("doc_id"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in sequences."""
    prepare(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = checkpoint_root(spark, f"corpus-{uuid.uuid4()}")
    docs = corpus_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
