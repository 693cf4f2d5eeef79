"""Running totals over tables of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.small import broadcast_if_few


def running_totals(rows: DataFrame, key: str, order: Sequence[str | Column],
                   amount: str) -> DataFrame:
    """Add ``before``, the ``amount`` of earlier rows with the same ``key``, and its ``total``.

    Rows are dealt by ranges of ``key`` and ``order``, so that a key may hold any share
    of them. ``key`` and ``amount``, a whole number, are never null. Rows that tie
    stand in any order, which is fixed once the result is computed. ``rows`` are read
    twice, so costly ones should be written first.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy().astype(np.int64)
            ends = np.cumsum(amounts) + total
            yield batch.append_column("_at", pa.array(ends - amounts))
            total = int(ends[-1]) if len(ends) else total

    schema = rows.withColumn("_at", F.lit(0).cast("long")).schema
    placed = materialize(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                         .mapInArrow(add, schema).withColumn("_part", F.spark_partition_id()))
    runs = placed.groupBy(key, "_part").agg(F.min("_at").alias("_first"), F.sum(amount).alias("_n"))
    parts = Window.partitionBy(key).orderBy("_part")
    runs = materialize(runs.select(
        key, "_part", (F.sum("_n").over(parts) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(key)).alias("total")))
    return (placed.join(broadcast_if_few(runs), [key, "_part"])
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("before"), "total"))
