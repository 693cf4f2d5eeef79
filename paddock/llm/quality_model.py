"""Quality classifier: regularised quadratic discriminant on document statistics.

Each class has a normal density over transformed statistics of a text. Its
covariance is shrunk towards a round one, factored once, and the score is the
class posterior from the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import Texts, groups, mix, per_text, span_hash

_BYTES = np.arange(256)


def _set(characters: str) -> np.ndarray:
    return np.isin(_BYTES, [ord(c) for c in characters])


#: Byte sets whose share of a text is a statistic.
_SHARES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": _set("#*$%&|<>=+~^_@\\{}[]/"),
    "marks": _set("!?"),
    "stops": _set(".,;:"),
    "lines": _set("\n"),
}
STATISTICS = ("words", "word_bytes", *_SHARES, "repeated_words", "repeated_phrases")


# Added to the sizes that shares are taken of, so that a few words prove little.
_MORE_BYTES, _MORE_WORDS = 200, 50


def _repeated_share(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text, the share of its values that equal an earlier one."""
    key = np.unique(mix(values + mix(text.astype(np.uint64))), return_index=True)[1]
    count = np.bincount(text, minlength=n)
    return (count - np.bincount(text[key], minlength=n)) / (count + _MORE_WORDS)


def statistics(texts: Texts, phrase: int = 6) -> np.ndarray:
    """One row per text: logarithms of sizes, square roots of shares."""
    words = texts.find_words()
    n_words, size = np.diff(words.first), np.diff(texts.offset) + _MORE_BYTES
    length, text = words.end - words.start, words.text()
    word = span_hash(texts.prefix_hash(), words.start, words.end)
    gram = np.zeros(max(len(word) - phrase + 1, 0), np.uint64)
    for k in range(phrase):
        gram = mix(gram + word[k:k + len(gram)])
    whole = text[:len(gram)] == text[phrase - 1:] if len(gram) else np.zeros(0, bool)
    columns = [np.log1p(n_words), np.log1p(per_text(length, words.first) / (n_words + 1))]
    columns += [np.sqrt(texts.count_in(members) / size) for members in _SHARES.values()]
    columns += [_repeated_share(word, text, len(texts)),
                np.sqrt(_repeated_share(gram[whole], text[:len(gram)][whole], len(texts)))]
    return np.stack(columns, axis=1)


def document_statistics(text: Column) -> Column:
    """``statistics`` of each text as an array of doubles; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = [statistics(texts) for _, texts in groups(column)]
            flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
            offsets = np.arange(len(column) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return measure.asNondeterministic()(text)  # so that Spark runs it once per row


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log determinants; index 1 is good."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_density_at_mean: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, shrinkage: float = 0.1) -> QualityModel:
        """Learn from all ``rows`` with ``statistics`` and ``label`` (0 or 1).

        Spark sums each class's moments, so only two rows reach the driver. A class
        without rows gets the density of the other, and no rows at all a model that
        scores every text 0.5.
        """
        d = len(STATISTICS)
        x = [F.col("statistics")[i] for i in range(d)]
        pairs = [(i, j) for i in range(d) for j in range(i, d)]
        found = {r["label"]: r for r in rows.where("label in (0, 1)").groupBy("label").agg(
            F.count("*").alias("n"), F.array(*[F.avg(v) for v in x]).alias("mean"),
            F.array(*[F.avg(x[i] * x[j]) for i, j in pairs]).alias("moments")).collect()}
        mean, factor, constant = [], [], []
        total = sum(r["n"] for r in found.values())
        for label in (0, 1):
            row = found.get(label) or found.get(1 - label)
            if row is None:
                mean, factor, constant = [np.zeros(d)] * 2, [np.eye(d)] * 2, [0.0, 0.0]
                break
            center = np.array(row["mean"])
            covariance = np.zeros((d, d))
            for (i, j), m in zip(pairs, row["moments"]):
                covariance[i, j] = covariance[j, i] = m - center[i] * center[j]
            spread = np.diag(np.maximum(np.diag(covariance), 1e-4))
            covariance = (1 - shrinkage) * covariance + shrinkage * spread + 1e-4 * np.eye(d)
            lower = np.linalg.cholesky(covariance)
            mean.append(center)
            factor.append(np.linalg.inv(lower))
            share = (found[label]["n"] if label in found else 1) / total
            constant.append(np.log(share) - np.log(np.diag(lower)).sum())
        return cls(np.array(mean), np.array(factor), np.array(constant))

    def posterior(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = [c - 0.5 * np.square((rows - m) @ f.T).sum(axis=1) for m, f, c in
                   zip(self.mean, self.inverse_factor, self.log_density_at_mean)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))

    def score(self, statistics: Column) -> Column:
        @F.arrow_udf("double")
        def apply(column: pa.Array) -> pa.Array:
            rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            return pa.array(self.posterior(rows))

        return apply.asNondeterministic()(statistics)


def labelled_statistics(docs: DataFrame, labels: DataFrame, id: str, text: str,
                        label: str) -> DataFrame:
    """``statistics`` and ``label`` of documents with a label; texts are never shuffled."""
    measured = docs.select(F.col(id).alias("_id"),
                           document_statistics(F.col(text)).alias("statistics"))
    known = labels.select(F.col(id).alias("_id"), F.col(label).alias("label"))
    return measured.join(known, "_id").drop("_id")


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = 0.3,
                     text: str = "text") -> DataFrame:
    """Rows of ``docs`` that ``model`` scores at least ``least``, columns unchanged."""
    mark = "_score"
    while mark in docs.columns:
        mark += "_"
    return (docs.withColumn(mark, model.score(document_statistics(F.col(text))))
            .where(F.col(mark) >= least).drop(mark))
