"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of one public vocabulary.
The forward algorithm adds up a word's probability over every way to cut it into
pieces, so no single segmentation is trusted.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import NOT_LETTER, Texts, groups, per_text, span_hash


@lru_cache(maxsize=1)
def piece_hashes(path: str) -> tuple[np.ndarray, int]:
    """Sorted hashes of the vocabulary's letter pieces, in lower case, and of all single bytes.

    Also gives the length of the longest piece in bytes.
    ``path`` is a file of base64 pieces and ranks, one per line.
    """
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in lines if line.strip()}
    letters = {bytes([b]) for b in np.flatnonzero(~NOT_LETTER)}
    kept = sorted(letters | {p for p in pieces if p and not NOT_LETTER[list(p)].any()})
    offset = np.cumsum([0, *map(len, kept)])
    texts = Texts(np.frombuffer(b"".join(kept), np.uint8), offset)
    keys = np.unique(span_hash(texts.prefix_hash(lower=True), offset[:-1], offset[1:]))
    return keys, max(map(len, kept))


class Lattice(NamedTuple):
    """Every piece in every word. A word has one node before each byte and one at its end."""

    source: np.ndarray  # node where a piece begins
    target: np.ndarray  # node where it ends
    piece: np.ndarray
    steps: list[slice]  # pieces that end at the first, second ... byte of their words
    first: np.ndarray  # first node of each word
    last: np.ndarray

    def forward(self, share: np.ndarray) -> np.ndarray:
        """Log probability of what stands before each node, over all ways to cut it.

        ``share`` has the log probabilities of the pieces, one column per language.
        """
        result = np.zeros((self.last[-1] + 1 if len(self.last) else 0, share.shape[1]))
        for step in self.steps:
            target = self.target[step]
            heads = np.flatnonzero(np.diff(target, prepend=-1))
            result[target[heads]] = np.logaddexp.reduceat(
                result[self.source[step]] + share[self.piece[step]], heads)
        return result


def find_pieces(keys: np.ndarray, longest: int, total: np.ndarray, start: np.ndarray,
                end: np.ndarray) -> Lattice:
    """Look up all parts of the words of up to ``longest`` bytes."""
    size = end - start
    last = np.cumsum(size + 1) - 1
    word = np.repeat(np.arange(len(size)), size)
    node = np.arange(len(word)) + word + 1
    place = node - (last - size)[word]
    stop = start[word] + place
    found = []
    for length in range(1, min(longest, int(size.max(initial=0))) + 1):
        rows = np.flatnonzero(place >= length)
        key = span_hash(total, stop[rows] - length, stop[rows])
        piece = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = keys[piece] == key
        found.append((rows[hit], piece[hit], np.full(hit.sum(), length)))
    rows, piece, length = map(np.concatenate, zip(*found)) if found else [np.zeros(0, int)] * 3
    order = np.lexsort((rows, place[rows]))
    rows, piece, length = rows[order], piece[order], length[order]
    bounds = np.cumsum(np.bincount(place[rows], minlength=1)).tolist()
    return Lattice(node[rows] - length, node[rows], piece,
                   [slice(*b) for b in zip(bounds, bounds[1:])], last - size, last)


def fit_pieces(texts: list[str], keys: np.ndarray, longest: int, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its words."""
    _, group = next(groups(pa.array(texts, pa.string()), 1 << 40))
    total = group.prefix_hash(lower=True)
    words = group.find_words(NOT_LETTER)
    _, example, counts = np.unique(span_hash(total, words.start, words.end), return_index=True,
                                   return_counts=True)
    found = find_pieces(keys, longest, total, words.start[example], words.end[example])
    share = np.full(len(keys), 1 / len(keys))
    for _ in range(rounds):
        likely = np.log(share)
        forward = found.forward(likely[:, None])[:, 0]
        backward = np.full(len(forward), -np.inf)
        backward[found.last] = np.log(counts) - forward[found.last]
        for step in reversed(found.steps):
            source = found.source[step]
            backward[source] = np.logaddexp(
                backward[source], backward[found.target[step]] + likely[found.piece[step]])
        expected = np.bincount(found.piece, np.exp(
            forward[found.source] + likely[found.piece] + backward[found.target]), len(keys))
        share = (expected + 0.01) / (expected.sum() + 0.01 * len(keys))
    return share


class WordScores:
    """Log probabilities of words seen so far, one column per language."""

    def __init__(self, model: LanguageModel, limit: int = 1_500_000):
        self.model, self.limit = model, limit
        self.key = np.zeros(0, np.uint64)
        self.value = np.zeros((0, len(model.languages)), np.float32)

    def score(self, texts: Texts) -> np.ndarray:
        """Log probability of each text in each language."""
        total = texts.prefix_hash(lower=True)
        words = texts.find_words(NOT_LETTER)
        start, end = words.start, words.end
        key, example, word = np.unique(span_hash(total, start, end), return_index=True,
                                       return_inverse=True)
        if len(self.key) + len(key) > self.limit:
            self.key, self.value = self.key[:0], self.value[:0]
        at = np.searchsorted(self.key, key)
        new = np.ones(len(key), bool)
        inside = at < len(self.key)
        new[inside] = self.key[at[inside]] != key[inside]
        if new.any():
            found = self.model.word_log_probability(total, start[example[new]], end[example[new]])
            self.key = np.insert(self.key, at[new], key[new])
            self.value = np.insert(self.value, at[new], found, axis=0)
            at = np.searchsorted(self.key, key)
        return per_text(self.value[at][word].astype(np.float64), words.first)


_SCORES: dict[str, WordScores] = {}  # of the latest model, kept from task to task


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    share: np.ndarray  # pieces x languages
    vocabulary: str

    @classmethod
    def fit(cls, docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", *,
            vocabulary: str | None = None, sample: int = 400) -> LanguageModel:
        """Learn from about ``sample`` documents of each non-null value of ``lang``.

        They are picked by a hash of ``id``; the bound keeps the fit of a language
        inside one task. ``vocabulary`` is by default the multilingual one in the
        folder that TOKENIZER_DIR names. Without labelled rows there is no language,
        and every text is undetermined.
        """
        vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"],
                                                "byte_bpe_multi_50k.tiktoken")
        known = docs.select(F.col(id).alias("id"), F.col(text).alias("text"),
                            F.col(lang).alias("lang")).where("lang is not null and text is not null")
        counts = known.groupBy("lang").count()
        picked = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("count") < sample * 1_000_000

        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            share = fit_pieces(list(rows["text"]), *piece_hashes(vocabulary))
            return pd.DataFrame({"lang": rows["lang"].iloc[:1], "share": [share]})

        found = (known.join(F.broadcast(counts), "lang").where(picked).select("lang", "text")
                 .groupBy("lang").applyInPandas(learn, "lang string, share array<double>")
                 .orderBy("lang").collect())
        share = np.array([r["share"] for r in found]).T if found else np.zeros((0, 0))
        return cls([r["lang"] for r in found], share, vocabulary)

    @cached_property
    def digest(self) -> str:
        return hashlib.sha1(repr(self.languages).encode() + self.share.tobytes()).hexdigest()

    def word_log_probability(self, total: np.ndarray, start: np.ndarray,
                             end: np.ndarray) -> np.ndarray:
        """The forward algorithm over all words at once, for every language."""
        found = find_pieces(*piece_hashes(self.vocabulary), total, start, end)
        return found.forward(np.log(self.share))[found.last]

    def predict(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score``, the posterior probability of that language.

        The whole text counts. A null text and one without a letter are ``und`` with
        score 0; between equal scores the first language in order wins.
        """

        @F.arrow_udf("struct<lang:string,score:double>")
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if self.digest not in _SCORES:
                _SCORES.clear()
                _SCORES[self.digest] = WordScores(self)
            for column in batches:
                langs, scores = [], []
                for _, texts in groups(column, 2 << 20):
                    lettered = np.diff(texts.find_words(NOT_LETTER).first) > 0
                    ascii_letters = texts.count_in(~NOT_LETTER & (np.arange(256) < 128))
                    for i in np.flatnonzero(lettered & (ascii_letters == 0)):
                        part = texts.data[texts.offset[i]:texts.offset[i + 1]].tobytes()
                        lettered[i] = any(c.isalpha() for c in part.decode("utf-8"))
                    if not self.languages:
                        lettered[:] = False
                        likely = np.zeros((len(texts), 1))
                    else:
                        likely = _SCORES[self.digest].score(texts)
                    best = likely.argmax(axis=1)
                    odds = np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
                    langs += [self.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
                    scores.append(np.where(lettered, 1 / odds, 0.0))
                yield pa.StructArray.from_arrays(
                    [pa.array(langs, pa.string()),
                     pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                    names=["lang", "score"])

        return apply.asNondeterministic()(text)  # so that Spark runs it once per row
