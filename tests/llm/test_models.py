"""Classifiers by their accuracy on held-out rows that the tests build."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm.language import LanguageModel, WordScores, piece_hashes
from paddock.llm.quality_model import QualityModel, document_statistics, drop_low_quality, \
    labelled_statistics
from paddock.llm.toxicity import WEIGHTS, ToxicityModel, attacks, compose, grammar, step
from paddock.llm.words import groups

DRAW = random.Random(7)


def sentence(syllables, n=40):
    return " ".join("".join(DRAW.choice(syllables) for _ in range(DRAW.randint(1, 3)))
                    for _ in range(n)).capitalize() + "."


def test_language(spark):
    made_up = {"aa": ["lo", "mi", "ra"], "bb": ["sch", "ung", "ver"], "cc": ["é", "ou", "tion"]}
    rows = [(i, sentence(made_up[lang]), lang) for i in range(90) for lang in [sorted(made_up)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel.fit(docs.where("doc_id < 60"))
    found = docs.select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 — 34",), ("é",), ("lomira " * 2000,)], "text string")
    assert [r[0] for r in odd.select(model.predict(F.col("text"))["lang"]).collect()] == \
        ["und", "und", "und", "cc", "aa"]
    nobody = LanguageModel.fit(docs.where("false"))
    assert {r[0] for r in docs.select(nobody.predict(F.col("text"))["lang"]).collect()} == {"und"}


def test_long_pieces_and_words_count_whole(tmp_path):
    piece = "abcdefghijkl"
    path = tmp_path / "pieces"
    path.write_text(base64.b64encode(piece.encode()).decode() + " 0\n")
    n = len(piece_hashes(str(path))[0])
    model = LanguageModel(["aa"], np.full((n, 1), 1 / n), str(path))
    for word in (piece, "x" + piece * 4, piece * 60):
        (_, texts), = groups(pa.array([word]))
        ways = [1]  # times n for each byte
        for end in range(1, len(word) + 1):
            whole = end >= 12 and word[end - 12:end] == piece
            ways.append(ways[-1] + (ways[end - 12] * n ** 11 if whole else 0))
        expected = math.log(ways[-1]) - len(word) * math.log(n)
        assert WordScores(model).score(texts)[0, 0] == pytest.approx(expected, rel=1e-5)


def test_quality(spark):
    rows = [(i, sentence(["lo", "mi", "ra", "tu"], 60) if i % 2 else "### $$$ BUY!! " * (10 + i), i % 2)
            for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = QualityModel.fit(labelled_statistics(docs.drop("quality").where("doc_id < 50"),
                                                 docs.drop("text"), "doc_id", "text", "quality"))
    kept = drop_low_quality(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(80) if i % 2}
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    scores = [r[0] for r in odd.select(model.score(document_statistics(F.col("text")))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    none = QualityModel.fit(spark.createDataFrame([], "statistics array<double>, label int"))
    assert {r[0] for r in odd.select(none.score(document_statistics(F.col("text")))).collect()} == {0.5}


def test_clauses():
    machine = grammar(WEIGHTS)

    def kinds(*symbols):
        found = attacks(machine, list(symbols))
        assert found == {kind: WEIGHTS[kind] for kind in found}
        return set(found)

    assert kinds("insult") == {"insult"}
    assert kinds("target", "insult") == kinds("insult", "target") == {"targeted insult"}
    assert kinds("negation", "insult") == {"negated insult"}
    assert kinds("negation", "gap", "insult") == {"insult"}
    assert kinds("report", "insult") == {"reported insult"}
    assert kinds("threat", "target") == {"targeted threat"}
    assert kinds("threat", "insult") == {"threat", "insult"}
    assert kinds("target", "negation") == set()


def test_weights_add_up_along_the_path():
    first = {("", "a"): ("", "b", 1.0)}
    second = {("", "b"): ("on", "c", 0.5), ("on", "b"): ("on", "c", 2.0)}
    both = compose(first, second, {"a", "x"})
    assert step(both, "", "a") == ("|on", "c", 1.5)
    assert step(both, "|on", "a") == ("|on", "c", 3.0)
    assert step(both, "|on", "x") == ("|on", "x", 0.0)


def test_toxicity(spark):
    # The insult is made up for the test.
    texts = [sentence(["lo", "mi", "ra", "tu"]) for _ in range(120)]
    rows = [(i, t.replace(" ", " zorbak ", 1) if i % 4 == 0 else t, int(i % 4 == 0))
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = ToxicityModel.fit(docs.drop("toxic"), docs.where("doc_id < 90").drop("text"))
    found = docs.select("toxic", model.judge(F.col("text"))["score"].alias("s")).collect()
    assert all((r.s >= 0.7) == bool(r.toxic) for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("zorbaks!",)], "text string")
    scores = [r[0] for r in odd.select(model.judge(F.col("text"))["score"]).collect()]
    assert scores[:2] == [0.02, 0.02] and scores[2] >= 0.7
