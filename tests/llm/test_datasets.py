"""Manifest, source mix and divergence audit against brute force, odd rows included."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paddock.llm.divergence import share, source_divergence
from paddock.llm.manifest import fold, leaf_hash, prove, siblings
from paddock.llm.mixing import mixed_amounts

SCHEMA = "doc_id long, text string, lang string, source string"
# Made up for the test: nulls, blanks, a repeated row, a very long text.
ODD = [(1, None, None, None), (2, "", "", "a"), (3, " \t\n", "en", None), (4, "x", "en", "a"),
       (4, "x", "en", "a"), (5, "word Word É é1b " * 3000, "en", "b"), (6, "ab", "qq", "z")]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit(1)).withColumn("place", F.lit("-"))


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def brute_tree(leaves):
    """The root of ``leaves`` and each one's siblings, level by level."""
    found, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = leaves[place - place % 8:place - place % 8 + 8]
            found[i] += run[:place % 8] + run[place % 8 + 1:]
            at[i] = place // 8
        leaves = [h(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], found


@pytest.mark.parametrize("size", [3, 8, 9, 600])
def test_manifest_proves_every_row(spark, size):
    rows = ODD + [(100 - i, f"text {i}", "de", "a") for i in range(size)]
    got = prove(table(spark, rows).withColumn("leaf", leaf_hash("doc_id", "lang", "text")),
                "doc_id", "lang", "leaf")
    folded = fold(F.when(F.col("doc_id") == 6, F.lit("0" * 64)).otherwise(F.col("leaf")), F.col("path"))
    got = got.select("doc_id", "leaf", "subroot", "root", siblings(F.col("path")).alias("proof"),
                     (folded == F.col("root")).alias("verified"), "size").collect()

    groups = defaultdict(list)
    for doc, text, lang, _ in rows:
        leaf = h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, lang, text)])
        groups[lang].append((doc, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: brute_tree([leaf for _, leaf in sorted(groups[name])]) for name in names}
    root, above = brute_tree([trees[name][0] for name in names])
    expected = Counter(
        (doc, leaf, trees[name][0], root, "".join(own + above[i]), doc != 6)
        for i, name in enumerate(names) for (doc, leaf), own in zip(sorted(groups[name]), trees[name][1]))
    assert Counter(tuple(r)[:6] for r in got) == expected


def test_manifest_of_one_row_and_of_none(spark):
    one = table(spark, ODD[:1]).withColumn("leaf", leaf_hash("doc_id"))
    row, = prove(one, "doc_id", "lang", "leaf").collect()
    assert row.leaf == row.subroot == row.root == h("1:1") and row.path == []
    assert prove(one.where("false"), "doc_id", "lang", "leaf").count() == 0


def brute_targets(sizes, repeats=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, full = dict.fromkeys(sizes, 0.0), set()
    left = sum(sizes.values())
    while left > 1e-9:
        free = [s for s in sizes if s not in full]
        share_ = left / sum(weight[s] for s in free)
        left = 0.0
        for s in free:
            target[s] += share_ * weight[s]
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = repeats * sizes[s]
                full.add(s)
    return target


@pytest.mark.parametrize("block", [7, 1024])
def test_sources_reach_their_targets(spark, block):
    draw = random.Random(2)
    rows = ODD + [(i, "w " * draw.randint(0, 90), "en", draw.choice("aaaaaaabcdeé")) for i in range(10, 300)]
    docs = table(spark, rows)
    got = mixed_amounts(docs, block=block).collect()
    size = {(r[0], r[3]): len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += size[r[0], r[3]]
    target, source = brute_targets(sizes), {r[0]: r[3] for r in rows}
    taken = Counter()
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert (r.size, r.source_size) == (size[r.doc_id, s], sizes[s])
        assert r.target == pytest.approx(target[s]) and 0 <= r.taken <= 3 * r.size
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sorted(got) == sorted(mixed_amounts(docs.repartition(5), block=block).collect())


def test_mix_without_words(spark):
    assert [tuple(r)[1:] for r in mixed_amounts(table(spark, ODD[:3])).collect()] == [(0, 0, 0.0, 0)] * 3
    assert mixed_amounts(table(spark, ODD[:0])).count() == 0


def brute_divergence(rows, min_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(group):
            total = sum(counts[lang, group][t] for t in kept)
            return {t: 1 + 10**9 * (counts[lang, group][t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, all_ = shares(source), shares(None)
        pairs = [(-sum(abs(p - own[t]) for t, p in shares(s).items()), s.encode(), s)
                 for name, s in groups if name == lang and s != source]
        terms = [(all_[t] - own[t], t.encode(), t) for t in kept
                 if counts[lang, source][t] and own[t] > all_[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("slice_size", [3, 1 << 16])
def test_divergence(spark, monkeypatch, slice_size):
    monkeypatch.setattr("paddock.llm.divergence.SLICE", slice_size)
    draw = random.Random(7)
    words = [f"{a}{b}" for a in "aBcdÉz" for b in "xYé"] + ["10", "it's"]
    rows = ODD + [(i, " ".join(draw.choices(words[draw.randint(0, 9):], k=draw.randint(0, 60))),
                   draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "c", "É", None]))
                  for i in range(10, 250)]
    got = [tuple(r) for r in source_divergence(table(spark, rows), min_docs=20, top=5).collect()]
    assert sorted(got) == sorted(brute_divergence(rows, 20, 5))
    assert source_divergence(table(spark, rows[:0])).count() == 0


def test_shares_are_exact():
    import numpy as np
    draw = random.Random(1)
    for _ in range(200):
        words = draw.randint(1, 9 * 10**15)
        count, terms = draw.randint(0, words), draw.randint(1, 10**6)
        got = share(np.array([count]), np.array([words]), np.array([terms]))[0]
        assert got == 1 + 10**9 * (count + 5) // (words + 5 * terms)


def test_presented_rows_fail_where_altered(spark):
    """An altered row is found by its own proof; the others still hold."""
    rows = [(i, f"Text {i}", "en", "a") for i in range(40)]
    leaves = table(spark, rows).withColumn("leaf", leaf_hash("text")).withColumn(
        "other", leaf_hash(F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))))
    got = prove(leaves, "doc_id", "lang", "leaf").select(
        "doc_id", (fold(F.col("other"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert {r.doc_id for r in got if not r.ok} == set(range(0, 40, 5))
