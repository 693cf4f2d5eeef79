"""Text operators against brute force and on odd rows: nulls, empty texts, ties, repeats."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.decontamination import ItemSearch, closest, contaminated
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.packing import pack_documents, plan
from paddock.llm.repetition import COUNTS, drop_repetitive, measure
from paddock.llm.tokens import WordTokens
from paddock.llm.words import groups

SCHEMA = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "a"), (6, "é b"), (7, "x " * 3000)]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("_score", F.lit(1))


def brute_repetition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    seen = Counter(tuple(words[i:i + 8]) for i in range(n - 7))
    covered = [False] * n
    for i in range(n - 7):
        if seen[tuple(words[i:i + 8])] > 1:
            covered[i:i + 8] = [True] * 8
    longest = next((k - 1 for k in range(1, n + 1)
                    if len({tuple(words[i:i + k]) for i in range(n - k + 1)}) == n - k + 1), 0)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), sum(covered), longest)


@pytest.mark.parametrize("size", [100, 1 << 20])
def test_repetition_counts(size):
    draw = random.Random(1)
    texts = [t for _, t in ODD[:6]] + ["a " * 60, "x y z " * 20] + [
        "".join(draw.choice("ab é\n#") for _ in range(draw.randint(0, 150))) for _ in range(150)]
    parts = [measure(group, 8, 16) for _, group in groups(pa.array(texts), size)]
    found = {c: np.concatenate([p[c] for p in parts]).tolist() for c in COUNTS}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
    assert list(zip(*[found[c] for c in names])) == [brute_repetition(t) for t in texts]


def test_repetitive_texts_go(spark):
    good = " ".join(f"word{i}" for i in range(50))
    docs = table(spark, [*ODD, (8, good), (8, good)])
    kept = drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [8, 8]
    assert drop_repetitive(docs.where("false")).count() == 0


def brute_groups(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} \
            if words else set()
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    return {(d, len(sets[d]), c, c == d) for d, c in label.items()}


def test_near_duplicate_groups(spark):
    draw = random.Random(4)
    rows = list(ODD)
    for _ in range(3):  # copies with more and more words changed, so that chains form
        words = [f"w{draw.randrange(10**6)}" for _ in range(120)]
        for _ in range(40):
            copy = list(words)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(120)] = f"w{draw.randrange(10**6)}"
            rows.append((len(rows) + 1, " ".join(copy).upper() if draw.random() < .2 else " ".join(copy)))
    got = near_duplicates(table(spark, rows), size=4)
    assert {tuple(r) for r in got.collect()} == brute_groups(rows, 4, 80)
    assert near_duplicates(table(spark, rows).where("false")).count() == 0


def test_near_duplicates_at_half(spark):
    rows = []
    for i in range(0, 200, 2):  # pairs that share 34 of 66 words
        words = [f"w{i}x{k}" for k in range(66)]
        rows += [(i, " ".join(words[:50])), (i + 1, " ".join(words[16:]))]
    got = near_duplicates(table(spark, rows), size=1, percent=50)
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(i, i - i % 2) for i in range(200)}


def test_edit_distance():
    draw = random.Random(3)
    for _ in range(500):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 12)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert closest(item, text)[0] == min(row)


def test_search_misses_no_item():
    """Every item with few enough edits is found, at its least distance."""
    draw = random.Random(6)
    for _ in range(300):
        item = "".join(draw.choice("ab") for _ in range(draw.randint(30, 70)))
        copy = list(item)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = draw.choice(["", "a", "b", "aa"])
        text = "".join(draw.choice("ab") for _ in range(40)) + "".join(copy) + "b" * draw.randint(0, 30)
        least, found = closest(item, text)[0], ItemSearch([(1, item)], 20, 30).find(text)
        assert [distance for distance, *_ in found.values()] == [least] * (least <= len(item) // 20)


def test_leaks_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly watch it."
    edited = item.replace("quick", "quiet").upper()
    docs = table(spark, [*ODD, (8, f"Before, {item} After"), (9, f"x\n{edited}"),
                         (10, item[:40]), (11, "clean text " * 9)])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    got = {r.doc_id: r for r in contaminated(docs, benchmark).collect()}
    assert set(got) == {8, 9}
    assert (got[8].distance, got[8].start, got[8].end) == (0, 8, 8 + len(item) - 1)
    assert got[9].distance == 2
    # Many small blocks of items find the same.
    assert contaminated(docs, benchmark, block_chars=20).count() == 2
    assert contaminated(docs, benchmark.where("false")).count() == 0


def test_short_items_leak_as_whole_words(spark):
    docs = table(spark, [*ODD, (8, "Q: What is 2 + 2?"), (9, "what is 2 + 25"), (10, "Somewhat is 2+2"),
                         (11, "25 what is 2 + 25, what is: 2+2"), (12, "what was 2 + 2")])
    benchmark = spark.createDataFrame([(1, "What is 2+2?"), (2, "?!")], "item_id long, text string")
    got = {tuple(r) for r in contaminated(docs, benchmark).collect()}
    assert got == {(8, 1, 0, 3, 16), (11, 1, 0, 19, 31)}


def test_token_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, store = Tokenizer.from_file(path), WordTokens(path, limit=60)
    texts = [t or "" for _, t in ODD] + ["Hello, WORLD's <|endoftext|>x \x01 a\x01b ΑΣ. ÀÉÎ, × 1/2 İz",
                                         "日本語 テスト don't stop... now", "so, it. goes,"]
    for low, group in groups(pa.array(texts), 40):
        ids, first = store.encode(group)
        for i in range(len(group)):
            expected = plain.encode(texts[low + i], add_special_tokens=False).ids + [0]
            assert ids[first[i]:first[i + 1]].tolist() == expected


def test_plan_places_each_piece_once():
    draw = random.Random(5)
    for _ in range(20):
        counts = {draw.randint(1, 64): draw.randint(1, 9) for _ in range(draw.randint(0, 30))}
        filled, placed = Counter(), Counter()
        for length, first, count, sequence, offset in plan(counts, 64).tolist():
            for k in range(count):
                placed[length, first + k] += 1
                filled.update((sequence + k, at) for at in range(offset, offset + length))
        assert placed == {(n, i): 1 for n, c in counts.items() for i in range(c)}
        assert max(filled.values(), default=1) == 1 and all(at < 64 for _, at in filled)


def test_packing(spark):
    rows = [*ODD, (8, "one two three " * 400), (8, "one two three " * 400)]
    got = pack_documents(table(spark, rows), capacity=256).collect()
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)  # no gap
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert {r.doc_id for r in got} == set(range(1, 9))
    assert sum(r.length for r in got if r.doc_id == 8) == 2 * 1201
    assert pack_documents(table(spark, rows).where("false")).count() == 0
