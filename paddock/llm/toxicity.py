"""Toxicity by a weighted finite-state grammar over clauses.

Words are first turned into symbols: insults, whose stems are learned from labelled
texts, and threats, targets, negations and reporting verbs, which are listed. Small
transducers for negation, reported speech and targets then rewrite the symbols of a
clause. Their transitions have weights, which labelled texts correct; composed into one
machine, they say what attack a clause makes, and the weights along its path how grave
it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.words import NOT_LETTER, Texts, groups, mix, span_hash

# Words of the grammar in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy strangle stab töte töten schlage vernichte tuer tuerai frapper"
              " matar mataré golpear",
    "target": "you your yourself he she they him her them du dich dir dein deine ihr euch sie"
              " tu te toi ton ta vous votre ti usted ustedes",
    "negation": "not never no nobody isn aren nicht kein keine nie niemals ne pas jamais non nunca"
                " jamás",
    "report": "said says wrote writes quoted called claimed sagte sagt schrieb nannte dit écrit"
              " appelé dijo dice escribió llamó",
}
#: Weight of the transition that writes each kind of attack, added to the clause's worst word.
WEIGHTS = {"insult": 0.0, "targeted insult": 0.5, "negated insult": -2.0, "reported insult": -2.0,
           "threat": -4.0, "targeted threat": 0.0, "negated threat": -4.0, "reported threat": -4.0}
THREAT_EVIDENCE = 1.5
PREFIXES = (4, 5, 6)  # bytes; inflected forms share a stem

_CLAUSE_END = np.isin(np.arange(256), [ord(c) for c in ".!?;:\n"])

Transducer = dict[tuple[str, str], tuple[str, str, float]]  # (state, read) -> (state, written, weight)


def step(machine: Transducer, state: str, symbol: str) -> tuple[str, str, float]:
    """Read one symbol; without a rule the state stays and the symbol passes."""
    return machine.get((state, symbol), (state, symbol, 0.0)) if symbol else (state, "", 0.0)


def compose(first: Transducer, second: Transducer, symbols: set[str]) -> Transducer:
    """One machine that writes what ``second`` makes of the output of ``first``; weights add up."""
    out: Transducer = {}
    todo, seen = [("", "")], {("", "")}
    while todo:
        a, b = todo.pop()
        for symbol in symbols:
            a2, middle, weight = step(first, a, symbol)
            b2, written, more = step(second, b, middle)
            out[_join(a, b), symbol] = _join(a2, b2), written, weight + more
            if (a2, b2) not in seen:
                seen.add((a2, b2))
                todo.append((a2, b2))
    return out


def _join(a: str, b: str) -> str:
    return f"{a}|{b}" if a or b else ""


def grammar(weights: dict[str, float]) -> Transducer:
    """The composed machine; ``weights`` has that of each kind of attack."""
    negation: Transducer = {("", "negation"): ("no", "", 0.0), ("no", "gap"): ("", "", 0.0)}
    report: Transducer = {("", "report"): ("said", "", 0.0)}
    target: Transducer = {("", "target"): ("at", "", 0.0)}

    def write(kind: str) -> tuple[str, float]:
        return kind, weights[kind]

    for attack in ("insult", "threat"):
        negation["no", attack] = "", *write(f"negated {attack}")
        report["said", attack] = "said", *write(f"reported {attack}")
        target["at", attack] = "at", *write(f"targeted {attack}")
        # A target may follow: the attack is held back until the clause ends.
        target["", attack] = attack, "", 0.0
        target[attack, "target"] = "at", *write(f"targeted {attack}")
        target[attack, "end"] = "", *write(attack)
        for other in ("insult", "threat"):
            target[attack, other] = attack, *write(other)
    read = {*WORDS, "insult", "gap", "end"}
    return compose(compose(negation, report, read), target, read)


def attacks(machine: Transducer, symbols: list[str]) -> dict[str, float]:
    """The kinds of attack in the clause that ``symbols`` stand for, each with its greatest weight."""
    state, found = "", {}
    for symbol in [*symbols, "end"]:
        state, written, weight = step(machine, state, symbol)
        if written in WEIGHTS:
            found[written] = max(weight, found.get(written, weight))
    return found


def _hashes(words: list[str]) -> np.ndarray:
    _, texts = next(groups(pa.array(words, pa.string())))
    return span_hash(texts.prefix_hash(lower=True), texts.offset[:-1], texts.offset[1:])


def _word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Letter words: start, end, first of each text, and the hashes of prefixes and wholes."""
    words = texts.find_words(NOT_LETTER)
    total = texts.prefix_hash(lower=True)
    keys = [mix(span_hash(total, words.start, np.minimum(words.start + n, words.end)) + np.uint64(n))
            for n in PREFIXES]
    for n, key in zip(PREFIXES, keys):
        key[words.end - words.start < n] = 0
    return words.start, words.end, words.first, [*keys, span_hash(total, words.start, words.end)]


def _find(keys: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Place of each ``sought`` in sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(sought), -1)
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return np.where(keys[at] == sought, at, -1)


def learn_insults(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Stems and words that mark toxic texts: sorted hashes, and the log odds of each.

    ``rows`` holds ``text`` and ``label``. A stem counts once for each different
    word before it, so that copies of one text are a single piece of evidence. It is
    kept if chance would hardly make any stem so frequent in toxic texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for low, texts in groups(batch.column("text")):
                _, _, first, keys = _word_keys(texts)
                before = np.append(np.uint64(0), keys[-1][:-1]) if len(keys[-1]) else keys[-1]
                mark = np.repeat(label[low:low + len(texts)], np.diff(first))
                key = np.concatenate(keys)
                context = mix(np.tile(before, len(keys)) * np.uint64(2)
                              + np.tile(mark, len(keys)).astype(np.uint64)) + key
                at = np.unique(context[key != 0], return_index=True)[1]
                at = np.flatnonzero(key != 0)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[at].view(np.int64)), pa.array(context[at].view(np.int64)),
                     pa.array(np.tile(mark, len(keys))[at])], names=["key", "context", "label"])

    seen = rows.mapInArrow(count, "key long, context long, label long").distinct()
    stems = materialize(seen.groupBy("key").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count("*").alias("n")))
    total = stems.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"),
                      F.count("*").alias("stems")).first()
    if not total["toxic"]:
        return np.zeros(0, np.uint64), np.zeros(0)
    base = total["toxic"] / total["n"]
    share = F.col("toxic") / F.col("n")
    surprise = F.col("toxic") * F.log(share / base)  # log odds against chance, at least
    found = (stems.where((share > 0.9) & (surprise > float(np.log(total["stems"]))))
             .collect())  # few: each must recur in the bounded sample
    key = np.array([r["key"] for r in found], np.int64).view(np.uint64)
    odds = np.array([np.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5)) for r in found])
    order = np.argsort(key)
    return key[order], odds[order]


@dataclass(frozen=True)
class ToxicityModel:
    stems: np.ndarray
    evidence: np.ndarray
    weights: dict[str, float]

    @cached_property
    def machine(self) -> Transducer:
        return grammar(self.weights)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
            label: str = "toxic", sample: int = 6000) -> ToxicityModel:
        """Learn from at most ``sample`` labelled documents, picked by a hash of ``id``.

        The bound lets their labels be broadcast, so that texts are not shuffled. The
        negative weight of a transition shrinks as labelled texts whose clauses take it turn
        out to be toxic. Without toxic rows only threats count.
        """
        picked = (labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
                  .where("label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample))
        rows = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
                .join(F.broadcast(picked), "id").select("text", "label"))
        model = cls(*learn_insults(rows), WEIGHTS)
        kinds = (rows.select("label", F.explode(model.judge(F.col("text"))["kinds"]).alias("kind"))
                 .groupBy("kind").agg(F.count_if(F.col("label") == 0).alias("clean"),
                                      F.count("*").alias("n")).collect())
        doubt = {r["kind"]: (r["clean"] + 1) / (r["n"] + 1) for r in kinds}
        return cls(model.stems, model.evidence,
                   {k: w * doubt.get(k, 1) if w < 0 else w for k, w in WEIGHTS.items()})

    def _judge(self, texts: Texts, listed: dict[str, np.ndarray]) -> tuple[np.ndarray, list[set]]:
        start, _, first, keys = _word_keys(texts)
        evidence = np.full(len(start), -np.inf)
        for key in keys:
            at = _find(self.stems, key)
            if len(self.evidence):
                evidence = np.maximum(evidence, np.where(at >= 0, self.evidence[at], -np.inf))
        insult = evidence > -np.inf
        threat = _find(listed["threat"], keys[-1]) >= 0
        best, kinds = np.full(len(texts), -np.inf), [set() for _ in range(len(texts))]
        ends = np.concatenate([np.flatnonzero(_CLAUSE_END[texts.data]), texts.offset[1:]])
        ends.sort()
        hits = np.flatnonzero(insult | threat)
        clause = np.searchsorted(ends, start[hits])
        owner = np.searchsorted(first, hits, "right") - 1
        for i in np.unique(clause, return_index=True)[1]:
            text = owner[i]
            low = np.searchsorted(start, ends[clause[i] - 1] if clause[i] else 0)
            low, high = max(low, first[text]), np.searchsorted(start, ends[clause[i]])
            symbols, last, worst = [], low, -np.inf
            names = np.full(high - low, "", object)
            for name, words in listed.items():
                names[_find(words, keys[-1][low:high]) >= 0] = name
            names[insult[low:high]] = "insult"
            for k in np.flatnonzero(names != ""):
                symbols += ["gap", names[k]] if low + k - last > 3 else [names[k]]
                last = low + k
                if names[k] == "insult":
                    worst = max(worst, evidence[last])
            for kind, weight in attacks(self.machine, symbols).items():
                base = THREAT_EVIDENCE if kind.endswith("threat") else worst
                best[text] = max(best[text], base + weight)
                kinds[text].add(kind)
        return best, kinds

    def judge(self, text: Column) -> Column:
        """Struct of ``score`` (0 to 1) and ``kinds``, the attacks found in the whole text.

        The score comes from the worst clause. Null and empty texts, and all without
        an attack, score 0.02.
        """

        @F.arrow_udf("struct<score:double,kinds:array<string>>")
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            listed = {name: np.sort(_hashes(words.split())) for name, words in WORDS.items()}
            for column in batches:
                scores, kinds = [np.zeros(0)], []
                for _, texts in groups(column):
                    best, found = self._judge(texts, listed)
                    scores.append(np.maximum(1 / (1 + np.exp(-best)), 0.02))
                    kinds += [sorted(k) for k in found]
                yield pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(scores)), pa.array(kinds, pa.list_(pa.string()))],
                    names=["score", "kinds"])

        return apply.asNondeterministic()(text)  # so that Spark runs it once per row
