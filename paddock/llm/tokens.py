"""Token ids of whole texts, each distinct word encoded once per task."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from paddock.llm.words import Texts, span_hash


_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
#: The letters from U+00C0 to U+00FF are 0xC3 and one of these; the two left out are signs.
_SECOND = (_BYTES >= 0x80) & (_BYTES <= 0xBF) & (_BYTES != 0x97) & (_BYTES != 0xB7)
_MARK = (_BYTES == 44) | (_BYTES == 46)


def plain_words(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which spans are Latin letters below U+0100 with at most one ``.`` or ``,`` after them."""
    data = texts.data
    lead = np.append(False, data == 0xC3)[:-1]  # the byte before is 0xC3
    good = np.where(lead, _SECOND[data], _LETTER[data] | (data == 0xC3))
    bad = np.concatenate([[0], np.cumsum(~good)])
    mark = _MARK[data[end - 1]]
    return (bad[end - mark] == bad[start]) & (end - mark > start)


def _byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens:
    """Ids of words seen so far, for a lower-case byte-level BPE that marks word ends.

    Such a tokenizer never joins words over white space, so texts are split there.
    Unknown words of plain letters skip its normalizer and its splitting rules,
    which leave them as they are but for case. Others are encoded with a separator
    between them, whose own id tells where each word ends. The store starts anew
    beyond ``limit`` words, which bounds its memory.
    """

    SEPARATOR = "\x01"

    def __init__(self, path: str, limit: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.model.end_of_word_suffix != "</w>":
            raise ValueError(f"{path} does not mark word ends")
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.tokenizer.get_vocab().items()
                     if token.endswith("</w>")]] = True
        self.bytes = _byte_characters() | {32: " "}
        (self.mark,) = self.tokenizer.encode(self.SEPARATOR, add_special_tokens=False).ids
        self.limit = limit
        self.reset()

    def reset(self) -> None:
        self.key = np.zeros(0, np.uint64)  # sorted word hashes
        self.start = np.zeros(0, np.int64)  # where a word's ids begin in ``ids``
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 1  # ids[0] stays 0, the id that ends a document

    def _encode_plain(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of plain words, each followed by a space, and the ids of each."""
        text = (joined.tobytes().decode("utf-8").lower().encode("utf-8").decode("latin-1")
                .translate(self.bytes).replace(".", " .").replace(",", " ,"))
        ids = self._ids(text)
        # A mark is a run of its own; a word ends with its last run.
        ends = joined == 32
        runs = np.cumsum(1 + _MARK[joined[np.flatnonzero(ends) - 1]])
        return ids, np.diff(np.flatnonzero(self.is_end[ids])[runs - 1], prepend=-1)

    def _ids(self, text: str, step: int = 10_000) -> np.ndarray:
        """Ids by ``letters``, in pieces that end between words."""
        found, low = [], 0
        while low < len(text):
            high = text.find(" ", low + step) + 1 or len(text)
            ids = self.letters.encode(text[low:high], add_special_tokens=False).ids
            found.append(np.array(ids, np.uint32))
            low = high
        return np.concatenate(found)

    def _encode_other(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in turn, and the number of ids of each."""
        ids, size, step = [], [], 1000
        for i in range(0, len(words), step):
            part = words[i:i + step]
            if any(self.SEPARATOR in w for w in part):
                found = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in part]
                ids += [np.array(x, np.uint32) for x in found]
                size.append([len(x) for x in found])
                continue
            joined = f" {self.SEPARATOR} ".join([*part, ""])
            flat = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, np.uint32)
            size.append(np.diff(np.flatnonzero(flat == self.mark), prepend=-1) - 1)
            ids.append(flat[flat != self.mark])
        return np.concatenate(ids), np.concatenate(size)

    def _learn(self, texts: Texts, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        plain = plain_words(texts, start, end)
        size = np.zeros(len(key), np.int64)
        ids = []
        if plain.any():
            flat, size[plain] = self._encode_plain(texts.join(start[plain], end[plain]))
            ids.append(flat)
        if not plain.all():
            words = texts.join(start[~plain], end[~plain]).tobytes().decode("utf-8").split(" ")[:-1]
            flat, size[~plain] = self._encode_other(words)
            ids.append(flat)
        order = np.argsort(~plain, kind="stable")
        start = np.zeros(len(key), np.int64)
        start[order] = self.used + np.cumsum(size[order]) - size[order]
        flat = np.concatenate(ids)
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        at = np.searchsorted(self.key, key)
        self.key = np.insert(self.key, at, key)
        self.start, self.size = np.insert(self.start, at, start), np.insert(self.size, at, size)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each text's followed by a 0, and where each text begins."""
        words = texts.find_words()
        key, example, word = np.unique(span_hash(texts.prefix_hash(), words.start, words.end),
                                       return_index=True, return_inverse=True)
        if len(self.key) + len(key) > self.limit:
            self.reset()
        at = np.searchsorted(self.key, key)
        known = np.zeros(len(key), bool)
        inside = at < len(self.key)
        known[inside] = self.key[at[inside]] == key[inside]
        if not known.all():
            new = example[~known]
            self._learn(texts, key[~known], words.start[new], words.end[new])
            at = np.searchsorted(self.key, key)
        start = np.insert(self.start[at][word], words.first[1:], 0)
        size = np.insert(self.size[at][word], words.first[1:], 1)
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids, total[words.first + np.arange(len(words.first))]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """This worker's only copy of the tokenizer; each task resets its words."""
    return WordTokens(path)
