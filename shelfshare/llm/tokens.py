"""Token ids of whole text columns, with each distinct word encoded once per worker.

Tokenizers that split at white space and never join across it give a text the
ids of its words one after another.  Most words of a corpus are repeats, so a
worker keeps the ids of the words it has met and puts the texts together from
them.  Every id comes from the ``tokenizers`` library.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa

from shelfshare.llm.words import Words

# The words kept by a worker take about 60 MB at most; then it starts anew.
MOST_WORDS = 1_500_000
MOST_IDS = 12_000_000
# New words given to the tokenizer at a time: what it returns for a word takes hundreds of bytes.
ENCODED_TOGETHER = 1 << 13


class WordEncoder:
    """Encodes columns of text; ``path`` names a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes of words in ascending order, and where the ids of each are
        self.start = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(1 << 16, self.dtype)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: Words, which: np.ndarray) -> None:
        """Encode ``words[which]``, which have these ``hashes``."""
        lengths = []
        for at in range(0, len(which), ENCODED_TOGETHER):
            some = which[at:at + ENCODED_TOGETHER]
            texts = [words.bytes[a:b].tobytes().decode() for a, b in zip(words.start[some], words.end[some])]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids = np.fromiter(chain.from_iterable(found), self.dtype)
            while self.used + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 2 * len(self.ids))
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        length = np.concatenate(lengths)
        spot = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, spot, hashes)
        self.start = np.insert(self.start, spot, self.used - length[::-1].cumsum()[::-1])
        self.length = np.insert(self.length, spot, length)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each row followed by ``end_id``, and where each row starts (one more at the end)."""
        if len(self.known) > MOST_WORDS or self.used > MOST_IDS:
            self._forget()
        words = Words(column)
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[place] != distinct
        new |= place == len(self.known)
        if new.any():
            self._learn(distinct[new], words, first[new])
            place = np.searchsorted(self.known, distinct)
        place = place[which]
        length = self.length[place]
        # Ids before each word, with one end id more for each row that is over by then.
        before = np.concatenate([[0], np.cumsum(length)])
        rows = np.arange(len(words.first))
        row_at = before[words.first] + rows
        out = np.full(row_at[-1], end_id, self.dtype)
        word_at = before[:-1] + np.repeat(rows[:-1], words.counts)
        inside = np.arange(before[-1]) - np.repeat(before[:-1], length)
        out[np.repeat(word_at, length) + inside] = self.ids[np.repeat(self.start[place], length) + inside]
        return out, row_at


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the file at ``path``, with the words of earlier tasks still known."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
