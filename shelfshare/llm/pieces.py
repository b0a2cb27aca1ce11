"""SentencePiece ids of whole text columns, and texts from ids.

A SentencePiece model writes a space as a marker in front of the word that
follows it.  Where no piece of the model goes on past the start of a run of
markers, a marked word gets the same ids in every text.  So each distinct
marked word is encoded once per worker and kept in a table, and the ids of a
text are put together from that table by position.  Every id comes from the
``sentencepiece`` library.

Ids are held as bytes, four for each id, the lowest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfshare.llm.tokens import MOST_IDS, MOST_WORDS, WordEncoder
from shelfshare.llm.words import SLICE_BYTES, Words, slices, text_bytes

MARKER = "▁"
ID = np.dtype("<u4")


class MarkedWords(Words):
    """The words of a text column, each with the run of spaces before it.

    As the library does, a text that is not empty gets one more space in front,
    and a marker in the text itself counts as a space.  The words cover every
    byte; spaces at the end of a text are a word of their own.
    """

    def __init__(self, column: pa.Array) -> None:
        text = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), MARKER, " ")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        text = pc.if_else(pc.equal(text, nothing), text, pc.binary_join_element_wise(space, text, nothing))
        self.bytes, self.row_at = text_bytes(text)
        blank = self.bytes == ord(" ")
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        rows = self.row_at[:-1]
        starts[rows[rows < self.row_at[1:]]] = True
        self.start = np.flatnonzero(starts)
        self.end = np.append(self.start[1:], len(self.bytes))[:len(self.start)]
        self.first = np.searchsorted(self.start, self.row_at)


class _MarkedWordModel:
    """A SentencePiece model called as the table of known words calls a tokenizer."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        crossing = [p for p in map(self.model.id_to_piece, range(len(self.model))) if MARKER in p.lstrip(MARKER)]
        if crossing or self.model.normalize(" ﬁ  ") != f"{MARKER * 2}ﬁ{MARKER * 2}":
            raise ValueError(f"{path}: pieces cross spaces, or the model changes texts before it splits them")
        self.marker_id = self.model.piece_to_id(MARKER)

    def get_vocab_size(self) -> int:
        return len(self.model)

    def encode_batch_fast(self, words: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        # The library puts the first space of each word back; it leaves an empty text without ids.
        found = self.model.encode([w[1:] for w in words], add_bos=add_special_tokens, num_threads=1)
        return [SimpleNamespace(ids=ids or [self.marker_id]) for ids in found]


class PieceEncoder(WordEncoder):
    """Encodes columns of text; ``path`` names a SentencePiece model."""

    def __init__(self, path: str) -> None:
        self.tokenizer = _MarkedWordModel(path)
        self.begin, self.end = self.tokenizer.model.bos_id(), self.tokenizer.model.eos_id()
        self.dtype = ID
        self._forget()

    def encode(self, column: pa.Array) -> pa.Array:
        """The ids of each text as bytes, between the ids for begin and end."""
        if len(self.known) > MOST_WORDS or self.used > MOST_IDS:
            self._forget()
        words = MarkedWords(column)
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            self._learn(distinct[new], words, first[new])
        place = np.searchsorted(self.known, distinct)[which]
        length = self.length[place]
        before = np.concatenate([[0], np.cumsum(length)])
        rows = np.arange(len(column) + 1)
        row_at = before[words.first] + 2 * rows
        out = np.full(row_at[-1], self.end, ID)
        out[row_at[:-1]] = self.begin
        word_at = before[:-1] + 2 * np.repeat(rows[:-1], words.counts) + 1
        inside = np.arange(before[-1]) - np.repeat(before[:-1], length)
        out[np.repeat(word_at, length) + inside] = self.ids[np.repeat(self.start[place], length) + inside]
        return _binary(out.view(np.uint8), row_at * ID.itemsize)


class PieceDecoder:
    """Decodes columns of ids; ``path`` names a SentencePiece model."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        texts = []
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_control(i):
                texts.append(b"")
            elif model.is_byte(i):
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_unknown(i):
                texts.append(model.decode([i]).encode())
            else:
                texts.append(piece.replace(MARKER, " ").encode())
        self.length = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.control = np.array([model.is_control(i) for i in range(len(model))])
        self.marked = np.array([model.id_to_piece(i).startswith(MARKER) for i in range(len(model))])

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of each row of ids; null stays null."""
        at, ids = _ids(column)
        start, length = self.start[ids], self.length[ids]
        # The space in front of a text is not part of it.
        visible = np.append(np.flatnonzero(~self.control[ids]), len(ids))
        first = visible[np.searchsorted(visible, at[:-1])]
        first = first[first < at[1:]]
        first = first[self.marked[ids[first]]]
        start[first] += 1
        length[first] -= 1
        before = np.concatenate([[0], np.cumsum(length)])
        inside = np.arange(before[-1]) - np.repeat(before[:-1], length)
        joined = _binary(self.bytes[np.repeat(start, length) + inside], before[at])
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # single bytes that do not form characters
            texts = pa.array([self.model.decode(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:])], pa.string())
        return pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.string()))


def _binary(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each row of ids starts (one more at the end), and all ids."""
    _, offsets, data = column.fill_null(b"").cast(pa.large_binary()).buffers()
    at = np.frombuffer(offsets, np.int64)[:len(column) + 1] if len(column) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return (at - at[0]) // ID.itemsize, held.view(ID)


_coders: dict[tuple[type, str], PieceEncoder | PieceDecoder] = {}


def _coder(kind: type, path: str) -> PieceEncoder | PieceDecoder:
    """This worker's encoder or decoder for the model at ``path``."""
    if (kind, path) not in _coders:
        _coders[kind, path] = kind(path)
    return _coders[kind, path]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``: the begin id, the ids of its text, the end id.

    A null text counts as empty and has the two outer ids only.  Repeated rows
    and rows without a ``doc_id`` are encoded like any other; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _coder(PieceEncoder, model_path)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), model.encode(part.column("text"))], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with the ``text`` that the ids stand for; null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _coder(PieceDecoder, model_path)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                before = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, model.decode(part.column("ids"))], ["doc_id", "ids", "text"])
                at = to

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
