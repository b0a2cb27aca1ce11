"""Token ids in Arrow files of equal-length sequences that can be read in place.

A folder holds pairs of files.  ``<name>.arrow`` is an Arrow IPC file whose
record batches have two fixed-size-list columns: ``ids`` (unsigned 16-bit if
the vocabulary fits, else 32-bit) and ``mask`` (false where the last sequence
is filled up).  Nothing is compressed, so a reader that maps the file gets any
sequence, or any run of ids across sequences, without copying or decoding.
``<name>.docs.arrow`` lists the documents in the file: ``doc_id``, ``offset``
(its first id, counted over the file) and ``n_tokens``.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.tables import saved
from shelfshare.llm.tokens import encoder
from shelfshare.llm.words import slices
from shelfshare.session import fresh_path

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 1024
# Text that goes into one file, in bytes of the stored table it comes from.
FILE_BYTES = 16 << 20

_MANIFEST = "part int, path string, n_tokens long, n_docs long"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class _SequenceFile:
    """Writes a run of ids as equal-length sequences."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int) -> None:
        self.length, self.rest = length, np.empty(0, dtype)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        ids, step = np.concatenate([self.rest, ids]), self.length * BATCH_SEQUENCES
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self._write(ids[at:at + step], step)
        self.rest = ids[whole:]

    def close(self) -> None:
        if len(self.rest):
            filled = np.zeros(-(-len(self.rest) // self.length) * self.length, self.rest.dtype)
            filled[:len(self.rest)] = self.rest
            self._write(filled, len(self.rest))
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, n_files: int,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode all texts in ascending doc_id order into ``folder``; return the list of files.

    Each document is its ids and then ``end_id``; a null text has only that.
    Documents are cut into about ``n_files`` ranges of doc_id, one file each,
    and a file starts with a new sequence.  Rows without a doc_id come first;
    rows with the same doc_id follow one another.  An empty table gives no files.

    ``folder`` must be reachable from every executor.  A task that runs twice
    writes under another name, and only the files of the run that counted are
    in the list, which is itself stored: (part, path, n_tokens, n_docs).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer_path)
        files, root = _place(folder)
        files.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        sink, out, ids, sizes = None, None, [], []
        for batch in slices(batches):
            if sink is None:
                sink = files.open_output_stream(f"{root}/{name}.arrow")
                out = _SequenceFile(sink, encode.dtype, length)
            tokens, at = encode.encode(batch.column("text"), end_id)
            out.add(tokens)
            ids.append(batch.column("doc_id"))
            sizes.append(np.diff(at))
        if sink is None:
            return
        out.close()
        sink.close()
        n = np.concatenate(sizes)
        index = pa.table([pa.chunked_array(ids), pa.array(np.cumsum(n) - n), pa.array(n)], ["doc_id", "offset", "n_tokens"])
        with files.open_output_stream(f"{root}/{name}.docs.arrow") as f, pa.ipc.new_file(f, index.schema) as w:
            w.write_table(index)
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([int(n.sum())]),
                               pa.array([len(n)])], ["part", "path", "n_tokens", "n_docs"])

    ordered = docs.select("doc_id", "text").repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, _MANIFEST), "token-files")


class TokenFile:
    """Random access to one pair of files; on a local disk the ids stay in the mapped file."""

    def __init__(self, path: str) -> None:
        files, root = _place(path)
        def opened(name: str) -> pa.NativeFile:
            return pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)

        with opened(f"{root}.docs.arrow") as f:
            self.docs = pa.ipc.open_file(f).read_all()
        self.file = opened(f"{root}.arrow")
        reader = pa.ipc.open_file(self.file)
        self.batches = [reader.get_batch(k) for k in range(reader.num_record_batches)]
        self.length = reader.schema.field("ids").type.list_size
        self.starts = np.concatenate([[0], np.cumsum([b.num_rows for b in self.batches])]) * self.length

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of the file's ``k``-th sequence."""
        at = int(np.searchsorted(self.starts, k * self.length, "right")) - 1
        row = self.batches[at].slice(k - self.starts[at] // self.length, 1)
        return row.column("ids").flatten().to_numpy(), row.column("mask").flatten().to_numpy(zero_copy_only=False)

    def ids(self, offset: int, n: int) -> np.ndarray:
        """``n`` ids from ``offset`` on; copied only if they lie in more than one batch."""
        first = int(np.searchsorted(self.starts, offset, "right")) - 1
        parts = []
        while n:
            batch, start = self.batches[first], offset - int(self.starts[first])
            own = batch.column("ids").flatten().to_numpy()[start:start + n]
            parts.append(own)
            offset, n, first = offset + len(own), n - len(own), first + 1
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint32)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document as its files have it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, in the order of the
    files; ``ids_crc32`` is taken over its ids as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                file = TokenFile(path)
                offset, n = (file.docs.column(c).to_numpy() for c in ("offset", "n_tokens"))
                crc = [zlib.crc32(file.ids(int(a), int(b)).astype("<u4")) for a, b in zip(offset, n)]
                yield pa.record_batch(
                    [file.docs.column("doc_id").combine_chunks(), pa.array(base + offset), pa.array(n), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "base").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer_path: str, end_id: int, n_files: int) -> DataFrame:
    """Write ``docs`` to a new folder of the session's checkpoint folder and return what its files hold."""
    folder = fresh_path(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id, n_files))
