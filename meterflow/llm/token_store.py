"""Token ids on disk: one wavelet matrix per shard, readable at any position.

A wavelet matrix stores a sequence of ids as bit-planes, highest bit first.  After each
plane the ids are reordered, stably, zeros before ones, so that equal ids end up side by
side.  With counts of ones kept at intervals it answers, without unpacking the
sequence: which id stands at a position, how often an id occurs up to there, and where
its k-th occurrence is.

File layout, little-endian: ``WMTX``, then six 32-bit numbers (version, planes, tokens,
documents, bytes of the document table, bytes of the count table), then the document table
(doc_id and number of ids, 64 bits each), the planes' zero counts and the sizes of their
compressed forms, and the planes, each packed eight bits to a byte and compressed with
zstandard by itself.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tasks import map_batches, table
from meterflow.llm.tokens import BYTE_BPE, tokenizer_json, worker_encoder
from meterflow.session import work_dir

END_ID = 0
#: A shard is closed once it holds this many ids; a document is never split.
SHARD_TOKENS = 4 << 20
_BLOCK = 512  # bits between stored counts of ones
_SPAN = 1 << 16  # ids reordered at a time, few enough for a processor's cache


class WaveletMatrix:
    """A sequence of ids as bit-planes with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros  # planes: packed bits
        self._counts: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        order = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in reversed(range(depth)):
            bits, low, high = [], [], []
            for at in range(0, max(1, len(order)), _SPAN):
                part = order[at:at + _SPAN]
                ones = (part & order.dtype.type(1 << bit)).astype(bool)
                bits.append(np.packbits(ones))
                low.append(part.take(np.flatnonzero(~ones)))
                high.append(part.take(np.flatnonzero(ones)))
            planes.append(np.concatenate(bits))
            zeros.append(sum(map(len, low)))
            order = np.concatenate(low + high)
        return cls(len(ids), planes, zeros)

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        order = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            above = np.empty_like(order)
            above[np.flatnonzero(~ones)] = order[:zeros]
            above[np.flatnonzero(ones)] = order[zeros:] | order.dtype.type(1 << bit)
            order = above
        return order.astype(np.uint32)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before ``end``."""
        plane = self.planes[level]
        if self._counts[level] is None:
            whole = np.append(plane, np.zeros(-len(plane) % (_BLOCK // 8), np.uint8))
            sums = np.bitwise_count(whole).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.int64)
            self._counts[level] = np.append(0, np.cumsum(sums))
        block = end // _BLOCK
        part = plane[block * _BLOCK // 8:(end + 7) // 8]
        bits = np.unpackbits(part)[:end - block * _BLOCK]
        return int(self._counts[level][block]) + int(bits.sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            found = found << 1 | bit
            at = zeros + ones if bit else at - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last plane."""
        start, depth = 0, len(self.zeros)
        if token >> depth:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if token >> (depth - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of an id before position ``end``."""
        start, stop = self._range(token, end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of an id, from 0; -1 if there are fewer."""
        start, stop = self._range(token, self.size)
        if not 0 <= k < stop - start:
            return -1
        at = start + k
        for level in reversed(range(len(self.zeros))):
            one = at >= self.zeros[level]
            want = at - self.zeros[level] if one else at
            low, high = 0, self.size - 1
            while low < high:  # first position whose prefix holds want + 1 such bits
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > want else (mid + 1, high)
            at = low
        return at


def to_bytes(ids: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray) -> bytes:
    """The file of one shard."""
    matrix = WaveletMatrix.build(ids)
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = [pack(p.tobytes()) for p in matrix.planes]
    docs = pack(np.stack([doc_ids, counts]).astype("<i8").tobytes())
    sizes = np.array([matrix.zeros, [len(p) for p in planes]], "<i8").tobytes()
    head = np.array([1, len(planes), len(ids), len(doc_ids), len(docs), len(sizes)], "<u4").tobytes()
    return b"".join([b"WMTX", head, docs, sizes, *planes])


def from_bytes(data: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix, doc_ids and ids per document of a shard's file."""
    if data[:4] != b"WMTX":
        raise ValueError("not a token shard")
    _, depth, size, _, docs_size, sizes_size = np.frombuffer(data, "<u4", 6, 4).tolist()
    unpack, at = zstandard.ZstdDecompressor().decompress, 28
    doc_ids, counts = np.frombuffer(unpack(data[at:at + docs_size]), "<i8").reshape(2, -1)
    at += docs_size
    zeros, lengths = np.frombuffer(data, "<i8", 2 * depth, at).reshape(2, -1).tolist()
    at += sizes_size
    planes = []
    for n in lengths:
        planes.append(np.frombuffer(unpack(data[at:at + n]), np.uint8))
        at += n
    return WaveletMatrix(size, planes, zeros), doc_ids, counts


def with_end(flat: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several documents with ``end_id`` after each, and the new counts."""
    return np.insert(flat, np.cumsum(counts), end_id), counts + 1


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int,
                  shard_tokens: int) -> Iterator[pa.RecordBatch]:
    from pyarrow.fs import FileSystem

    store, base = FileSystem.from_uri(folder)
    encoder, part = worker_encoder(definition), TaskContext.get().partitionId()
    held, size, number = [], 0, 0

    def write() -> pa.RecordBatch:
        ids, docs, counts = (np.concatenate(x) for x in zip(*held))
        name = f"part-{part:08d}-{number:06d}.wm"
        draft = f"{base}/.{name}-{uuid.uuid4().hex}"  # a task may run twice; a whole file appears at once
        with store.open_output_stream(draft) as out:
            out.write(to_bytes(ids, docs, counts))
        store.move(draft, f"{base}/{name}")
        return pa.record_batch([pa.array([name]), pa.array([len(ids)])], names=["shard", "tokens"])

    for batch in batches:
        docs, texts = batch.columns
        for k in range(0, len(docs), 1000):
            ids, counts = with_end(*encoder.encode(texts[k:k + 1000]), end_id)
            held.append((ids.astype(np.uint32), docs[k:k + 1000].to_numpy(), counts))
            size += len(ids)
            if size >= shard_tokens:
                yield write()
                held, size, number = [], 0, number + 1
    if held:
        yield write()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the ids of all documents, in order of doc_id, as shards in ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; null text is empty, and so leaves ``end_id``
    alone.  ``tokenizer`` is the content of a tokenizer file.  ``folder`` must be reachable
    from every executor.  Returns ``shard`` (file name; names sort as the documents do)
    and ``tokens``.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    step = partial(_write_shards, folder=folder, definition=tokenizer, end_id=end_id, shard_tokens=shard_tokens)
    return map_batches(ordered, step, "shard string, tokens long").checkpoint()


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            matrix, docs, counts = from_bytes(content.as_py())
            ids = memoryview(matrix.decode().astype("<u4", copy=False)).cast("B")
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.record_batch([pa.array([name] * len(docs)), pa.array(docs), pa.array(ends - counts),
                                   pa.array(counts), pa.array(sums, pa.int64())],
                                  names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Each document as the shard files hold it: position, number and checksum of its ids."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.wm").load(folder)
             .select(F.substring_index("path", "/", -1).alias("shard"), "content"))
    docs = map_batches(files, _read_shards,
                       "shard string, doc_id long, at long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    begins = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"))
    return docs.join(begins, "shard").select(
        "doc_id", (F.col("begin") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to shard files and report what the files hold.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32`` (checksum of those ids as little-endian 32-bit numbers).
    """
    folder = work_dir(spark, "tokens")
    shards = write_tokens(table(spark, data_dir, "documents"), folder, tokenizer_json(BYTE_BPE, tokenizer_dir))
    return read_documents(spark, folder, shards)
