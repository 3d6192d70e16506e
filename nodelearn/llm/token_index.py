"""Token ids of a corpus in searchable, compressed files: one wavelet matrix per shard.

A shard holds one bit plane for each bit of a token id, highest first. Each plane is
ordered by the bits of the planes before it, which is what lets rank and select walk
the planes. Planes are cut into blocks that are compressed one by one, and the number
of ones before each block is stored, so that access, count and lookup read a few
blocks of a file and nothing else.

File layout: the magic string, the length of a JSON header as a 4-byte integer, the
header, then the documents' ids and lengths, the packed sizes and ones of all blocks,
and the blocks, plane by plane.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.encoding import byte_level_encoder
from nodelearn.llm.storage import stored
from nodelearn.settings import new_output_dir

MAGIC = b"TOKWAVE2"
SHARD_TOKENS = 1 << 24
BITS = 16
# Bits in a block: 16 kB before compression, which also suits the processor's cache while building and decoding.
BLOCK = 1 << 17


class WaveletMatrix:
    """A sequence of 16-bit token ids that answers access, rank and select."""

    def __init__(self, length: int, ones: np.ndarray, read: Callable[[int, int], np.ndarray]):
        """``ones[k]``: ones of plane k before each of its blocks, then in all; ``read(k, b)``: the packed bits of block b."""
        self.length, self.ones, self.read = length, ones, read
        self.zeros = [length - int(n[-1]) for n in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids, n = ids.astype(np.uint16), len(ids)
        blocks, ones = [], np.zeros((BITS, -(-n // BLOCK) + 1), np.int64)
        for k in range(BITS):
            one = (ids & np.uint16(1 << (BITS - 1 - k))) != 0
            blocks.append([np.packbits(one[i : i + BLOCK]) for i in range(0, n, BLOCK)])
            ones[k, 1:] = np.cumsum([np.count_nonzero(one[i : i + BLOCK]) for i in range(0, n, BLOCK)])
            # Zeros come first in the next plane, then ones, both in order.
            moved, low, high = np.empty_like(ids), 0, n - int(ones[k, -1])
            for i in range(0, n, BLOCK):
                own, bits = ids[i : i + BLOCK], one[i : i + BLOCK]
                up, down = np.flatnonzero(bits), np.flatnonzero(~bits)
                moved[high : high + len(up)], moved[low : low + len(down)] = own.take(up), own.take(down)
                low, high = low + len(down), high + len(up)
            ids = moved
        return cls(n, ones, lambda k, b: blocks[k][b])

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the planes from the last to the first."""
        ids = np.zeros(self.length, np.uint16)
        for k in range(BITS - 1, -1, -1):
            back, low, high = np.empty_like(ids), 0, self.zeros[k]
            for b, i in enumerate(range(0, self.length, BLOCK)):
                own = back[i : i + BLOCK]
                bits = np.unpackbits(self.read(k, b), count=len(own)).view(bool)
                up, down = np.flatnonzero(bits), np.flatnonzero(~bits)
                own[up], own[down] = ids[high : high + len(up)] | np.uint16(1 << (BITS - 1 - k)), ids[low : low + len(down)]
                low, high = low + len(down), high + len(up)
            ids = back
        return ids

    def _rank(self, k: int, i: int) -> int:
        """Ones among the first i bits of plane k."""
        b, rest = divmod(i, BLOCK)
        before = int(self.ones[k, b])
        if rest:
            bits, (byte, rest) = self.read(k, b), divmod(rest, 8)
            before += int(np.bitwise_count(bits[:byte]).sum(dtype=np.int64))
            before += (int(bits[byte]) >> (8 - rest)).bit_count() if rest else 0
        return before

    def access(self, i: int) -> int:
        """The token at place i."""
        if not 0 <= i < self.length:
            raise IndexError(f"place {i} of {self.length}")
        token = 0
        for k in range(BITS):
            one = int(self.read(k, i // BLOCK)[i % BLOCK // 8]) >> (7 - i % 8) & 1
            token = token << 1 | one
            i = self.zeros[k] + self._rank(k, i) if one else i - self._rank(k, i)
        return token

    def slice(self, start: int, end: int) -> np.ndarray:
        """The tokens from place ``start`` up to ``end``."""
        out = np.zeros(end - start, np.uint16)
        # In every plane, the tokens that agree so far lie side by side: (first place in the plane, their places in the result).
        runs = [(start, np.arange(end - start))] if end > start else []
        for k in range(BITS):
            split = []
            for first, places in runs:
                last = first + len(places)
                bits = np.concatenate([np.unpackbits(self.read(k, b)) for b in range(first // BLOCK, (last - 1) // BLOCK + 1)])
                one = bits[first % BLOCK :][: len(places)].view(bool)
                before = self._rank(k, first)
                out[places[one]] |= np.uint16(1 << (BITS - 1 - k))
                split += [(first - before, places[~one]), (self.zeros[k] + before, places[one])]
            runs = [r for r in split if len(r[1])]
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before place ``end`` lie after the last plane."""
        low = 0
        for k in range(BITS):
            if token >> (BITS - 1 - k) & 1:
                low, end = (self.zeros[k] + self._rank(k, x) for x in (low, end))
            else:
                low, end = (x - self._rank(k, x) for x in (low, end))
        return low, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before place ``end``, or in the whole shard."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, n: int) -> int:
        """The place of the n-th occurrence of a token, counted from 0."""
        low, high = self._range(token, self.length)
        if not 0 <= n < high - low:
            raise IndexError(f"token {token} occurs {high - low} times")
        i = low + n
        for k in range(BITS - 1, -1, -1):
            one = token >> (BITS - 1 - k) & 1
            i = self._find(k, i - self.zeros[k] if one else i, one)
        return i

    def _find(self, k: int, n: int, one: int) -> int:
        """The place of the n-th bit of the given value in plane k."""
        before = self.ones[k] if one else BLOCK * np.arange(self.ones.shape[1]) - self.ones[k]
        b = int(np.searchsorted(before[:-1], n, "right")) - 1
        return BLOCK * b + int(np.flatnonzero(np.unpackbits(self.read(k, b)) == one)[n - int(before[b])])

    def occurrences(self, token: int) -> list[int]:
        """All places of a token, ascending."""
        return [self.select(token, n) for n in range(self.count(token))]


@dataclass(frozen=True)
class TokenShard:
    """An opened shard file: its documents in order, their token counts, and their ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    def document(self, number: int) -> np.ndarray:
        """The ids of the document with this number in the shard, end id included."""
        end = int(self.lengths[: number + 1].sum())
        return self.tokens.slice(end - int(self.lengths[number]), end)


def pack_shard(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The content of a shard file."""
    wavelet = WaveletMatrix.build(ids)
    squeeze = lambda x: pa.compress(x.tobytes(), codec="zstd", asbytes=True)
    blocks = [squeeze(wavelet.read(k, b)) for k in range(BITS) for b in range(wavelet.ones.shape[1] - 1)]
    raw = [doc_ids.astype("<i8"), lengths.astype("<i8"), np.array([len(x) for x in blocks], "<u4"), wavelet.ones.astype("<i8")]
    sections = [squeeze(x) for x in raw]
    header = json.dumps({"tokens": len(ids), "sizes": [x.nbytes for x in raw], "packed": [len(x) for x in sections]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *sections, *blocks])


def open_shard(read_at: Callable[[int, int], bytes], kept_blocks: int = 64) -> TokenShard:
    """Open a shard, given a function of (size, offset) that reads from its file.

    Only the lists at its start are read at once. Blocks follow when they are asked
    for; the last ``kept_blocks`` stay in memory.
    """
    start = read_at(12, 0)
    if start[:8] != MAGIC:
        raise ValueError("not a token shard")
    at = 12 + struct.unpack("<I", start[8:12])[0]
    header, sections = json.loads(read_at(at - 12, 12)), []

    def unpacked(packed: int, offset: int, size: int) -> np.ndarray:
        return np.frombuffer(pa.decompress(read_at(packed, offset), decompressed_size=size, codec="zstd", asbytes=True), np.uint8)

    for size, packed in zip(header["sizes"], header["packed"]):
        sections.append(unpacked(packed, at, size))
        at += packed
    packed, ones = sections[2].view("<u4").astype(np.int64), sections[3].view("<i8").reshape(BITS, -1)
    offsets, blocks, length = at + np.cumsum(packed) - packed, ones.shape[1] - 1, header["tokens"]

    @lru_cache(maxsize=kept_blocks)
    def read(k: int, b: int) -> np.ndarray:
        i = k * blocks + b
        return unpacked(int(packed[i]), int(offsets[i]), -(-min(BLOCK, length - b * BLOCK) // 8))

    return TokenShard(sections[0].view("<i8"), sections[1].view("<i8"), WaveletMatrix(length, ones, read))


def _write_file(folder: str, name: str, content: bytes) -> None:
    """Write under a name of this attempt, then move: a repeated or killed task leaves whole files only."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    attempt = f"{path}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        out.write(content)
    store.move(attempt, f"{path}/{name}")


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write shard files in ascending id order.

    Returns (file, part, number, tokens), one row per file. Rows are dealt out
    by id ranges, so no task holds more than its range and one open shard; a
    shard closes with the document that reaches ``shard_tokens``. Null texts are
    empty and hold the end id only; a null id is stored as the smallest long;
    rows that repeat an id keep an entry each, ordered by text. ``folder`` is a
    URI that all executors reach, as is ``tokenizer_path``.
    """
    folder = folder if ":/" in folder else f"file://{folder}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = byte_level_encoder(tokenizer_path), TaskContext.get().partitionId()
        owners, lengths, ids, held, number = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"shard-{part:06d}-{number:05d}.tok"
            _write_file(folder, name, pack_shard(np.concatenate(owners), np.concatenate(lengths), np.concatenate(ids)))
            return pa.RecordBatch.from_pydict({"file": [name], "part": [part], "number": [number], "tokens": [held]})

        for rows in parts_by_bytes(batches, 1):
            flat, count = encoder(rows.column(1))
            flat, count = np.insert(flat, np.cumsum(count), end_id), count + 1
            full = (held + np.cumsum(count)) // shard_tokens
            for cut in np.split(np.arange(len(count)), np.flatnonzero(np.diff(full, prepend=0)) + 1):
                if len(cut):
                    a, b = count[: cut[0]].sum(), count[: cut[-1] + 1].sum()
                    owners.append(np.asarray(rows.column(0))[cut])
                    lengths.append(count[cut])
                    ids.append(flat[a:b])
                    held += int(b - a)
                if held >= shard_tokens:
                    yield close()
                    owners, lengths, ids, held, number = [], [], [], 0, number + 1
        if owners:
            yield close()

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return stored(ordered.mapInArrow(run, "file string, part long, number long, tokens long"), "shard-list")


def open_shard_file(uri: str) -> TokenShard:
    """Open one of the files that ``write_token_shards`` wrote; lookups read only the blocks they need."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    return open_shard(store.open_input_file(path).read_at)


def read_token_shards(files: DataFrame, folder: str) -> DataFrame:
    """Read the shard files back, one row per document.

    Returns (id, start, n_tokens, ids_crc32, file, place): ids of all documents
    before it, its own count with the end id, the crc32 of its ids as
    little-endian 32-bit integers, and where it lies. ``files`` is what
    ``write_token_shards`` returned for ``folder``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = memoryview(content.as_buffer())
                shard = open_shard(lambda size, offset, file=file: bytes(file[offset : offset + size]), kept_blocks=0)
                owners, lengths = shard.doc_ids, shard.lengths
                ids, ends = shard.tokens.decode(), np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n : b].astype("<u4").tobytes()) for n, b in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([os.path.basename(path)] * len(owners)), pa.array(owners), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["file", "id", "place", "n_tokens", "ids_crc32"],
                )

    content = files.sparkSession.read.format("binaryFile").option("pathGlobFilter", "shard-*.tok").load(folder).select("path", "content")
    read = content.mapInArrow(run, "file string, id long, place long, n_tokens long, ids_crc32 long")
    # Offsets in two steps, so that the one ordered list holds a row per task only.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("base"))
    inside = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    starts = files.select("file", "part", inside.alias("inside")).join(before, "part").select("file", (F.col("base") + F.col("inside")).alias("first"))
    return read.join(starts, "file").select("id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "file", "place")


def index_corpus(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token index of a corpus to the shared work folder and return its documents, read from the files."""
    folder = new_output_dir(docs.sparkSession, "token-shards")
    files = write_token_shards(docs, folder, tokenizer_path, id_col=id_col, text_col=text_col)
    if files.isEmpty():
        return docs.sparkSession.createDataFrame([], f"{id_col} long, start long, n_tokens long, ids_crc32 long, file string, place long")
    return read_token_shards(files, folder).withColumnRenamed("id", id_col)
