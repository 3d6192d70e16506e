"""Fixed-length training sequences, packed shortest pack first over the histogram of lengths."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodelearn.llm.batches import parts_by_bytes
from nodelearn.llm.encoding import word_end_encoder
from nodelearn.llm.storage import stored

SEQUENCE_TOKENS = 2048
# Documents of one length are ranked in so many independent groups.
RANK_GROUPS = 16


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int, int]]:
    """Place every length of a histogram into as few packs of ``size`` as its sum allows.

    Returns rows (length, first, last, start, piece, pack, offset): the
    documents ranked first..last among those of that length put ``piece`` tokens
    from ``start`` into packs pack, pack + 1, ... at ``offset``. Lengths go longest
    first, each into the packs that are shortest so far. Once all packs are open,
    a document that fits nowhere whole fills the shortest pack and goes on in the
    next. Equal packs and equal documents move together as counts, so the work
    depends on ``size`` and not on the number of documents.
    """
    free = -(-sum(n * m for n, m in histogram.items()) // size)
    packs: list[tuple[int, int, int]] = [(0, 0, free)] if free else []  # filled, first pack, count
    rows = []
    for length in sorted(histogram, reverse=True):
        todo = [(0, histogram[length], 0)]  # rank of the first document, count, tokens placed so far
        while todo:
            rank, count, start = todo.pop()
            filled, pack, same = heapq.heappop(packs)
            piece, both = min(length - start, size - filled), min(count, same)
            rows.append((length, rank, rank + both - 1, start, piece, pack, filled))
            if both < same:
                heapq.heappush(packs, (filled, pack + both, same - both))
            if filled + piece < size:
                heapq.heappush(packs, (filled + piece, pack, both))
            if both < count:
                todo.append((rank + both, count - both, start))
            if start + piece < length:
                todo.append((rank, both, start + piece))
    return rows


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_end_encoder(path)
        for part in parts_by_bytes(batches, 1):
            flat, count = encoder(part.column(1))
            flat, ends = np.insert(flat, np.cumsum(count), end_id), np.cumsum(count + 1)
            ids = [flat[b - n - 1 : b].tobytes() for n, b in zip(count, ends)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(count + 1), pa.array(ids, pa.binary())], ["id", "n", "ids"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("start", "length", "sequence_id", "offset")
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            pieces = part.column(3)
            owner = np.repeat(np.arange(part.num_rows), np.asarray(pieces.value_lengths()))
            start, length, sequence, offset = (np.asarray(pieces.flatten().field(k)) for k in names)
            ids = [np.frombuffer(x, "<u2") for x in part.column(2).to_pylist()]
            cut = [ids[o][a : a + n].astype("<u4").tobytes() for o, a, n in zip(owner, start, length)]
            columns = {"id": part.column(0).take(pa.array(owner)), "start": start, "length": length, "ids_crc32": [zlib.crc32(x) for x in cut]}
            columns |= {"doc_tokens": part.column(1).take(pa.array(owner)), "sequence_id": sequence, "offset": offset, "ids": pa.array(cut, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)


def pack_sequences(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and pack them into sequences of at most ``size`` tokens.

    Returns one row per piece: id, start and length within its document's ids,
    their ids_crc32 and the ids themselves (little-endian 32-bit integers),
    doc_tokens, and its place as sequence_id and offset. All sequences together
    lack fewer than ``size`` tokens. A null or empty text consists of ``end_id`` alone; null
    and repeated ids are packed row by row. No documents give no sequences.

    Whole sequences are cut from long documents first; the histogram of what is
    left, at most ``size`` counts, is planned on the driver and joined back to
    the documents by their rank among those of equal length.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    tokens = stored(rows.mapInArrow(_encode(tokenizer_path, end_id), "id long, n long, ids binary").withColumn("row", F.monotonically_increasing_id()), "token-ids")

    group = F.pmod(F.xxhash64("row"), F.lit(RANK_GROUPS)).cast("int")
    lengths = tokens.select("row", (F.col("n") % size).cast("int").alias("tail"), F.expr(f"n div {size}").alias("full"), group.alias("part"))
    counts = sorted(lengths.groupBy("tail", "part").agg(F.count("*"), F.sum("full")).collect())  # at most size * RANK_GROUPS rows
    histogram: dict[int, int] = {}
    full, before = 0, []
    for tail, part, n, whole in counts:
        before.append((tail, part, histogram.get(tail, 0), full))
        histogram[tail] = histogram.get(tail, 0) + n
        full += whole
    histogram.pop(0, None)
    plan = spark.createDataFrame(plan_packs(histogram, size), "length int, first long, last long, start long, piece long, pack long, offset long")
    before = spark.createDataFrame(before, "tail int, part int, rank_before long, full_before long")

    own = Window.partitionBy("tail", "part").orderBy("row")
    ranked = lengths.withColumns({"rank": F.row_number().over(own) - 1, "filled": F.sum("full").over(own) - F.col("full")})
    ranked = ranked.join(F.broadcast(before), ["tail", "part"]).withColumns(
        {"rank": F.col("rank") + F.col("rank_before"), "filled": F.col("filled") + F.col("full_before")}
    )
    piece = lambda start, length, sequence, offset: F.struct(start.alias("start"), length.alias("length"), sequence.alias("sequence_id"), offset.alias("offset"))
    # The plan's size depends on the sequence length alone.
    tails = ranked.join(F.broadcast(plan), (F.col("tail") == F.col("length")) & F.col("rank").between(F.col("first"), F.col("last"))).select(
        "row", piece(F.col("full") * size + F.col("start"), F.col("piece"), full + F.col("pack") + F.col("rank") - F.col("first"), F.col("offset")).alias("piece")
    )
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("k")
    wholes = ranked.where("full > 0").select("row", "filled", number).select(
        "row", piece(F.col("k") * size, F.lit(size).cast("long"), F.col("filled") + F.col("k"), F.lit(0).cast("long")).alias("piece")
    )
    pieces = tails.union(wholes).groupBy("row").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    return tokens.join(pieces, "row").select("id", "n", "ids", "pieces").mapInArrow(_cut, schema).withColumnRenamed("id", id_col)
