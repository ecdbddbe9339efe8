"""Token files: the ids of a corpus in document order, packed in patched frame-of-reference blocks.

A file row is a segment: the ids of consecutive documents. Its ids are cut into blocks. Of each
block the smallest id is subtracted, and what is left is packed at the width that fits most of
the ids; the high bits of the others are listed as exceptions. The segment lists where each
block starts, so a reader can unpack any range of ids by itself.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.llm.text import text_or_empty
from experiment_analytics.llm.tokens import in_portions, text_encoder
from experiment_analytics.session import checkpoint_root

BLOCK_IDS = 4096
SEGMENT_IDS = 1 << 20
FITTING_SHARE = 0.95
# Of a block: ids, width, exceptions, smallest id.
HEADER = "<HBHI"
SEGMENT_SCHEMA = ("part int, segment int, ids long, doc_ids array<long>, doc_starts array<long>, "
                  "block_starts array<int>, data binary")
ARROW_SEGMENT = pa.schema({"part": pa.int32(), "segment": pa.int32(), "ids": pa.int64(), "doc_ids": pa.list_(pa.int64()),
                           "doc_starts": pa.list_(pa.int64()), "block_starts": pa.list_(pa.int32()), "data": pa.binary()})


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of all values in a row, the lowest bit first."""
    if width > 16:
        bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        return np.packbits(bits[:, :width], bitorder="little").tobytes()
    # Eight values fill ``width`` bytes: they are joined to twos, to fours, and to two words of 64 bits.
    ones = np.zeros(-(-len(values) // 8) * 8, np.uint64)
    ones[:len(values)] = values & np.uint32((1 << width) - 1)
    twos = ones[::2] | ones[1::2] << width
    fours = twos[::2] | twos[1::2] << 2 * width
    words = np.empty((len(fours) // 2, 2), "<u8")
    words[:, 0] = fours[::2] | fours[1::2] << 4 * width
    words[:, 1] = fours[1::2] >> 64 - 4 * width
    return words.view(np.uint8)[:, :width].tobytes()[:(len(values) * width + 7) // 8]


def _unpack_bits(data: memoryview, count: int, width: int) -> np.ndarray:
    if width > 16:
        bits = np.zeros((count, 32), np.uint8)
        bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    eights = -(-count // 8)
    filled = np.zeros(eights * width, np.uint8)
    filled[:len(data)] = np.frombuffer(data, np.uint8)
    words = np.zeros((eights, 16), np.uint8)
    words[:, :width] = filled.reshape(eights, width)
    low, high = words.view("<u8").T
    high = low >> 4 * width | high << 64 - 4 * width
    values = np.empty((eights, 8), np.uint32)
    for i in range(4):
        values[:, i] = low >> i * width & (1 << width) - 1
        values[:, 4 + i] = high >> i * width & (1 << width) - 1
    return values.ravel()[:count]


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to 4096 ids."""
    least = int(ids.min())
    rest = ids - np.uint32(least)
    width = int(np.partition(rest, place := int((len(rest) - 1) * FITTING_SHARE))[place]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    return (struct.pack(HEADER, len(ids), width, len(over), least) + _pack_bits(rest, width)
            + over.astype("<u2").tobytes() + (rest[over] >> np.uint32(width)).astype("<u4").tobytes())


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block at ``start``."""
    count, width, exceptions, least = struct.unpack_from(HEADER, data, start)
    start += struct.calcsize(HEADER)
    end = start + (count * width + 7) // 8
    values = _unpack_bits(memoryview(data)[start:end], count, width)
    over = np.frombuffer(data, "<u2", exceptions, end)
    values[over] |= np.frombuffer(data, "<u4", exceptions, end + 2 * exceptions) << np.uint32(width)
    return values + np.uint32(least)


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """``ids`` as blocks, and the byte at which each block starts."""
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def unpack_ids(data: bytes, block_starts: list[int], first: int, last: int) -> np.ndarray:
    """The ids from place ``first`` up to ``last`` of a segment, read from the blocks that hold them."""
    blocks = range(first // BLOCK_IDS, -(-last // BLOCK_IDS))
    ids = np.concatenate([np.empty(0, np.uint32), *[unpack_block(data, block_starts[b]) for b in blocks]])
    skip = blocks.start * BLOCK_IDS
    return ids[first - skip:last - skip]


def write_token_files(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> str:
    """Encode all texts and write them in ascending order of id; returns the new folder, which
    lies under the shared checkpoint folder.

    Null texts count as empty and hold only the end id. Repeated rows are written as often as
    they come, and rows without an id before all others. An empty table gives files without rows.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = text_encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        starts = [0]

        def segment() -> pa.RecordBatch:
            data, block_starts = pack_ids(np.concatenate(ids))
            row = (part, number, starts[-1], doc_ids, starts, block_starts, data)
            return pa.RecordBatch.from_pylist([dict(zip(ARROW_SEGMENT.names, row, strict=True))], ARROW_SEGMENT)

        for batch in batches:
            texts = batch["text"].to_pylist()
            for some in in_portions(texts):
                more, ends = encoder.encode(texts[some])
                ids.append(more)
                doc_ids += batch["id"][some].to_pylist()
                starts += (ends[1:] + starts[-1]).tolist()
                if starts[-1] >= SEGMENT_IDS:
                    yield segment()
                    number, doc_ids, ids, starts = number + 1, [], [], [0]
        if doc_ids:
            yield segment()

    path = f"{checkpoint_root(docs.sparkSession)}/token-files-{uuid.uuid4().hex[:12]}"
    (docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path))
    return path


def token_file_documents(spark, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) per document."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, block_starts, ids = (batch[name][i].as_py() for name in ("data", "block_starts", "ids"))
                raw = unpack_ids(data, block_starts, 0, ids).astype("<u4")
                doc_ids, starts = batch["doc_ids"][i].values, batch["doc_starts"][i].values.to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "part": pa.repeat(batch["part"][i], len(doc_ids)), "segment": pa.repeat(batch["segment"][i], len(doc_ids)),
                    "doc_id": doc_ids, "place": starts[:-1], "n_tokens": np.diff(starts),
                    "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(starts, starts[1:], strict=False)]})

    # Running sums: within each file part, then over the parts, of which there is one row each.
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = segments.select("part", "segment", "ids").withColumn("in_part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("before"))
    starts = sizes.join(parts, "part").select("part", "segment", (F.col("before") + F.col("in_part")).alias("first"))
    rows = segments.mapInArrow(documents, "part int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("place")).alias("start"),
                                                         "n_tokens", "ids_crc32")
