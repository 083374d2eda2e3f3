"""Token ids of a corpus in files, at the fewest bits that the vocabulary needs.

A file holds blocks of documents in id order.  A block has the packed ids of its
documents one after the other, each from a byte boundary on, and for every
document its byte offset and number of ids, so one document or a whole block
unpacks in a few numpy calls.  The blocks are Parquet rows, which any cluster
file system takes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.tokenizing import TextEncoder, encode_texts


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The lowest `bits` bits of each id, lowest first, without gaps."""
    own = ids.astype("<u4", copy=False).view(np.uint8)
    if bits % 8 == 0:
        return own.reshape(-1, 4)[:, : bits // 8].tobytes()
    spread = np.unpackbits(own, bitorder="little").reshape(-1, 32)
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of what `pack_ids` made."""
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, : bits // 8] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
        return whole.reshape(-1).view("<u4")
    spread = np.zeros((count, 32), np.uint8)
    own = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    spread[:, :bits] = own.reshape(count, bits)
    return np.packbits(spread, bitorder="little").view("<u4")


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_spaces: bool = False,
    block_bytes: int = 1 << 20,
) -> None:
    """Encode every document and write its ids, in ascending order of `id_column`.

    A null or empty text is the end id alone.  Rows that repeat an id follow each
    other, in no set order; rows without an id come first.  No documents give
    files without blocks.  `path` must not exist.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    from tokenizers import Tokenizer

    bits = max(Tokenizer.from_str(vocabulary).get_vocab_size() - 1, end_id, 1).bit_length()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary, keep_spaces)
        for batch in batches:
            counts, packed = [], []
            for ids in encode_texts((x.as_py() for x in batch.column("text")), encoder, end_id):
                counts.append(len(ids) // 4)
                packed.append(pack_ids(np.frombuffer(ids, "<u4"), bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                names=["id", "n_tokens", "packed"],
            )

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("packed")).to_numpy(zero_copy_only=False).astype(np.int64)
            number = (np.cumsum(sizes) - sizes) // block_bytes
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                own = batch.slice(lo, hi - lo)
                counts = own.column("n_tokens").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([before]),
                        pa.array([int(counts.sum())]),
                        pa.array([bits], pa.int32()),
                        pa.array([own.column("id").to_pylist()], pa.list_(own.column("id").type)),
                        pa.array([counts.tolist()], pa.list_(pa.int64())),
                        pa.array([(np.cumsum(sizes[lo:hi]) - sizes[lo:hi]).tolist()], pa.list_(pa.int64())),
                        pa.array([b"".join(own.column("packed").to_pylist())], pa.binary()),
                    ],
                    names=["start_in_part", "n_ids", "bits", "ids", "counts", "offsets", "packed"],
                )
                before += int(counts.sum())

    (
        docs.repartitionByRange("id")  # the ranges come from a sample, so texts are encoded after it
        .sortWithinPartitions("id")
        .mapInArrow(encode, f"id {kind}, n_tokens long, packed binary")
        .mapInArrow(
            block,
            f"start_in_part long, n_ids long, bits int, ids array<{kind}>, counts array<long>,"
            " offsets array<long>, packed binary",
        )
        .withColumn("part", F.spark_partition_id())
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, `start`, `n_tokens` and `ids_crc32`.

    `start` counts the ids of all documents before it, and the checksum is taken
    over its unpacked ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    totals = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, starts = 0, {}
    for part in sorted(totals):
        starts[part] = before
        before += totals[part]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, counts, offsets = (batch.column(c)[row].values for c in ("ids", "counts", "offsets"))
                counts, offsets = counts.to_numpy(), offsets.to_numpy()
                data = memoryview(batch.column("packed")[row].as_buffer())
                bits = batch.column("bits")[row].as_py()
                start = starts[batch.column("part")[row].as_py()] + batch.column("start_in_part")[row].as_py()
                sums = [
                    zlib.crc32(unpack_ids(data[at : at + (n * bits + 7) // 8], bits, n))
                    for at, n in zip(offsets.tolist(), counts.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.cumsum(counts) - counts + start), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(read, f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed(
        "id", id_column
    )
