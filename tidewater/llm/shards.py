"""Token-id files: one compressed frame per document, so any document is read alone.

A file is a sequence of independent Zstandard frames, each the ids of one
document as little-endian unsigned 32-bit integers, then one frame with the
documents' 64-bit ids, then the seek table of the public Zstandard seekable
format (sizes and a checksum per frame). Plain Zstandard tools can read such a
file; a reader that wants a few documents reads the table and only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.encoding import TextEncoder, arrow_schema, tokenizer_path
from tidewater.session import is_local_path, local_path, work_dir
from tidewater.tables import read_table

SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")

FILES = "file string, first_doc bigint, n_docs bigint, n_tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, ids binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return (fs.LocalFileSystem(), local_path(path)) if is_local_path(path) else fs.FileSystem.from_uri(path)


class FrameWriter:
    """Appends frames to an open file and closes it with their seek table."""

    def __init__(self, out):
        self.out, self.entries, self.packer = out, [], zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE))


class FrameReader:
    """Reads single frames of an open file, checking each against its checksum."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        n, _, magic = FOOTER.unpack(source.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("the file doesn't end with a seek table")
        size = n * ENTRY.itemsize
        self.entries = np.frombuffer(source.read_at(size, end - FOOTER.size - size), dtype=ENTRY)
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]

    def frame(self, i: int) -> bytes:
        packed, size, checksum = (int(x) for x in self.entries[i])
        data = zstandard.decompress(self.source.read_at(packed, int(self.starts[i])), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return data


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(Tokenizer.from_str(definition), keeps_spaces=True)


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids to files in ascending ``doc_id`` order.

    Returns one row per file, also kept as Parquet in ``folder``/index, which
    alone says which files count: a task that ran twice leaves a file that no
    row names. A null text is read as empty; rows that share a doc_id follow
    each other in the order of their texts; null ids come first and are read back as null.
    Tokenizers must be byte-level ones.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, doc_ids, n_tokens = _encoder(definition), None, [], 0
        end = struct.pack("<I", end_id)
        place, base = open_store(folder)
        name = f"ids-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None:
                writer = FrameWriter(place.open_output_stream(f"{base}/{name}", compression=None))
            for ids in encoder.encode(batch.column("text")):
                writer.add(ids + end)
                n_tokens += len(ids) // 4 + 1
            doc_ids.append(batch.column("doc_id"))
        if writer is not None:
            known = pa.chunked_array(doc_ids)
            writer.add(known.fill_null(0).to_numpy().astype("<i8").tobytes())
            writer.add(np.packbits(known.is_null().to_numpy()).tobytes())
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": known[0].as_py(), "n_docs": len(known),
                                               "n_tokens": n_tokens}], schema=arrow_schema(FILES))

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_shards(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of the files in ``folder``: id, number of ids before it in all files, and its ids.

    ``doc_ids`` names the documents wanted; frames of others aren't read.
    """
    files = spark.read.parquet(f"{folder}/index")
    # One row per file, so this running total stays small however large the files are.
    before = F.sum("n_tokens").over(Window.orderBy(F.asc_nulls_first("first_doc")).rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("before", F.coalesce(before, F.lit(0)))
    if doc_ids is not None:
        wanted = np.array(sorted(doc_ids), dtype=np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as source:
                    reader, n = FrameReader(source), row["n_docs"]
                    ids = np.frombuffer(reader.frame(n), dtype="<i8")
                    unknown = np.unpackbits(np.frombuffer(reader.frame(n + 1), dtype=np.uint8), count=n).astype(bool)
                    sizes = reader.entries["size"][:n].astype(np.int64) // 4
                    starts = row["before"] + np.cumsum(sizes) - sizes
                    chosen = np.arange(n) if doc_ids is None else np.flatnonzero(np.isin(ids, wanted) & ~unknown)
                    for part in np.array_split(chosen, max(1, len(chosen) // 1000)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[part], mask=unknown[part]), pa.array(starts[part]),
                             pa.array([reader.frame(i) for i in part.tolist()], pa.binary())], schema=arrow_schema(DOCUMENTS))

    # Spark would merge partitions by the size of these few rows, not of the files that they name.
    return files.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)


def run_token_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to seekable files, read them back, and sum up what was read."""
    folder = work_dir(spark, "token-shards")
    write_shards(read_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), 2)
    return read_shards(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                                             F.crc32("ids").alias("ids_crc32"))
