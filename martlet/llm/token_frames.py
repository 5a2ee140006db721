"""Token files made of independent zstandard frames that can be read one document at a time.

``write_token_files`` orders documents by id, cuts the order into files and
writes each document's token ids as frames of its own. A file reads:

    frame, frame, ...     zstandard frames, each a run of ids of one document
    skippable frame       the document ids, whether each is known, and each one's frame count
    seek table            zstandard's seekable format: sizes and checksum of every frame

A reader loads the two tables at the end, then seeks to the documents it
wants and decompresses nothing else. Ids are stored in 16 bits where the
vocabulary allows, else in 32.

Repeated ids and equal rows are all kept, next to each other; rows without
an id come first and can't be asked for by id. Missing text holds only the
end id. An empty table gives no files.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.encoding import text_encoder
from martlet.session import ship_package

# Values fixed by zstandard's frame and seekable formats.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

FRAME_IDS = 1 << 20
BATCH_BYTES = 16 << 20


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(out, documents: Iterable[tuple[int | None, bytes]], id_bytes: int = 4) -> tuple[int, int]:
    """Write (document id, ids as little-endian uint32) pairs to a binary stream; return documents and ids written."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    keys, known, frames, table, total = [], [], [], bytearray(), 0
    for key, data in documents:
        ids = np.frombuffer(data, dtype="<u4")
        pieces = range(0, len(ids), FRAME_IDS)
        for at in pieces:
            raw = ids[at:at + FRAME_IDS].astype(f"<u{id_bytes}").tobytes()
            frame = compress(raw)
            out.write(frame)
            table += struct.pack("<III", len(frame), len(raw), _checksum(raw))
        keys.append(key or 0)
        known.append(key is not None)
        frames.append(len(pieces))
        total += len(ids)
    index = compress(struct.pack("<QB", len(keys), id_bytes) + np.array(keys, "<i8").tobytes()
                     + np.array(known, "u1").tobytes() + np.array(frames, "<u4").tobytes())
    out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(index)) + index)
    table += struct.pack("<III", len(index) + 8, 0, _checksum(b""))
    out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + 9) + table
              + struct.pack("<IBI", len(table) // 12, HAS_CHECKSUMS, SEEKABLE_FOOTER_MAGIC))
    return len(keys), total


def read_frames(file, wanted: Sequence[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, ids before it in the file, ids as little-endian uint32) of each wanted document, or of all.

    ``file`` is seekable. A frame whose content doesn't match its checksum
    raises ValueError; frames of other documents are never read.
    """
    import zstandard

    size = file.seek(0, io.SEEK_END)
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_FOOTER_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    file.seek(size - 9 - 12 * count)
    table = np.frombuffer(file.read(12 * count), dtype="<u4").reshape(count, 3)
    ends = np.cumsum(table[:, 0], dtype=np.int64)
    decompress = zstandard.ZstdDecompressor().decompress
    file.seek(int(ends[-2] if count > 1 else 0) + 8)
    index = decompress(file.read(int(table[-1, 0]) - 8))
    documents, width = struct.unpack_from("<QB", index)
    keys = np.frombuffer(index, "<i8", documents, 9)
    known = np.frombuffer(index, "u1", documents, 9 + 8 * documents)
    last = np.cumsum(np.frombuffer(index, "<u4", documents, 9 + 9 * documents), dtype=np.int64)
    before = np.concatenate([[0], np.cumsum(table[:, 1], dtype=np.int64) // width])
    chosen = range(documents) if wanted is None else np.flatnonzero(np.isin(keys, list(wanted)) & (known == 1))
    for d in chosen:
        first = int(last[d - 1]) if d else 0
        parts = []
        for f in range(first, int(last[d])):
            file.seek(int(ends[f - 1]) if f else 0)
            raw = decompress(file.read(int(table[f, 0])), max_output_size=int(table[f, 1]))
            if _checksum(raw) != table[f, 2]:
                raise ValueError(f"frame {f} is damaged")
            parts.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
        yield (int(keys[d]) if known[d] else None), int(before[first]), b"".join(parts)


def write_token_files(
    df: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 4,
    id_col: str = "doc_id", text_col: str = "text", files: int | None = None,
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids in ascending id order under ``folder``.

    ``folder`` is on storage that driver and executors share. The list of
    finished files, ``folder/manifest``, is written last: a task that ran
    twice leaves a file that no list names.
    """
    spark = df.sparkSession
    ship_package(spark)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        encode = text_encoder(tokenizer)

        def documents():
            for batch in chain([first], batches):
                for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                    yield key, encode(text) + end

        part = TaskContext.get().partitionId()
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{root}/{name}") as out:
            rows, ids = write_frames(out, documents(), id_bytes)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "documents": [rows],
                                          "tokens": [ids]})

    (df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(files, "id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(write, "part int, file string, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str, wanted: Sequence[int] | None = None) -> DataFrame:
    """Rows (id, start, ids) of the ``wanted`` documents, or of all, from files of ``write_token_files``.

    ``start`` counts the ids of all documents before this one over all
    files; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    # One row per file, so this running total is over a short list.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    listed = spark.read.parquet(f"{folder}/manifest").select("file", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        for batch in batches:
            for name, offset in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                rows, held = [], 0
                with store.open_input_file(f"{root}/{name}") as file:
                    for key, start, ids in read_frames(file, wanted):
                        rows.append((key, offset + start, ids))
                        held += len(ids)
                        if held >= BATCH_BYTES:
                            yield _token_rows(rows)
                            rows, held = [], 0
                yield _token_rows(rows)

    return listed.repartition(max(1, listed.count())).mapInArrow(read, "id long, start long, ids binary")


def _token_rows(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], names=["id", "start", "ids"])
