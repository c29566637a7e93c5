"""Token ids of a corpus in compact binary files.

Ids are replaced by their rank in the corpus, the most frequent first, so
that most take one byte. Numbers are stored byte-aligned: a control byte
holds the lengths of four numbers, and control bytes and data bytes lie in
separate runs, so that a reader turns whole runs into numbers by looking the
lengths up in a table.

A folder holds ``ranks.bin``, the ids by rank, and data files. Each data
file is a sequence of blocks::

    3 x int64      documents, ids, data bytes
    int64 each     document ids
    int64 each     ids of each document
    bytes          control bytes, one for each four ids
    bytes          data bytes

All numbers are little-endian. Documents are in ascending order of their
ids over all files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.store import open_folder
from ledgerline.llm.subwords import load_encoder
from ledgerline.llm.texts import in_small_batches
from ledgerline.session import new_output_dir

#: Ids after which a block is closed.
BLOCK_IDS = 1 << 20

#: Texts encoded at once.
SLICE = 2000

#: Stands for a missing document id, which sorts first.
NO_ID = -(1 << 63)

#: Lengths of the four numbers of each control byte, two bits each, lowest first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of numbers under 2**32."""
    numbers = numbers.astype("<u4")
    lengths = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    padded = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    padded[:len(numbers)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    found = np.zeros((count, 4), np.uint8)
    found[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return found.view("<u4").reshape(-1)


def write_block(out: BinaryIO, doc_ids: list[int], documents: list[np.ndarray], rank_of: np.ndarray) -> None:
    ids = np.concatenate(documents)
    control, data = pack(rank_of[ids])
    out.write(np.array([len(documents), len(ids), len(data)], "<i8").tobytes())
    out.write(np.array(doc_ids, "<i8").tobytes() + np.array([len(d) for d in documents], "<i8").tobytes())
    out.write(control)
    out.write(data)


def read_blocks(source: BinaryIO, id_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, numbers of ids and the ids themselves of each block."""
    while head := source.read(24):
        documents, count, size = np.frombuffer(head, "<i8")
        doc_ids, counts = np.frombuffer(source.read(16 * documents), "<i8").reshape(2, -1)
        control = source.read(-(-count // 4))
        yield doc_ids, counts, id_of[unpack(control, source.read(size), count)]


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int, kind: str, id_col: str,
                     text_col: str) -> tuple[DataFrame, np.ndarray]:
    """``id, ids`` with the ids of each text and ``end_id``, and all ids that occur by frequency.

    Ids are stored as numbers of the type ``kind``. Each task counts how
    often it used which id; the driver adds these counts up per id of the
    vocabulary. Ids used equally often are ordered by number.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer_file), np.array([end_id])
        uses = np.zeros(max(encoder.vocabulary, end_id + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                ids = [np.concatenate([one, end]).astype(kind) for one in encoder.encode(part.column(1))]
                uses += np.bincount(np.concatenate(ids), minlength=len(uses))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([one.tobytes() for one in ids], pa.binary()),
                     pa.nulls(len(part), pa.list_(pa.int64())), pa.nulls(len(part), pa.list_(pa.int64()))],
                    ["id", "ids", "used", "uses"])
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_pydict({
            "id": pa.nulls(1, pa.int64()), "ids": pa.nulls(1, pa.binary()),
            "used": pa.array([used], pa.list_(pa.int64())), "uses": pa.array([uses[used]], pa.list_(pa.int64()))})

    path = new_output_dir(documents.sparkSession, "token-ids")
    in_small_batches(documents).select(documents[id_col].cast("long").alias("id"), documents[text_col].alias("text")).mapInArrow(
        encode, "id long, ids binary, used array<long>, uses array<long>").write.option(
        "compression", "zstd").parquet(path)
    stored = documents.sparkSession.read.parquet(path)
    counts = stored.where("used is not null").select(F.explode(F.arrays_zip("used", "uses")).alias("of")).groupBy(
        "of.used").agg(F.sum("of.uses").alias("uses")).collect()
    frequent = sorted(counts, key=lambda row: (-row.uses, row.used))
    return stored.where("ids is not null").select("id", "ids"), np.array([row.used for row in frequent], "<u4")


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts into ``folder``; returns ``file, start``, the ids in all files before each.

    ``end_id`` closes every document. Null texts count as empty. The list is
    stored and names exactly the files that finished tasks wrote.
    """
    spark = documents.sparkSession
    kind = "<u2" if max(load_encoder(tokenizer_file).vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    encoded, id_of = encode_documents(documents, tokenizer_file, end_id, kind, id_col, text_col)
    with open_folder(folder).open_output_stream("ranks.bin") as out:
        out.write(id_of.tobytes())
    rank_of = np.zeros(int(id_of.max(initial=0)) + 1, np.uint32)
    rank_of[id_of] = np.arange(len(id_of))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, total, doc_ids, ids, held = f"{uuid.uuid4().hex}.bin", 0, [], [], 0
        with open_folder(folder).open_output_stream(name) as out:
            for batch in batches:
                for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    ids.append(np.frombuffer(data, kind))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        write_block(out, doc_ids, ids, rank_of)
                        total, doc_ids, ids, held = total + held, [], [], 0
            if ids:
                write_block(out, doc_ids, ids, rank_of)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "ids": [total + held]})

    listing = new_output_dir(spark, "token-files")
    encoded.repartitionByRange("id").sortWithinPartitions("id", "ids").mapInArrow(
        write, "part long, file string, ids long").write.parquet(listing)
    # One row per file.
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    return spark.read.parquet(listing).where("ids > 0").select("file", before.alias("start"))


def _read_files(files: DataFrame, folder: str, columns: Callable[..., list[pa.Array]], schema: str) -> DataFrame:
    """``columns(starts, counts, ids)`` of each block in ``files``, after the document id."""
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(folder)
        with store.open_input_stream("ranks.bin") as source:
            id_of = np.frombuffer(source.read(), "<u4")
        for name, start in ((n.as_py(), s.as_py()) for b in batches for n, s in zip(b.column(0), b.column(1))):
            with store.open_input_stream(name) as source:
                for doc_ids, counts, ids in read_blocks(source, id_of):
                    starts = start + np.cumsum(counts) - counts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NO_ID), *columns(starts, counts, ids)], names)
                    start += len(ids)

    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(read, schema)


def _each(counts: np.ndarray, ids: np.ndarray) -> Iterator[memoryview]:
    """The bytes of each document's ids as little-endian 32-bit numbers."""
    data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(counts)
    return (data[end - 4 * count:end] for end, count in zip(ends.tolist(), counts.tolist()))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``id, start, ids`` of every document in ``files``; ``start`` counts the ids of all before it."""
    def columns(starts: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> list[pa.Array]:
        return [pa.array(starts), pa.array([one.tobytes() for one in _each(counts, ids)], pa.binary())]

    return _read_files(files, folder, columns, "id long, start long, ids binary")


def token_file_report(documents: DataFrame, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the corpus to token files, read them back and describe each document.

    Id, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers). Null ids sort first; rows that share an id are ordered by
    their token ids. An empty table gives no rows.
    """
    folder = new_output_dir(documents.sparkSession, "tokens")
    files = write_token_files(documents, folder, tokenizer_file, end_id, id_col, text_col)

    def columns(starts: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> list[pa.Array]:
        return [pa.array(starts), pa.array(counts), pa.array(map(crc32, _each(counts, ids)), pa.int64())]

    return _read_files(files, folder, columns, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed(
        "id", id_col)
