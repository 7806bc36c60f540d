"""Packing of tokenized documents into training sequences of a fixed size.

Documents longer than a sequence are cut into full pieces; every other piece stays whole.
Pieces are packed by bounded-space best fit: each one goes into the open sequence with
the least free space that still holds it. Open sequences are found through a bitset keyed
by free space; when too many are open, the fullest closes first.

Null text is an empty document (its end id alone); an empty table gives no pieces. Input
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ballotsense.llm.library_tokens import SpacedEncoder, tokenizer_json, tokenizer_path
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

SEQUENCE = 2048
PIECES_PER_TASK = 100_000
#: More than a task has pieces: they come longest first, and every long one waits for short ones.
OPEN_SEQUENCES = 131_072
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Places lengths one by one into sequences of ``size`` tokens, ``most_open`` open at a time."""

    def __init__(self, size: int = SEQUENCE, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit f is set while an open sequence has f free tokens
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        if left := free - length:
            if self.open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.by_free[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return sequence


def _cut(source: str, end_id: int, size: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = SpacedEncoder(source), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                first = (len(ids) // 4 - 1) % size + 1  # the rest of the document fills whole sequences
                cuts = [0, *range(4 * first, len(ids) + 1, 4 * size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a // 4, (b - a) // 4, zlib.crc32(ids[a:b]), ids[a:b] if keep_ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if columns:
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                used = len(names) - (not keep_ids)
                yield pa.RecordBatch.from_arrays(columns[:used], names[:used])
    return run


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = SEQUENCE,
                  keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens of every whole text, each text ended by ``end_id``.

    Only a document's first piece may be shorter than ``size``. With ``keep_ids`` the
    token ids come along, as little-endian unsigned 32-bit integers.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_json(tokenizer), end_id, size, keep_ids), PIECE + ", ids binary" * keep_ids)


def _placed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = BestFit(size), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + base), pa.array(places[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"])
    return run


def pack_pieces(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (rows as of :func:`cut_documents`).

    Every task packs its own share, longest pieces first. Shares are large, so that the
    few sequences left unfilled at the end of each do not matter.
    """
    path = run_dir(spark, "pieces")
    pieces.write.parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    tasks = 1 + stored.count() // PIECES_PER_TASK
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
    return (stored.repartition(tasks, "doc_id", "piece")
            .sortWithinPartitions(stored["length"].desc(), "doc_id", "piece")
            .mapInArrow(_placed(size), f"{columns}, sequence_id long, offset long"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_pieces(spark, cut_documents(docs, tokenizer_path("byte_bpe_50k.json")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
