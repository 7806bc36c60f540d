"""Token files: ids of a corpus in a canonical, length-limited Huffman code.

Ids are counted over the whole corpus, which gives one code for the whole file. A
document is a run of blocks of ``BLOCK`` ids; the bit offset of every block is kept, so
blocks decode independently of each other. The decoder looks up ``LIMIT`` bits at a time
in a table and advances all blocks of a batch together.

Layout under the file's folder, written in ascending document order::

    code/      token_id, bits             code lengths, from which the code follows
    documents/ doc_id, n_tokens, part, part_start, offsets, payload

``part_start`` counts the ids before the document within its part file; the reader adds
the ids of earlier parts. Null text is an empty document; an empty table gives an empty
file. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotsense.llm.library_tokens import spaceless_encoder, tokenizer_json, tokenizer_path
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

BLOCK = 1024
LIMIT = 16
DECODE_AT_ONCE = 2_000_000


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive ``counts`` (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    lengths = np.zeros(n, np.int64)
    if n < 2:
        return lengths + 1
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    packages, is_leaf = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < n)
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * n - 2
    for level in reversed(is_leaf):
        used = int(level[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), each the previous one plus one, extended with zeros."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    top = int(lengths.max(initial=1))
    steps = 1 << (top - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order])
    return codes


class Code:
    """Encoder and decoder tables made from token ids and their code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.argsort(ids)
        ids, lengths = ids[order], lengths[order]
        codes = canonical_codes(lengths)
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.code[ids], self.length[ids] = codes, lengths
        self.symbol_at, self.length_at = np.zeros(1 << LIMIT, np.uint32), np.ones(1 << LIMIT, np.int64)
        by_code = np.lexsort((ids, lengths))
        spans = 1 << (LIMIT - lengths[by_code])
        self.symbol_at[: spans.sum()] = np.repeat(ids[by_code], spans)
        self.length_at[: spans.sum()] = np.repeat(lengths[by_code], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the bit offset of every block."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        length = self.length[ids]
        ends = np.cumsum(length)
        begins = ends - length
        # Each code lies in one or two neighbouring 32-bit words; codes never overlap, so
        # adding them up (exactly, below 2**53) sets their bits.
        placed = self.code[ids] << (np.uint64(64) - (begins & np.uint64(31)) - length)
        word = (begins >> np.uint64(5)).astype(np.int64)
        size = int(word[-1]) + 2
        words = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), size)
        words += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], begins[::BLOCK].astype(np.int64)

    def decode(self, stream: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of blocks that begin at bit ``offsets`` of ``stream`` and hold ``sizes`` ids."""
        raw = np.frombuffer(stream + b"\0\0\0", np.uint8).astype(np.uint32)
        window = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        order = np.argsort(-sizes, kind="stable")
        at, waiting = offsets[order], -sizes[order]
        out = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.uint32)
        for step in range(len(out)):
            live = int(np.searchsorted(waiting, -step, side="left"))  # blocks with more ids
            at = at[:live]
            bits = window[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & (1 << LIMIT) - 1
            out[step, :live] = self.symbol_at[bits]
            at = at + self.length_at[bits]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return out.T[back][np.arange(len(out)) < sizes[:, None]]


def _tokenized(source: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = spaceless_encoder(source), end_id.to_bytes(4, "little")
        for batch in batches:
            ids = [np.frombuffer(encode(t or "") + end, "<u4").astype("<u2").tobytes()
                   for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2")
        total += np.bincount(ids, minlength=1 << 16)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token_id", "n"])


def _packed(ids: np.ndarray, lengths: np.ndarray):
    """Encodes documents, with the part's number and the ids before each within its part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = Code(ids, lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("ids")]
            packed = [code.encode(t) for t in tokens]
            n = np.array([len(t) for t in tokens], np.int64)
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array([o for _, o in packed], pa.list_(pa.int64())),
                 pa.array([p for p, _ in packed], pa.binary()), pa.array(np.full(len(n), part, np.int32)), pa.array(starts)],
                ["doc_id", "n_tokens", "offsets", "payload", "part", "part_start"])
    return run


def write_token_file(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, end it with ``end_id`` and write the token file at ``path``.

    The tokenizer must lower-case and drop white space, and its ids must fit in 16 bits.
    Ids are kept once in the shared working folder between counting and coding.
    """
    scratch = run_dir(spark, "token_ids")
    (docs.select("doc_id", "text").mapInArrow(_tokenized(tokenizer_json(tokenizer), end_id), "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(scratch))
    tokens = spark.read.parquet(scratch)
    # At most one row per entry of the vocabulary reaches the driver.
    counts = (tokens.select("ids").mapInArrow(_counted, "token_id long, n long")
              .groupBy("token_id").agg(F.sum("n").alias("n")).orderBy("token_id").toPandas())
    ids, lengths = counts["token_id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(
        [(int(i), int(b)) for i, b in zip(ids, lengths)], "token_id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_packed(ids, lengths), "doc_id long, n_tokens long, offsets array<long>, payload binary, part int, part_start long")
     .write.option("compression", "uncompressed").parquet(f"{path}/documents"))


def _unpacked(ids: np.ndarray, lengths: np.ndarray, digest: bool):
    def groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Row ranges of about ``DECODE_AT_ONCE`` ids."""
        ends = np.cumsum(batch.column("n_tokens").to_numpy())
        low = 0
        while low < len(ends):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + DECODE_AT_ONCE, side="right")))
            yield low, high
            low = high

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for whole in batches:
            for low, high in groups(whole):
                batch = whole.slice(low, high - low)
                n = batch.column("n_tokens").to_numpy()
                payloads = batch.column("payload").to_pylist()
                bytes_before = np.cumsum([0, *map(len, payloads)])[:-1]
                blocks = -(-n // BLOCK)
                offsets = np.concatenate(
                    [np.asarray(o, np.int64) + 8 * b for o, b in zip(batch.column("offsets").to_pylist(), bytes_before)])
                sizes = np.full(len(offsets), BLOCK)
                last = np.cumsum(blocks) - 1
                sizes[last[n > 0]] = (n - (blocks - 1) * BLOCK)[n > 0]
                tokens = code.decode(b"".join(payloads), offsets, sizes).astype("<u4", copy=False)
                ends = np.cumsum(n)
                found = [tokens[e - k : e] for e, k in zip(ends, n)]
                value = (pa.array([zlib.crc32(t) for t in found], pa.int64()) if digest
                         else pa.array(found, pa.list_(pa.uint32())).cast(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "part", "part_start", "n_tokens")), value],
                    ["doc_id", "part", "part_start", "n_tokens", "value"])
    return run


def read_token_file(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token file; with ``digest``, ids_crc32 instead of ids.

    ``start`` is the number of ids of all documents before this one.
    """
    # At most one row per entry of the vocabulary.
    code = spark.read.parquet(f"{path}/code").toPandas()
    stored = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part file.
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    kind, name = ("long", "ids_crc32") if digest else ("array<long>", "ids")
    run = _unpacked(code["token_id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64), digest)
    return (stored.mapInArrow(run, f"doc_id long, part int, part_start long, n_tokens long, value {kind}")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", F.col("value").alias(name)))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and return each document's place, size and checksum."""
    path = run_dir(spark, "token_file")
    write_token_file(spark, read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_file(spark, path, digest=True)
