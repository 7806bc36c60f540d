"""Byte-pair encoding by speculation and verification, and decoding.

Exact byte-pair encoding merges symbols pair by pair. Here, greedy longest matching over
the vocabulary proposes the tokens of many words in one pass. The proposal is the exact
encoding if no merge could have crossed the border between two neighbouring tokens; that
is tested for all neighbours at once, with array operations. Only words that fail are
merged exactly.

Supported are tokenizer files with word ends (``</w>``) that lower-case, drop white space
and have no decoder of their own: decoding then joins token strings with spaces.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ballotsense.llm.library_tokens import MEMO_WORDS, byte_symbols, pack_ids, tokenizer_json, tokenizer_path
from ballotsense.sources.tables import read_table

WORD_END = "</w>"
#: Added to the code point of a word's last symbol, so that one character holds both.
LAST = 0x1000
NEVER = 1 << 40
LONG_WORD = 200
#: Characters of text whose new words are encoded together.
TOGETHER = 4_000_000


class Merges:
    """Vocabulary and merge rules as arrays, and the test of neighbouring tokens."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = max(vocab.values()) + 1
        self.strings = [""] * self.size
        for token, i in vocab.items():
            self.strings[i] = token
        codes = left * self.size + right
        self.rank_of, self.made = {c: rank for rank, c in enumerate(codes.tolist())}, made.tolist()
        order = np.argsort(codes)
        self.rule_code, self.rule_rank = codes[order], order
        self.right_edge = self._edge(made, right)
        self.left_edge = self._edge(made, left)
        # A token may be proposed if merging its own string gives the token back.
        sound = np.ones(self.size, bool)
        torn = self._crossed(left, right, whole=False)
        for a, b, c, bad in zip(left.tolist(), right.tolist(), made.tolist(), torn.tolist()):
            sound[c] = sound[a] and sound[b] and not bad
        self.finder = ahocorasick.Automaton()
        self.symbol_ids = {}
        for token, i in vocab.items():
            ended = token.endswith(WORD_END) and token != WORD_END
            text = token[: -len(WORD_END)] if ended else token
            if ended:
                text = text[:-1] + chr(ord(text[-1]) + LAST)
            if len(text) == 1:
                self.symbol_ids[text] = i
            if sound[i]:
                self.finder.add_word(text, (i, len(text)))
        self.finder.make_automaton()

    def _edge(self, made: np.ndarray, part: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each depth: the part at a token's edge, and the rank of the merge that used it up."""
        child, used = np.full(self.size, -1), np.full(self.size, NEVER)
        child[made], used[made] = part, np.arange(len(made))
        tokens, until = np.arange(self.size), np.full(self.size, NEVER)
        levels = []
        while (tokens >= 0).any():
            levels.append((tokens, until))
            until = np.where(tokens >= 0, used[tokens], -1)
            tokens = np.where(tokens >= 0, child[tokens], -1)
        return levels

    def _crossed(self, a: np.ndarray, b: np.ndarray, whole: bool = True) -> np.ndarray:
        """Whether exact merging would join parts of tokens ``a`` and ``b`` across their border.

        That happens if a rule joins an edge part of each before either is used up inside
        its token. Of equal merges the leftmost comes first. Without ``whole``, the rule
        that joins the two whole tokens does not count.
        """
        crossed = np.zeros(len(a), bool)
        for i, (right_part, right_until) in enumerate(self.right_edge):
            x, x_until = right_part[a], right_until[a]
            rows = np.flatnonzero((x >= 0) & ~crossed)
            if not len(rows):
                break
            for j, (left_part, left_until) in enumerate(self.left_edge):
                y = left_part[b[rows]]
                rows = rows[y >= 0]
                if not len(rows):
                    break
                if not (whole or i or j):
                    continue
                code = x[rows] * self.size + left_part[b[rows]]
                at = np.minimum(np.searchsorted(self.rule_code, code), len(self.rule_code) - 1)
                rank = np.where(self.rule_code[at] == code, self.rule_rank[at], NEVER)
                crossed[rows] |= (rank < x_until[rows]) & (rank <= left_until[b[rows]]) & (rank < NEVER)
        return crossed

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours may stand as it is; equal pairs are tested once."""
        codes, back = np.unique(a * self.size + b, return_inverse=True)
        return ~self._crossed(codes // self.size, codes % self.size)[back]

    def merge_exactly(self, word: str) -> list[int]:
        """Ids of one word by applying the best-ranked rule, leftmost first, until none applies."""
        ids, size, rank_of, made = [self.symbol_ids[c] for c in word], self.size, self.rank_of, self.made
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        ranks = [rank_of.get(a * size + b, NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            i = ranks.index(rank)
            ids[i] = made[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of.get(ids[i - 1] * size + ids[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank_of.get(ids[i] * size + ids[i + 1], NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, whose time grows little faster than the word."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rank_at = lambda i: self.rank_of.get(ids[i] * self.size + ids[after[i]], NEVER)
        heap = [(r, i) for i in range(len(ids) - 1) if (r := rank_at(i)) < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or after[i] < 0 or rank_at(i) != rank:
                continue  # one of the two has been merged since
            gone = after[i]
            ids[i], ids[gone], after[i] = self.made[rank], -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and after[j] >= 0 and (r := rank_at(j)) < NEVER:
                    heapq.heappush(heap, (r, j))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a word's last character is shifted by ``LAST``."""
        found = [(end, i, n) for end, (i, n) in self.finder.iter_long("".join(words))]
        if not found:
            return [[] for _ in words]
        end, ids, size = np.array(found, np.int64).T
        borders = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        word = np.searchsorted(borders, end, side="right")
        covered = np.bincount(word, size, len(words))
        failed = covered != np.diff(borders, prepend=0)
        inner = np.flatnonzero(word[1:] == word[:-1])
        failed[word[inner][~self.fits(ids[inner], ids[inner + 1])]] = True
        cuts = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        listed = ids.tolist()
        return [self.merge_exactly(w) if bad else listed[a:b] for w, bad, a, b in zip(words, failed.tolist(), cuts, cuts[1:])]


class Encoder:
    """Encodes and decodes whole texts by a tokenizer file; words are encoded once and remembered."""

    def __init__(self, source: str):
        spec = json.loads(source)
        if spec["decoder"] is not None or spec["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError("the tokenizer needs word ends and no decoder")
        self.merges = Merges(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.split_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.strings = [s.encode() for s in self.merges.strings]
        self.strings += [b""] * (max(self.special.values()) + 1 - len(self.strings))
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.memo: dict[str, bytes] = {}

    def _parts(self, chunk: str) -> list[str | int]:
        """Words of a piece of text without white space at its cuts; special tokens as their ids."""
        if "<" in chunk:
            pieces = self.split_special.split(chunk)
            if len(pieces) > 1:
                return [x for p in pieces for x in ([self.special[p]] if p in self.special else self._parts(p))]
        # Lower-casing goes character by character: a final sigma is an ordinary one.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = [text] if text.isascii() and text.isalpha() and text else self.split_words.findall(text)
        out = []
        for w in words:
            w = w.encode().decode("latin-1").translate(self.symbols)
            out.append(w[:-1] + chr(ord(w[-1]) + LAST))
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode new pieces of text together."""
        parts = {c: self._parts(c) for c in chunks}
        words = list({w for p in parts.values() for w in p if isinstance(w, str)})
        ids = dict(zip(words, self.merges.encode_words(words)))
        for chunk, p in parts.items():
            self.memo[chunk] = pack_ids([i for w in p for i in (ids[w] if isinstance(w, str) else [w])])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        ends = np.cumsum([len(t) for t in texts]) // TOGETHER
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
            chunks = [texts[i].replace("\n", " ").split(" ") for i in group]
            if len(self.memo) > MEMO_WORDS:
                self.memo.clear()
            self.learn(set().union(*chunks) - self.memo.keys())
            for c in chunks:
                yield b"".join(map(self.memo.__getitem__, c))

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of ``ids``: token strings joined by spaces."""
        return b" ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _coded(source: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(source)
        for batch in batches:
            sizes, ids, decoded = [], [], []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for packed in encoder.encode(texts):
                text = encoder.decode(packed)
                sizes.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest() if digest else np.frombuffer(packed, "<u4").astype(np.int64))
                decoded.append(hashlib.sha256(text).hexdigest() if digest else text.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.string() if digest else pa.list_(pa.int64())), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])
    return run


def encode_decode(docs: DataFrame, tokenizer: str, digest: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every whole text; with ``digest``, SHA-256 of both.

    Null text counts as empty, without ids. Columns other than ``doc_id`` and ``text`` are
    ignored. Nothing is shuffled.
    """
    ids = "string" if digest else "array<long>"
    return docs.select("doc_id", "text").mapInArrow(
        _coded(tokenizer_json(tokenizer), digest), f"doc_id long, n_tokens long, ids {ids}, decoded string")


def encoded_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; return token counts and digests of ids and texts."""
    docs = read_table(spark, folder, "documents")
    return (encode_decode(docs, tokenizer_path("word_bpe_49k.json"), digest=True)
            .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"}))
