"""Token ids of whole texts by the ``tokenizers`` library, encoded once per distinct word.

A pre-tokenizer never joins text across certain white space, so a text may be cut there
and its words encoded alone. Each Python process keeps a bounded memo of words it has seen; only
new words reach the library. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache
from string import punctuation

MEMO_WORDS = 1_000_000
#: Texts with these are not put in lower case beforehand: special tokens, and letters whose
#: lower case depends on their neighbours.
CASE_MATTERS = ("<|", "Σ", "İ")
WHITE_RUN = re.compile(r"\s\s")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def tokenizer_json(path: str) -> str:
    """The tokenizer file's text, read on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> dict[int, int]:
    """Byte-level BPE's printable stand-ins: bytes without a visible character move up to 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in visible)}


class WordMemo(dict):
    """word -> its ids as little-endian unsigned 32-bit integers; unknown words are encoded.

    ``prefix`` is text that precedes every word in its place (a space, or nothing).
    A plain word's BPE runs directly on the library's model, and up to four marks after it
    are a token run of their own; anything else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer, prefix: str = "", lower: bool = False):
        super().__init__()
        self.tokenizer, self.model, self.prefix, self.lower = tokenizer, tokenizer.model, prefix, lower
        self.symbols = byte_symbols()
        self.mark = prefix.translate(self.symbols)
        self.ends: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        if word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            plain = word.lower() if self.lower and word.isascii() else word
            if self.lower and plain != plain.lower():
                ids = self.whole(self.prefix + word)
            elif plain != word:
                ids = self[plain]
            else:
                text = self.mark + (word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols))
                ids = pack_ids([t.id for t in self.model.tokenize(text)])
        else:
            core = word.rstrip(punctuation)
            end = word[len(core) :]
            # Composed and in lower case, a letter may end in a combining mark, which joins the marks after it.
            if end and len(end) <= 4 and core.isalpha() and (
                    core.isascii() or not self.lower or unicodedata.normalize("NFC", core).lower().isalpha()):
                if end not in self.ends:
                    self.ends[end] = self.whole(end)
                ids = self[core] + self.ends[end]
            else:
                ids = self.whole(self.prefix + word)
        self[word] = ids
        return ids


def pack_ids(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class SpacelessEncoder:
    """For tokenizers that lower-case and drop white space: any space or line break is a cut."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.memo = WordMemo(tokenizer, lower=True)
        self.memo[""] = b""

    def __call__(self, text: str) -> bytes:
        memo = self.memo
        if "" not in memo:
            memo[""] = b""
        if not any(x in text for x in CASE_MATTERS) and unicodedata.is_normalized("NFC", text):
            text = text.lower()
        return b"".join(map(memo.__getitem__, text.replace("\n", " ").split(" ")))


class SpacedEncoder:
    """For byte-level tokenizers whose words carry the space before them.

    Single spaces and line breaks are cuts. A text with a run of white space, whose ids
    depend on the whole run, is encoded in one piece.
    """

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.first, self.next = WordMemo(tokenizer), WordMemo(tokenizer, prefix=" ")
        self.line_break = self.first.whole("\n")

    def __call__(self, text: str) -> bytes:
        if WHITE_RUN.search(text):
            return self.first.whole(text)
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append((self.first[first] if first else b"") + b"".join(map(self.next.__getitem__, rest)))
        return self.line_break.join(lines)


@lru_cache(maxsize=1)
def spaceless_encoder(source: str) -> SpacelessEncoder:
    """One encoder for all tasks of a Python process, so that later tasks know the words of earlier ones."""
    return SpacelessEncoder(source)
