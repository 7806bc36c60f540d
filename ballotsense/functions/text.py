"""Column expressions for text: all JVM-side, so they stay inside whole-stage codegen
or the JVM's higher-order-function evaluator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a word token. Apostrophe, % and = are kept.
TOKEN_TRIM_CHARS = "#?:\"*&|~!@$-_+/\\[]{};^<>`(),."

_TRIM_CLASS = "[" + "".join("\\" + c for c in TOKEN_TRIM_CHARS) + "]"

WHITESPACE = r"[ \t\n\x0B\f\r]"


def collapse_runs(text: Column) -> Column:
    """Replace each run of two or more identical characters by one (case-sensitive)."""
    return F.regexp_replace(text, r"(?s)(.)\1+", "$1")


def split_on_whitespace_runs(text: Column) -> Column:
    """Pieces between runs of white space; no empty pieces."""
    return F.filter(F.split(text, r"\s+", -1), lambda p: p != "")


def join_words(words: Column) -> Column:
    return F.array_join(words, " ")


def trim_token(token: Column) -> Column:
    """Strip the punctuation set from both ends of a token."""
    return F.regexp_replace(token, f"^{_TRIM_CLASS}+|{_TRIM_CLASS}+$", "")


def word_tokens(text: Column, allow_digits: bool = False) -> Column:
    """Letter-led (or digit-led with ``allow_digits``) pieces, trimmed, runs collapsed."""
    lead = "^[A-Za-z0-9]" if allow_digits else "^[A-Za-z]"
    pieces = F.filter(split_on_whitespace_runs(text), lambda p: p.rlike(lead))
    cleaned = F.transform(pieces, lambda p: collapse_runs(trim_token(p)))
    return F.filter(cleaned, lambda t: t != "")


def letter_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def strip_noise(text: Column) -> Column:
    """Lower-case; drop links and @mentions; non-letters to spaces; drop 1-letter words."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"https?://\S*", "")
    t = F.regexp_replace(t, r"@[a-z0-9_]+", "")
    t = F.regexp_replace(t, r"\P{L}", " ")
    words = F.filter(split_on_whitespace_runs(t), lambda w: F.length(w) > 1)
    return join_words(words)
