"""Counts of chosen words in whole texts.

A word is a longest run of digits, Latin letters A to Z and characters beyond ASCII; only
A-Z are lower-cased. Words are UTF-8 bytes throughout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
PLAIN = bytes.maketrans((SEPARATORS + ascii_uppercase).encode(), (" " * len(SEPARATORS) + ascii_lowercase).encode())
SLICE = 1 << 20


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, about a megabyte of text at a time."""
    data, low = (text or "").encode().translate(PLAIN), 0
    while low < len(data):
        high = data.find(b" ", low + SLICE)
        high = len(data) if high < 0 else high
        yield data[low:high].split()
        low = high


def count_words(spark: SparkSession, texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_words, words, counts) of each row of (doc_id, text).

    ``n_words`` counts all words; ``words`` holds the numbers of those in ``numbers`` that
    occur, ``counts`` how often each does. Null and empty texts have no words.
    """
    shared = spark.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            totals, ends, words, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found: Counter = Counter()
                for some in word_lists(text):
                    found.update(map(number, some))
                totals.append(found.total())
                found.pop(None, None)
                words.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(words))
            ends = pa.array(np.array(ends, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(words, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                ["doc_id", "n_words", "words", "counts"])

    return texts.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, words array<int>, counts array<long>")
