"""Arrow-batched UDF for Porter stems, which Spark has no built-in for.

It works on a document's whole token array and memoises per batch, so a repeated term
is processed once per batch; no shuffle is needed and it also runs on streams.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import porter
from .porter import stem

try:
    from pyspark import cloudpickle

    # Ship these helpers inside the UDF payload, so Python workers need no installed copy
    # of this package (a cluster still works when it is also shipped as a py-file).
    for _module in (porter, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(_module)
except (ImportError, AttributeError, ValueError):
    pass


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_tokens(tokens: pd.Series) -> pd.Series:
    memo: dict[str, str] = {}

    def one(seq):
        if seq is None:
            return None
        out = []
        for t in seq:
            s = memo.get(t)
            if s is None:
                s = memo[t] = stem(t)
            out.append(s)
        return out

    return tokens.map(one)


def stem_tokens(tokens: Column) -> Column:
    """Porter stem of every token of an array column."""
    return _stem_tokens(tokens)
