"""Restore list columns that were saved as Python list literals in text.

``['a', "b's"]`` is valid Python but not valid JSON (single quotes, Python
escapes), so ``from_json`` cannot read it. The parse runs in an Arrow-batched
pandas UDF with ``ast.literal_eval``, a small per-value helper.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityvoice.functions._util import as_col


def literal_string_list(text):
    """Python list literal of strings → list of str; anything else → None."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return value
    return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _parse_list_literal(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None or t is pd.NA else literal_string_list(t))


def parse_list_literal(col) -> Column:
    """Text holding a Python list of string literals → ``array<string>``.

    Single or double quotes and Python's backslash escapes are honoured, order
    and repeats kept; ``[]`` gives an empty array; NULL or any other text gives
    NULL.
    """
    return _parse_list_literal(as_col(col))
