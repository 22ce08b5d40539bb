"""Column expressions that turn raw export text into typed values.

Every function here returns a native Spark ``Column``: the work stays inside
whole-stage code generation and bad input becomes NULL instead of failing the
job (``try_cast`` and ``get`` rather than ``cast`` and ``[]``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityvoice.functions._util import as_col

# Shape of a wall-clock time once a trailing UTC offset is removed.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# A decimal number, perhaps with an exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Placeholder texts that a gazetteer cell uses for "no value".
PLACEHOLDER_TEXTS = ["[]", "", "na", "NA", "-", "NaN"]

# Shown instead of a missing landmark list ("none").
NONE_TEXT = "ไม่มี"

# First grouped number in a text: digits with comma thousands separators and an
# optional decimal part.
GROUPED_NUMBER_PATTERN = r"(\d[\d,]*(\.\d+)?)"


def parse_wall_clock(col) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff][+HH]`` → ``timestamp_ntz``.

    A trailing ``+HH`` offset is discarded, not applied, so the value is the
    local wall-clock time whatever the session time zone. Any other text gives
    NULL.
    """
    c = as_col(col)
    bare = F.regexp_replace(c, r"\+\d{2}\z", "")
    return F.when(bare.rlike(WALL_CLOCK_PATTERN), bare.try_cast("timestamp_ntz"))


def parse_number(col) -> Column:
    """A plain decimal number as double, outer spaces ignored; any other text gives NULL."""
    text = F.trim(as_col(col))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def coord_part(col, index: int) -> Column:
    """The ``index``-th comma-separated part of a coordinate text, as double."""
    return parse_number(F.get(F.split(as_col(col), ","), index))


def parse_coords(col) -> tuple[Column, Column]:
    """``"lon,lat"`` → ``(longitude, latitude)`` doubles.

    Longitude comes first. Outer spaces around each part are ignored and a part
    that is missing or not a number gives NULL.
    """
    return coord_part(col, 0), coord_part(col, 1)


def parse_label_set(col) -> Column:
    """``"{a, b,,a}"`` → ``["a", "b", "a"]``.

    Takes the text between the first ``{`` and the last ``}`` (none gives an
    empty array), splits on commas, trims spaces and drops empty items. Order
    and repeats are kept; NULL stays NULL.
    """
    c = as_col(col)
    inner = F.regexp_extract(c, r"(?s)\{(.*)\}", 1)
    items = F.transform(F.split(inner, ","), lambda x: F.trim(x))
    parsed = F.filter(items, lambda x: x != F.lit(""))
    return F.when(c.isNotNull(), parsed)


def strip_admin_word(col, word: str) -> Column:
    """Remove every occurrence of ``word`` (a literal), then outer whitespace."""
    return F.trim(F.replace(as_col(col), F.lit(word), F.lit("")))


def fill_placeholder(col, fill: str = NONE_TEXT) -> Column:
    """NULL, or a value whose stripped text is a placeholder, becomes ``fill``.

    Other values pass through unchanged, including their outer whitespace.
    """
    c = as_col(col)
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(c.isNull() | stripped.isin(PLACEHOLDER_TEXTS), F.lit(fill)).otherwise(c)


def parse_grouped_number(col, as_type: str = "double") -> Column:
    """First number in a text with thousands separators removed; NULL if none.

    ``"1,105.94"`` gives 1105.94 and ``" - "`` gives NULL.
    """
    c = as_col(col)
    found = F.regexp_extract(c, GROUPED_NUMBER_PATTERN, 1)
    digits = F.replace(found, F.lit(","), F.lit(""))
    return F.when(found != F.lit(""), digits.try_cast(as_type))
