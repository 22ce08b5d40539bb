"""Column → Column functions (scalar expressions)."""

from cityvoice.functions.labels import decode_labels, keyword_logits, threshold_labels
from cityvoice.functions.literals import parse_list_literal
from cityvoice.functions.parsing import (
    coord_part,
    fill_placeholder,
    parse_coords,
    parse_grouped_number,
    parse_label_set,
    parse_wall_clock,
    strip_admin_word,
)

__all__ = [
    "coord_part",
    "decode_labels",
    "fill_placeholder",
    "keyword_logits",
    "parse_coords",
    "parse_grouped_number",
    "parse_label_set",
    "parse_list_literal",
    "parse_wall_clock",
    "strip_admin_word",
    "threshold_labels",
]
