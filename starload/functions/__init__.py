"""Column expressions: text cleaning, parsing and member folding."""

from starload.functions.parse import parse_date, parse_id, parse_measure, parse_number
from starload.functions.text import clean_text, fold, is_missing, null_if_missing, strip_outer

__all__ = [
    "clean_text", "fold", "is_missing", "null_if_missing", "strip_outer",
    "parse_date", "parse_id", "parse_measure", "parse_number",
]
