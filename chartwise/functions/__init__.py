"""Column expressions built only from Spark's built-in functions."""

from chartwise.functions.text import drop_final_cr, remove_quotes, trim_control
from chartwise.functions.numbers import is_number, parse_number, parse_integer
from chartwise.functions.records import split_record
from chartwise.functions.formatting import double_text, profile_sentence

__all__ = [
    "drop_final_cr", "remove_quotes", "trim_control", "is_number", "parse_number",
    "parse_integer", "split_record", "double_text", "profile_sentence",
]
