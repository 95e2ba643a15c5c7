"""Column expressions. Every function returns a native Spark ``Column``; none is a Python UDF
unless its name says so."""

from microlake.functions.codes import (
    bucket_labels,
    count_equal,
    decode_codes,
    flag_indicator,
    sum_nullsafe,
)
from microlake.functions.dates import parse_compact_date
from microlake.functions.keys import struct_key, struct_text, surrogate_key
from microlake.functions.numbers import digits_to_int, plain_decimal
from microlake.functions.scoring import answer_match_count
from microlake.functions.text import fold_accents, fold_accents_exact

__all__ = [
    "answer_match_count",
    "bucket_labels",
    "count_equal",
    "decode_codes",
    "digits_to_int",
    "flag_indicator",
    "fold_accents",
    "fold_accents_exact",
    "parse_compact_date",
    "plain_decimal",
    "struct_key",
    "struct_text",
    "sum_nullsafe",
    "surrogate_key",
]
