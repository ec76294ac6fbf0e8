"""Column expressions shared by the operators: keys, dates, numbers and labels."""

from pricevault.functions.dates import parse_day
from pricevault.functions.keys import hash_key
from pricevault.functions.labels import METAL_LABELS, METAL_NAMES, lookup_label, metal_name
from pricevault.functions.numbers import DECIMAL, comma_decimal, lenient_decimal, lenient_int

__all__ = [
    "DECIMAL",
    "METAL_LABELS",
    "METAL_NAMES",
    "comma_decimal",
    "hash_key",
    "lenient_decimal",
    "lenient_int",
    "lookup_label",
    "metal_name",
    "parse_day",
]
