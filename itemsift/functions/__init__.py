"""Scalar column expressions shared by the operators."""

from itemsift.functions.text import (
    comma_fields,
    double_text,
    field_count,
    holds_any,
    integer_or_null,
    is_blank,
    number_or_null,
    parent_dir,
    strip_trailing_commas,
)
from itemsift.functions.weights import DEFAULT_WEIGHTS, weight_of

__all__ = [
    "DEFAULT_WEIGHTS",
    "comma_fields",
    "double_text",
    "field_count",
    "holds_any",
    "integer_or_null",
    "is_blank",
    "number_or_null",
    "parent_dir",
    "strip_trailing_commas",
    "weight_of",
]
