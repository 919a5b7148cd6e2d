"""Column expressions used by the operators: codes, label text rules, dates, weights."""

from crosswave.functions.codes import canonical_code, code_number, level_order, nan_to_null, number_text
from crosswave.functions.fieldwork import fieldwork_columns
from crosswave.functions.text import canonicalize, slugify

__all__ = [
    "canonical_code",
    "canonicalize",
    "code_number",
    "fieldwork_columns",
    "level_order",
    "nan_to_null",
    "number_text",
    "slugify",
]
