"""Column expressions used by the operators."""

from keyedjobs.functions.text import (
    SEPARATOR_CHARS,
    code_points,
    comma_fields,
    comma_pieces,
    field_at,
    fold_term,
    n_code_points,
    signature,
    tokens,
)

__all__ = [
    "SEPARATOR_CHARS",
    "code_points",
    "comma_fields",
    "comma_pieces",
    "field_at",
    "fold_term",
    "n_code_points",
    "signature",
    "tokens",
]
