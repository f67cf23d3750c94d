"""Column expressions shared by the operators."""

from vinoscope.functions.columns import (
    is_missing,
    is_valid_number,
    any_missing,
    round_cents,
    rows_from_structs,
)

__all__ = ["is_missing", "is_valid_number", "any_missing", "round_cents", "rows_from_structs"]
