"""Column expressions shared by the operators (all JVM-side built-ins)."""

from flickpick.functions.columns import (
    SCORE_DECIMALS,
    epoch_to_instant,
    file_order,
    holdout_hash_parts,
    is_valid_rating,
    score_key,
    tie_ordered_desc,
)

__all__ = [
    "SCORE_DECIMALS",
    "epoch_to_instant",
    "file_order",
    "holdout_hash_parts",
    "is_valid_rating",
    "score_key",
    "tie_ordered_desc",
]
