"""Column expressions and fixed vocabularies."""

from clickrank.functions.columns import (
    argmax_label,
    blank_to_null,
    col_of,
    event_order,
    fill_text,
    is_finite,
    kept_in_range,
    label_array,
    literal_map,
    nan_to_null,
    ndcg_gain,
    ranked_labels,
    right_closed_bucket,
    round_half_up,
    seconds_between,
    stable_hash_key,
    stable_hash_unit,
    strict_date,
    strip_ws,
    top_k_structs,
    true_rank,
    weekday_monday0,
)
from clickrank.functions.vocab import LABELS

__all__ = [
    "LABELS",
    "argmax_label",
    "blank_to_null",
    "col_of",
    "event_order",
    "fill_text",
    "is_finite",
    "kept_in_range",
    "label_array",
    "literal_map",
    "nan_to_null",
    "ndcg_gain",
    "ranked_labels",
    "right_closed_bucket",
    "round_half_up",
    "seconds_between",
    "stable_hash_key",
    "stable_hash_unit",
    "strict_date",
    "strip_ws",
    "top_k_structs",
    "true_rank",
    "weekday_monday0",
]
