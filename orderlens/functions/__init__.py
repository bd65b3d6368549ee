"""Column expressions: exact rounding, shares, scores, segment rules, bins."""

from orderlens.functions.columns import (
    DELAY_BUCKETS,
    SEGMENTS,
    count_at_most,
    delay_bucket_label,
    delay_bucket_order,
    frequency_score,
    literal_bin,
    pct,
    quarter_label,
    quarter_start,
    ratio,
    round_half_up_ratio,
    segment_label,
    segment_order,
)

__all__ = [
    "DELAY_BUCKETS",
    "SEGMENTS",
    "count_at_most",
    "delay_bucket_label",
    "delay_bucket_order",
    "frequency_score",
    "literal_bin",
    "pct",
    "quarter_label",
    "quarter_start",
    "ratio",
    "round_half_up_ratio",
    "segment_label",
    "segment_order",
]
