"""Column-level helpers that extend Spark's built-in functions."""

from quarry.functions.expressions import (
    ratio, integer_percent, round_half_up, round_half_even, case_label, bucket_ranges,
    month_name, add_days_rounded, null_safe_join_condition, RUSSIAN_MONTHS,
)
from quarry.functions.stats import normal_cdf, normal_sf, t_cdf, t_sf, chi2_sf_1df

__all__ = [
    "ratio", "integer_percent", "round_half_up", "round_half_even", "case_label", "bucket_ranges",
    "month_name", "add_days_rounded", "null_safe_join_condition", "RUSSIAN_MONTHS",
    "normal_cdf", "normal_sf", "t_cdf", "t_sf", "chi2_sf_1df",
]
