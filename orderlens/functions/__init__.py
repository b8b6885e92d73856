"""Column expressions: date arithmetic, binning, rounding and labels.

Each function returns a Spark ``Column`` built from native SQL functions, so
it runs inside whole-stage code generation with no Python per row.
"""

from orderlens.functions.dates import (
    floored_days, elapsed_hours, late_flag, month_bucket, month_start, month_of_year,
    weekday_monday0, seconds_since_midnight, ntz_micros,
)
from orderlens.functions.numeric import (
    round_half_even, fixed_bins, equal_width_bin_right, equal_width_bin_left, item_value,
    safe_ratio, DELIVERY_EDGES, DELIVERY_LABELS,
)
from orderlens.functions.labels import rfm_code, segment_rule, churn_rule, state_label

__all__ = [
    "floored_days", "elapsed_hours", "late_flag", "month_bucket", "month_start",
    "month_of_year", "weekday_monday0", "seconds_since_midnight", "ntz_micros", "round_half_even",
    "fixed_bins", "equal_width_bin_right", "equal_width_bin_left", "item_value", "safe_ratio",
    "DELIVERY_EDGES", "DELIVERY_LABELS", "rfm_code", "segment_rule", "churn_rule", "state_label",
]
