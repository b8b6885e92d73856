"""Default parameters of the analytics jobs, kept in one frozen record."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Thresholds and seeds shared by the jobs.

    churn_days, churn_max_orders: a person is churned when their recency is
        above ``churn_days`` and they placed at most ``churn_max_orders`` orders.
    seed, test_share: reproducible hold-out split.
    repeat_horizons: observation windows of the repeat-purchase labels.
    top_categories: categories kept before the rest collapse into ``other``.
    rows_per_bucket: target rows per task in bucketed global ranks; only the
        bucket count depends on it, never a result.
    """

    churn_days: int = 180
    churn_max_orders: int = 2
    seed: int = 42
    test_share: float = 0.2
    repeat_horizons: tuple[int, ...] = (90, 180)
    top_categories: int = 10
    probability_threshold: float = 0.5
    rows_per_bucket: int = 2_000_000
    churn_features: tuple[str, ...] = ("Recency", "Frequency", "Monetary")
    segments: tuple[str, ...] = field(
        default=(
            "Champions",
            "Loyal Customers",
            "Potential Loyalists",
            "Need Attention",
            "At Risk",
            "Lost Customers",
        )
    )


DEFAULTS = Settings()
