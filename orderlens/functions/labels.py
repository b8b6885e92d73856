"""Label expressions: RFM code, segment names, churn rule, state display names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The three scores as one text code, such as ``545``."""
    return F.concat(_col(r).cast("string"), _col(f).cast("string"), _col(m).cast("string"))


def segment_rule(r: Column | str, f: Column | str) -> Column:
    """Named segment from recency and frequency scores; the first matching rule wins.

    The spend score plays no part.
    """
    r, f = _col(r), _col(f)
    return (F.when((r == 5) & (f == 5), "Champions")
            .when((r >= 4) & (f >= 4), "Loyal Customers")
            .when(r >= 4, "Potential Loyalists")
            .when(r == 3, "Need Attention")
            .when((r <= 2) & (f >= 3), "At Risk")
            .otherwise("Lost Customers"))


def churn_rule(recency: Column | str, frequency: Column | str, days: int = 180,
               max_orders: int = 2) -> Column:
    """1 when inactive for more than ``days`` and at most ``max_orders`` orders, else 0.

    The label is built from two of the churn models' own inputs, so models
    trained on it score near-perfectly by construction.
    """
    return F.when((_col(recency) > F.lit(days)) & (_col(frequency) <= F.lit(max_orders)), 1) \
        .otherwise(0).cast("int")


def state_label(code: Column | str, names: Mapping[str, str] | None = None,
                with_code: bool = True) -> Column:
    """Display label of a state code from a caller's lookup, else the code itself."""
    c = _col(code)
    if not names:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in sorted(names.items()) for x in kv])
    name = F.try_element_at(lookup, c)
    label = F.concat(name, F.lit(" ("), c, F.lit(")")) if with_code else name
    return F.coalesce(label, c)
