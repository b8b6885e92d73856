"""Numeric expressions: rounding, fixed and equal-width bins, safe ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Right-closed delivery-time bands in days and their labels.
DELIVERY_EDGES: tuple[float, ...] = (0, 5, 10, 15, 20, 30, 200)
DELIVERY_LABELS: tuple[str, ...] = ("0-5", "6-10", "11-15", "16-20", "21-30", "30+")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to the even neighbour.

    Scaling, ``rint`` and unscaling reproduce the usual floating-point
    rounding of analysis tools; ``round`` rounds halves up and ``bround``
    rounds the exact decimal value, which differs on binary halfway cases.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null instead of an error when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def item_value(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Price plus freight in exact decimal money; null if either is null."""
    return _col(price) + _col(freight)


def fixed_bins(x: Column | str, edges: Sequence[float] = DELIVERY_EDGES,
               labels: Sequence[str] = DELIVERY_LABELS) -> Column:
    """Label of the right-closed band ``(edges[i], edges[i+1]]`` holding ``x``.

    Values at or below the first edge or above the last one get null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per band")
    v = _col(x)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_bin_left(x: Column | str, lo: Column, hi: Column, bins: int) -> Column:
    """1-based left-closed equal-width bin of ``x`` in ``[lo, hi]``; ``hi`` joins the last bin.

    The bin is found from the edges ``lo + i (hi - lo) / bins`` themselves,
    so a value equal to an edge starts the bin above it, as the edges say.
    A constant range puts every value in bin 1.
    """
    v = _col(x).cast("double")
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((v - lo) / width).cast("int") + 1
    # Correct the floating-point estimate against the exact edge values.
    edge_lo = lo + (guess - 1).cast("double") * width
    edge_hi = lo + guess.cast("double") * width
    fixed = (F.when(v < edge_lo, guess - 1)
             .when((v >= edge_hi) & (guess < F.lit(bins)), guess + 1)
             .otherwise(guess))
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def equal_width_bin_right(x: Column | str, lo: Column, hi: Column, bins: int,
                          lower_pad: float = 0.001) -> Column:
    """1-based right-closed equal-width bin of ``x`` over ``[lo, hi]``.

    Edges are ``lo + k (hi - lo) / bins``; the lowest edge is moved down by
    ``lower_pad`` of the range so that the minimum falls in bin 1. The bin is
    1 + the number of inner edges strictly below ``x``.
    """
    v = _col(x).cast("double")
    r = hi - lo
    count = F.lit(0)
    for k in range(1, bins):
        edge = lo + F.lit(float(k)) * r / F.lit(float(bins))
        count = count + F.when(v > edge, 1).otherwise(0)
    return F.when(r == 0, F.lit(1)).otherwise(count + 1)
