"""Exact integer grid arithmetic and Euclidean distances as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, size: int) -> Column:
    """floor(value / size) for BIGINT values, exact over the whole 64-bit range.

    ``pmod`` is non-negative for a positive divisor, so subtracting it leaves an
    exact multiple of ``size``; integral ``div`` of that multiple is the floor.
    """
    size_lit = F.lit(int(size)).cast("bigint")
    return F.call_function("div", value - F.pmod(value, size_lit), size_lit)


def euclidean(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """sqrt((x - cx)^2 + (y - cy)^2), written with products so every engine rounds alike."""
    dx = x - cx
    dy = y - cy
    return F.sqrt(dx * dx + dy * dy)


def squared_distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    dx = x - cx
    dy = y - cy
    return dx * dx + dy * dy


def inside_box(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Inclusive containment; an inverted box contains nothing."""
    return x.between(x1, x2) & y.between(y1, y2)
