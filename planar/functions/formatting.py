"""Text layouts of the job outputs (key TAB value lines and centre snapshots).

Doubles are rendered the way Java prints them (``3.0``, ``245.3656``, ``1.0E7``):
shortest round-trip digits, plain between 10^-3 and 10^7, otherwise scientific.
Spark's ``CAST(double AS STRING)`` produces exactly that form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(v: float) -> str:
    """Python-side twin of :func:`java_double` for values already on the driver.

    Shortest digits that read back as the same double; plain notation with at
    least one fractional digit for 10^-3 <= |v| < 10^7, otherwise
    ``d.ddd...E<exp>`` (for example ``3.0``, ``245.3656``, ``1.0E7``, ``1.0E-4``).
    """
    import math
    from decimal import Decimal

    v = float(v)
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    _, digits, exp = Decimal(repr(abs(v))).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(digits) + exp  # position of the decimal point relative to the first digit
    if 1e-3 <= abs(v) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{ds}"
        whole, frac = ds[:point].ljust(point, "0"), ds[point:]
        return f"{sign}{whole}.{frac or '0'}"
    return f"{sign}{ds[0]}.{ds[1:] or '0'}E{point - 1}"


def java_double(value: Column) -> Column:
    return value.cast("double").cast("string")


def plain_integer(value: Column) -> Column:
    return value.cast("bigint").cast("string")


def join_pair_line(rect_id: Column, x: Column, y: Column) -> Column:
    """``rect_id TAB (x,y)``."""
    return F.concat(rect_id, F.lit("\t("), plain_integer(x), F.lit(","), plain_integer(y), F.lit(")"))


def field_count_line(field: Column, n: Column) -> Column:
    """``field TAB n`` with the field verbatim."""
    return F.concat(field, F.lit("\t"), plain_integer(n))


def centre_line(cluster_id: Column, cx: Column, cy: Column) -> Column:
    """``id,x,y``: the reloadable centre snapshot line."""
    return F.concat_ws(",", plain_integer(cluster_id), java_double(cx), java_double(cy))


NOT_CONVERGED = "Not Converged"
CONVERGED = "Converged"


def round_snapshot_line(cluster_id: Column, cx: Column, cy: Column) -> Column:
    """``id,x,y,Not Converged``: what every round writes."""
    return F.concat(centre_line(cluster_id, cx, cy), F.lit("," + NOT_CONVERGED))


def converged_centre_line(cluster_id: Column, cx: Column, cy: Column) -> Column:
    """``id,x,y TAB Converged``: written once a run has converged."""
    return F.concat(centre_line(cluster_id, cx, cy), F.lit("\t" + CONVERGED))


def labelled_point_line(cluster_id: Column, cx: Column, cy: Column, point_line: Column) -> Column:
    """``id,centroid: cx,cy TAB original point line``."""
    return F.concat(
        plain_integer(cluster_id), F.lit(",centroid: "), java_double(cx), F.lit(","), java_double(cy),
        F.lit("\t"), point_line,
    )
