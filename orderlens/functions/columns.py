"""Column expressions shared by the operators.

Everything here builds plain Catalyst expressions, so it stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Segment names in their fixed presentation order.
SEGMENTS: tuple[str, ...] = (
    "Champions",
    "Potential Loyalists",
    "At Risk",
    "Need Attention",
    "New Customers",
    "Lost",
)

# Delivery delay buckets: (ordinal, label, lowest day, highest day); the
# labels read "over 7 days early", "1-7 days early", "on the date",
# "1-7 days late" and "over 7 days late".
DELAY_BUCKETS: tuple[tuple[int, str, int | None, int | None], ...] = (
    (1, "> 7 j d'avance", None, -8),
    (2, "1-7 j d'avance", -7, -1),
    (3, "à la date", 0, 0),
    (4, "1-7 j de retard", 1, 7),
    (5, "> 7 j de retard", 8, None),
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as a double, NULL for a zero denominator."""
    return F.try_divide(F.lit(100.0) * col_(numerator).cast("double"), col_(denominator).cast("double"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL for a zero denominator."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def round_half_up_ratio(
    numerator: str | Column, denominator: str | Column, scale: int, factor: int = 1
) -> Column:
    """Exact ``round(factor * numerator / denominator, scale)``, half away from zero.

    Both inputs are non-negative integers (counts) or decimals of the same
    scale (money); the ratio is rounded from its exact value with integer
    arithmetic, never through a double or a truncated decimal quotient, so
    a value lying exactly on a half always rounds up. NULL for a zero
    denominator.
    """
    whole = DecimalType(38, 0)
    # Work in hundredths so that money (two decimals) becomes whole numbers.
    num = (col_(numerator).cast(DecimalType(38, 2)) * F.lit(100)).cast(whole)
    den = (col_(denominator).cast(DecimalType(38, 2)) * F.lit(100)).cast(whole)
    # round(K * a / b) = floor((2 * K * a + b) / (2 * b)) for a, b >= 0.
    x = num * F.lit(2 * factor * 10**scale).cast(whole) + den
    y = F.when(den == 0, F.lit(1).cast(whole)).otherwise(den * F.lit(2).cast(whole))
    # x - (x mod y) is an exact multiple of y, so the decimal quotient is exact.
    quotient = ((x - F.pmod(x, y)) / y).cast(whole)
    scaled = (quotient / F.lit(10**scale).cast(whole)).cast(DecimalType(38, scale))
    return F.when(den == 0, F.lit(None).cast(DecimalType(38, scale))).otherwise(scaled)


def frequency_score(frequency: str | Column) -> Column:
    """Business thresholds for the order count: 1 -> 1, 2 -> 3, 3-4 -> 4, 5+ -> 5.

    A score of 2 is never given: most customers buy once, so quintiles of
    the order count would carry no information.
    """
    f = col_(frequency)
    return (
        F.when(f == 1, 1)
        .when(f == 2, 3)
        .when(f <= 4, 4)
        .otherwise(5)
        .cast("int")
    )


# Segment rules in order; the first match wins: (label, lowest R, highest R,
# lowest M, highest M). Scores outside every rule fall to "Need Attention".
SEGMENT_RULES: tuple[tuple[str, int, int, int, int], ...] = (
    ("Champions", 4, 5, 4, 5),
    ("Potential Loyalists", 3, 5, 3, 5),
    ("New Customers", 4, 5, 1, 2),
    ("At Risk", 1, 2, 4, 5),
    ("Lost", 1, 2, 1, 2),
)
DEFAULT_SEGMENT = "Need Attention"


def segment_label(
    r_score: str | Column,
    m_score: str | Column,
    rules: Sequence[tuple[str, int, int, int, int]] = SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> Column:
    """Behavioural segment from the recency and monetary scores; first rule wins."""
    r, m = col_(r_score), col_(m_score)
    expr = None
    for label, r_lo, r_hi, m_lo, m_hi in rules:
        cond = r.between(r_lo, r_hi) & m.between(m_lo, m_hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def segment_order(segment: str | Column) -> Column:
    """1-based position of a segment in the fixed presentation order."""
    s = col_(segment)
    expr = F.lit(None).cast("int")
    for position, name in reversed(list(enumerate(SEGMENTS, start=1))):
        expr = F.when(s == name, F.lit(position)).otherwise(expr)
    return expr


def delay_bucket_order(days: str | Column) -> Column:
    d = col_(days)
    return (
        F.when(d <= -8, 1)
        .when(d <= -1, 2)
        .when(d == 0, 3)
        .when(d <= 7, 4)
        .when(d >= 8, 5)
        .cast("int")
    )


def delay_bucket_label(order: str | Column) -> Column:
    o = col_(order)
    expr = F.lit(None).cast("string")
    for position, label, _, _ in reversed(DELAY_BUCKETS):
        expr = F.when(o == position, F.lit(label)).otherwise(expr)
    return expr


def count_at_most(value: str | Column, sorted_bounds: Column, size: int) -> Column:
    """Number of the first ``size`` elements of an ascending array that are <= value.

    Built as a balanced tree of comparisons (a binary search unrolled into
    ``when`` expressions), so each row costs about log2(size) comparisons and
    the whole lookup compiles into generated code. A NULL value counts 0.
    """
    v = col_(value)

    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(sorted_bounds[mid] <= v, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, size)


def literal_bin(value: str | Column, edges: Sequence[float]) -> Column:
    """Bin number 1..len(edges)-1 of a value against ascending literal edges.

    Bins are closed on the left and open on the right, except the last, which
    also holds its upper edge. Values below the first edge or above the last
    are NULL.
    """
    v = col_(value).cast("double")
    bounds = F.array(*[F.lit(float(e)) for e in edges])
    n_edges = len(edges)
    idx = count_at_most(v, bounds, n_edges)
    return (
        F.when(v.isNull() | (v < edges[0]) | (v > edges[-1]), F.lit(None).cast("int"))
        .when(v == edges[-1], F.lit(n_edges - 1))
        .otherwise(idx)
        .cast("int")
    )


def quarter_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col_(ts)), "quarter")


def quarter_label(day: str | Column) -> Column:
    """Label such as ``2022Q3`` for a date."""
    d = col_(day)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
