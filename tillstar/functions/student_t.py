"""Critical values of Student's t distribution, for which Spark SQL has no built-in function.

Uses formulas 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, when

from tillstar.functions.columns import array_literal
from tillstar.schemas import DOUBLE

# Above this many degrees of freedom, the asymptotic expansion in 1/df is accurate to about ten digits.
MAX_EXACT_DOF = 150
_BISECTION_ITERATIONS = 55


def _central_probability(angle: float, degrees: int) -> float:
    """Return the probability that |T| <= sqrt(degrees) * tan(angle)."""
    cosine = math.cos(angle)
    is_odd = degrees % 2
    series, term = 0.0, cosine**is_odd
    for power in range(is_odd, degrees - 1, 2):
        series += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    series *= math.sin(angle)
    return (angle + series) * 2 / math.pi if is_odd else series


@cache
def exact_critical_value(confidence: float, degrees: int) -> float:
    """Solve P(|T| <= t) = ``confidence`` for t by bisection."""
    low, high = 0.0, math.pi / 2
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _central_probability(mid, degrees) < confidence
            else (low, mid)
        )
    return math.sqrt(degrees) * math.tan(high)


def critical_value(confidence: float, degrees: Column) -> Column:
    """Return the two-sided critical value for a column of degrees of freedom, or null where ``degrees`` < 1."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = sum(
        coefficient * F.pow(degrees, -power)
        for power, coefficient in enumerate(coefficients)
    )
    exact = array_literal(
        (exact_critical_value(confidence, n) for n in range(1, MAX_EXACT_DOF + 1)),
        DOUBLE,
    )
    return when(degrees > MAX_EXACT_DOF, expansion).when(
        degrees >= 1, element_at(exact, degrees.cast("int"))
    )
