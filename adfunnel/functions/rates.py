"""The three division rules used by the funnel reports.

* ``ratio_or_zero``: stored rollups; a zero denominator gives 0.
* ``ratio_or_inf``: the dashboard scorecard; 0/0 is 0 and n/0 is +infinity.
* ``relative_drop``: alerting; a null or zero baseline gives null (no alert).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.coalesce(F.try_divide(n, F.when(d != 0, d)), F.lit(0.0))


def ratio_or_inf(num: Column | str, den: Column | str) -> Column:
    n = F.coalesce(_c(num), F.lit(0)).cast("double")
    d = F.coalesce(_c(den), F.lit(0)).cast("double")
    return (F.when(d > 0, n / F.when(d > 0, d))
            .when(n > 0, F.lit(float("inf")))
            .otherwise(F.lit(0.0)))


def relative_drop(baseline: Column | str, current: Column | str) -> Column:
    b, c = _c(baseline), _c(current)
    return F.when(b.isNotNull() & (b != 0), (b - c) / F.when(b != 0, b))


def round_half_even(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals as rint(x * 10^p) / 10^p.

    Spark's ``round`` on doubles goes through a decimal string and differs from
    half-even on the binary value; ``rint`` works on the double itself.
    """
    scale = float(10 ** places)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def rate_columns(impressions: str = "impressions", clicks: str = "clicks",
                 signups: str = "signups", activations: str = "activations",
                 rule=ratio_or_zero) -> dict[str, Column]:
    return {
        "ctr": rule(clicks, impressions),
        "click_to_signup": rule(signups, clicks),
        "signup_to_activation": rule(activations, signups),
    }
