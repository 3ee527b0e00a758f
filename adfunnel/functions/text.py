"""Display formats and deterministic ids."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(n: Column | str) -> Column:
    """1234567 as '1,234,567'."""
    return F.format_number(_c(n).cast("long"), 0)


def _fixed_text(values: pd.Series, places: pd.Series) -> pd.Series:
    out = []
    for v, p in zip(values, places):
        out.append(None if v is None or pd.isna(v) else format(float(v), f".{int(p)}f"))
    return pd.Series(out, dtype=object)


# Ship the helper's code with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_fixed_udf = F.pandas_udf(_fixed_text, StringType())


def fixed(x: Column | str, places: int) -> Column:
    """A double in fixed notation, rounded half-even on its exact binary value.

    Java's formatter rounds the shortest decimal form half-up instead (0.03125
    gives 0.0313, not 0.0312), so this small display helper runs as an Arrow-batched
    pandas UDF.  It is only applied to report-sized outputs (alert messages,
    headline cards), never to event-scale data.
    """
    return _fixed_udf(_c(x).cast("double"), F.lit(places))


def percent(x: Column | str, places: int = 2) -> Column:
    """A ratio as a percentage: 0.0345 as '3.45%'."""
    return F.concat(fixed(_c(x).cast("double") * F.lit(100.0), places), F.lit("%"))


def _length_prefixed(c: Column) -> Column:
    return F.concat(F.length(c).cast("string"), F.lit(":"), c)


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id from a SHA-256 of the parts.

    Each part is prefixed with its length, so no two different part lists share a
    hashed string.  Equal parts give equal ids in every run and every job.
    """
    digest = F.sha2(F.concat(*[_length_prefixed(p.cast("string")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                       F.substring(digest, 21, 12))


def iso_utc(ts: Column | str) -> Column:
    """ISO 8601 text in UTC, with microseconds only when present.

    '2026-05-05T11:08:41.313059+00:00', or '2026-05-05T11:00:00+00:00'.
    """
    t = _c(ts)
    whole = F.pmod(F.unix_micros(t), F.lit(1_000_000)) == 0
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        whole, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    ).otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"))
