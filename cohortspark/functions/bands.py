"""Status flags and bands used by the PASC and Charlson steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pasc_status(min_days="min_days") -> Column:
    """1 new (after day 30), -1 pre-existing (before day -7), otherwise 0."""
    d = _col(min_days)
    return F.when(d > 30, 1).when(d < -7, -1).otherwise(0).cast("int")


# Onset bands of the PASC subphenotype, by first day of the band.
ONSET_BANDS = [(30, "30-59"), (60, "60-89"), (90, "90-119"), (120, "120-149"), (150, "150+")]


def onset_interval(days="subphenotype_days") -> Column:
    """Band an onset day; days before 30 and nulls have no band."""
    d = _col(days)
    expr = F.when(d.isNull() | (d < ONSET_BANDS[0][0]), F.lit(None).cast("string"))
    for (_, label), (nxt, _) in zip(ONSET_BANDS, ONSET_BANDS[1:]):
        expr = expr.when(d < nxt, label)
    return expr.otherwise(ONSET_BANDS[-1][1])


def charlson_band(score="CCI_score") -> Column:
    """Charlson score to '0', '1-3' or '4+'."""
    s = _col(score)
    return (
        F.when(s.isNull() | (s < 0), F.lit(None).cast("string"))
        .when(s == 0, "0")
        .when(s <= 3, "1-3")
        .otherwise("4+")
    )


# Charlson age points by lower bound of unrounded age in years.
CHARLSON_AGE_POINTS = [(80, 4), (70, 3), (60, 2), (50, 1)]


def charlson_age_points(age="age") -> Column:
    """Age points: under 50 is 0 (negative ages included); null age gives null."""
    a = _col(age)
    expr = F.when(a.isNull() | F.isnan(a), F.lit(None).cast("int"))
    for lower, points in CHARLSON_AGE_POINTS:
        expr = expr.when(a >= lower, points)
    return expr.otherwise(0).cast("int")


def year_month(date_col):
    """(year, month) of a date column, as ints."""
    d = _col(date_col)
    return F.year(d).cast("int"), F.month(d).cast("int")
