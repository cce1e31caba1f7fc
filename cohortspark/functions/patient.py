"""Patient keys, study periods and date parsing as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A patient id repeats across sites, so the cross-site key joins both with '_'.
PATIENT_KEY = ["site", "patid"]


# Accepted text forms of a study date: ISO first, then month-first as in '03/01/2020'.
DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y"]


def as_date(value) -> dt.date:
    """Accept a date, a datetime, or text in one of ``DATE_FORMATS``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    for fmt in DATE_FORMATS:
        try:
            return dt.datetime.strptime(str(value).strip(), fmt).date()
        except ValueError:
            continue
    raise ValueError(f"{value!r} is not a date in any of {DATE_FORMATS}")



def synthetic_patient_id(site="site", patid="patid") -> Column:
    """site + '_' + patid; null when patid is null."""
    site_c = F.col(site) if isinstance(site, str) else site
    patid_c = F.col(patid) if isinstance(patid, str) else patid
    return F.concat(site_c, F.lit("_"), patid_c)


def in_period(date_col, start=None, end=None) -> Column:
    """Inclusive study period test; either bound may be omitted. Null dates fail."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (c <= F.lit(as_date(end)))
    return cond


# Date text a site may send: a calendar date, optionally with a zero time of day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


def parse_date_text(col) -> Column:
    """Read 'yyyy-MM-dd' or 'yyyy-MM-dd 00:00:00' text as a date.

    Anything else, including impossible dates such as '2021-02-30', gives null
    instead of failing the job under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
