"""Demographic recodes, race-ethnicity groups and ages as Column expressions.

Every function here is a native Spark expression (no Python UDF), so a whole
demographic table is cleaned inside one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patient import as_date

# Sex codes and their study labels.
SEX_LABELS = {
    "F": "Female",
    "M": "Male",
    "A": "Other/Missing/Unknown",
    "NI": "Other/Missing/Unknown",
    "UN": "Other/Missing/Unknown",
    "OT": "Other/Missing/Unknown",
}

# Race codes and their study labels; one site sends the codes without the leading zero.
RACE_LABELS = {
    "01": "American Indian or Alaska Native",
    "02": "Asian",
    "03": "Black or African American",
    "04": "Native Hawaiian or Other Pacific Islander",
    "05": "White",
    "06": "Multiple race",
    "07": "Refuse to answer",
    "1": "American Indian or Alaska Native",
    "2": "Asian",
    "3": "Black or African American",
    "4": "Native Hawaiian or Other Pacific Islander",
    "5": "White",
    "6": "Multiple race",
    "7": "Refuse to answer",
    "NI": "No race information",
    "0": "Unknown",
    "UN": "Unknown",
    "OT": "Other",
}

# Hispanic ethnicity codes and their study labels.
ETHNICITY_LABELS = {
    "Y": "Hispanic",
    "N": "Not hispanic",
    "R": "Refuse to answer",
    "NI": "No ethnicity information",
    "UN": "Unknown",
    "OT": "Other",
}

# Combined race-ethnicity groups, with their exact capitalisation.
NON_HISPANIC_WHITE = "Non-Hispanic white"
NON_HISPANIC_BLACK = "Non-Hispanic black"
HISPANIC = "Hispanic"
NON_HISPANIC_ASIAN = "Non-hispanic Asian"
OTHER = "Other"
MISSING_UNKNOWN = "Missing/Unknown"
RACE_ETHNICITY_ISSUE = "ISSUE WITH RACE OR ETHNICITY COLUMN"

# Race labels grouped as 'Other', and labels of either column read as missing.
OTHER_RACES = [
    "Native Hawaiian or Other Pacific Islander",
    "American Indian or Alaska Native",
    "Other",
    "Multiple race",
]
MISSING_LABELS = [
    "Unknown",
    "Refuse to answer",
    "No race information",
    "No ethnicity information",
    "",
]

# Days per year used for ages (the mean Gregorian year).
DAYS_PER_YEAR = 365.2425


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(col, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive lookup; unlisted values and nulls pass through."""
    c = _col(col)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def clean_sex(col="sex") -> Column:
    return recode(col, SEX_LABELS)


def clean_race(col="race") -> Column:
    return recode(col, RACE_LABELS)


def clean_ethnicity(col="hispanic") -> Column:
    return recode(col, ETHNICITY_LABELS)


def race_ethnicity(ethnicity="hispanic", race="race") -> Column:
    """Combine cleaned labels; the first rule that holds wins, nulls satisfy none."""
    h, r = _col(ethnicity), _col(race)
    not_hispanic = h == "Not hispanic"
    return (
        F.when(not_hispanic & (r == "White"), NON_HISPANIC_WHITE)
        .when(not_hispanic & (r == "Black or African American"), NON_HISPANIC_BLACK)
        .when(h == "Hispanic", HISPANIC)
        .when(not_hispanic & (r == "Asian"), NON_HISPANIC_ASIAN)
        .when(r.isin(OTHER_RACES) | (h == "Other"), OTHER)
        .when(r.isin(MISSING_LABELS) | h.isin(MISSING_LABELS), MISSING_UNKNOWN)
        .otherwise(RACE_ETHNICITY_ISSUE)
    )


def age_years(birth_date="birth_date", as_of=None) -> Column:
    """Fractional age in mean Gregorian years.

    ``as_of`` is a column name, a Column, a date, or None for today; a fixed
    date makes results repeatable.
    """
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    elif isinstance(as_of, str) and not as_of[:1].isdigit():
        ref = F.col(as_of)
    else:
        ref = F.lit(as_date(as_of))
    return F.datediff(ref, _col(birth_date)).cast("double") / F.lit(DAYS_PER_YEAR)


# Upper bounds (inclusive, on the age rounded half to even) of the study age bands.
AGE_BANDS = [
    (0, "<1"),
    (4, "1-4"),
    (9, "5-9"),
    (15, "10-15"),
    (20, "16-20"),
    (35, "21-35"),
    (45, "36-45"),
    (55, "46-55"),
    (65, "56-65"),
]
AGE_OVER = "66+"
AGE_UNKNOWN = "unknown"


def age_group(age="age") -> Column:
    """Band an age rounded half to even; negative, null or NaN ages are 'unknown'."""
    a = _col(age)
    r = F.bround(a, 0)
    expr = F.when(a.isNull() | F.isnan(a) | (r < 0), AGE_UNKNOWN)
    for upper, label in AGE_BANDS:
        expr = expr.when(r <= upper, label)
    return expr.otherwise(AGE_OVER)
