"""Column type registry, declared table schemas and schema conformance.

Sites send the same tables with drifting types (dates as text at one site,
codes that look numeric, ids of several widths).  Conformance casts every
known column by name, so a union of sites is well typed; unknown columns pass
through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
)

from ..functions.patient import parse_date_text

_DATE = DateType()
_FLOAT = FloatType()
_STRING = StringType()
_BIGINT = LongType()
_INT = IntegerType()

# Registered column types, by column name.  Codes stay strings so leading zeros
# (race '01', ICD-9 '042') survive.
DATE_COLUMNS = [
    "birth_date", "admit_date", "discharge_date", "index_date", "flu_date", "death_date",
    "obsgen_start_date", "rx_order_date", "rx_start_date", "rx_end_date", "px_date",
    "address_period_start", "vx_record_date", "vx_admin_date", "result_date",
]
FLOAT_COLUMNS = ["obsgen_result_num", "result_num"]
STRING_COLUMNS = [
    "syn_pt_id", "site", "patid", "race", "hispanic", "sex", "enc_type", "discharge_status",
    "discharge_disposition", "payer_type_primary", "payer_type_secondary", "dx", "dx_type",
    "dx_source", "raw_dx", "index_type", "index_result", "flu_type", "obsgen_type", "obsgen_code",
    "obsgen_result_qual", "obsgen_result_text", "rxnorm_cui", "atc_code", "atc_name",
    "rxnorm_name", "raw_rx_med_name", "px", "result_qual", "result_modifier", "result_unit",
    "lab_loinc",
]
BIGINT_COLUMNS = ["diagnosisid", "encounterid", "lab_result_cm_id", "prescribingid"]
INT_COLUMNS = ["rx_days_supply"]

TYPE_REGISTRY: dict[str, DataType] = {
    **{c: _DATE for c in DATE_COLUMNS},
    **{c: _FLOAT for c in FLOAT_COLUMNS},
    **{c: _STRING for c in STRING_COLUMNS},
    **{c: _BIGINT for c in BIGINT_COLUMNS},
    **{c: _INT for c in INT_COLUMNS},
}

# Tables as the sites hand them over: column name and type, in order.
TABLE_SCHEMAS: dict[str, list[tuple[str, DataType]]] = {
    "demographic": [
        ("site", _STRING), ("patid", _STRING), ("birth_date", _DATE), ("sex", _STRING),
        ("race", _STRING), ("hispanic", _STRING),
    ],
    "diagnosis": [
        ("diagnosisid", _BIGINT), ("site", _STRING), ("patid", _STRING), ("encounterid", _BIGINT),
        ("enc_type", _STRING), ("admit_date", _DATE), ("dx", _STRING), ("dx_type", _STRING),
        ("dx_source", _STRING), ("raw_dx", _STRING),
    ],
    "lab_result_cm": [
        ("lab_result_cm_id", _BIGINT), ("site", _STRING), ("patid", _STRING),
        ("encounterid", _BIGINT), ("lab_loinc", _STRING), ("result_date", _DATE),
        ("result_qual", _STRING), ("result_modifier", _STRING), ("result_num", _FLOAT),
        ("result_unit", _STRING),
    ],
    "prescribing": [
        ("prescribingid", _BIGINT), ("site", _STRING), ("patid", _STRING),
        ("encounterid", _BIGINT), ("rx_order_date", _DATE), ("rx_start_date", _STRING),
        ("rx_end_date", _DATE), ("rxnorm_cui", _STRING), ("raw_rx_med_name", _STRING),
        ("rx_days_supply", _INT),
    ],
    "index_all": [
        ("site", _STRING), ("patid", _STRING), ("index_date", _DATE), ("index_type", _STRING),
        ("index_result", _STRING), ("enc_type", _STRING),
    ],
    "covid_tests": [("concept_code", _STRING), ("type", _STRING), ("description", _STRING)],
    "code_sets": [
        ("set_name", _STRING), ("vocabulary", _STRING), ("code", _STRING),
        ("description", _STRING),
    ],
    "pasc_definition": [
        ("icd10cm_code_clean", _STRING), ("pasc", _STRING), ("pasc_name_simple", _STRING),
        ("selected_stringent", _INT),
    ],
    "pasc_systems": [("ccsr_category", _STRING), ("system", _STRING), ("color", _STRING)],
    "charlson_mapping": [
        ("line_no", _INT), ("category", _STRING), ("dx_type", _STRING), ("dx", _STRING),
        ("score", _INT), ("dx_clean", _STRING),
    ],
    "ari_mapping": [
        ("vocabulary_id", _STRING), ("concept_code", _STRING), ("concept_name", _STRING),
    ],
}


class SchemaError(ValueError):
    """A table lacks columns a step needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail at plan-build time, before any job runs, when columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what} lacks required columns {missing}; it has {df.columns}")
    return df


def _number(name: str, dtype: DataType) -> Column:
    """The column as ``dtype``; blank text is null, and other text that is no number fails the job.

    Null ids would make different records look alike, so they are never made silently.
    """
    value, text = F.col(name).try_cast(dtype), F.col(name).cast("string")
    unreadable = value.isNull() & (F.trim(text) != "")
    error = F.raise_error(F.concat(F.lit(f"column {name} holds no {dtype.simpleString()}: "), text))
    return F.when(unreadable, error).otherwise(value).alias(name)


def declared(df: DataFrame, table: str) -> DataFrame:
    """Check a site table against its declared schema and cast drifted types.

    Columns whose type already matches are passed as they are, so filters still
    reach the Parquet scan.  Date text is left as text here: parsing it is a
    separate, audited step (see ``conform``).
    """
    schema = TABLE_SCHEMAS[table]
    require_columns(df, [c for c, _ in schema], table)
    types = dict(df.dtypes)
    out = []
    for name, dtype in schema:
        if types[name] == dtype.simpleString():
            out.append(F.col(name))
        elif dtype == _STRING:
            out.append(F.col(name).cast(_STRING).alias(name))
        elif dtype == _DATE and types[name] == "string":
            out.append(parse_date_text(name).alias(name))
        else:
            out.append(_number(name, dtype))
    extra = [F.col(c) for c in df.columns if c not in dict(schema)]
    return df.select(*out, *extra)


def conform(df: DataFrame, registry: dict[str, DataType] | None = None) -> DataFrame:
    """Cast every registered column to its registered type, by name.

    Date text becomes a date when it is 'yyyy-MM-dd' (optionally followed by
    ' 00:00:00') and names a real day; anything else becomes null rather than
    failing the job.  Text in a number column that is no number fails the job.
    Strings are never trimmed or recoded.
    """
    registry = TYPE_REGISTRY if registry is None else registry
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        target = registry.get(name)
        if target is None or types[name] == target.simpleString():
            cols.append(F.col(name))
        elif target == _DATE and types[name] == "string":
            cols.append(parse_date_text(name).alias(name))
        elif target == _STRING:
            cols.append(F.col(name).cast(_STRING).alias(name))
        else:
            cols.append(_number(name, target))
    return df.select(*cols)
