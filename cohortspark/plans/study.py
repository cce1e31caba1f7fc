"""The COVID-19 / PASC study as one composable recipe.

``Study`` holds the tables, the study parameters and a run folder in the
shared storage.  Each step is a lazy DataFrame; the index table, which feeds
the PASC, Charlson and report branches, is saved once and read back, so the
branches share it and a lost executor never recomputes cohort selection.

Typical use::

    study = Study(Tables(spark, "/data/cdm"))
    study.crosstab()            # sex by PASC status, with totals
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.demographics import age_group, age_years
from ..functions.patient import PATIENT_KEY, as_date
from ..operators import charlson, cohort, pasc
from ..operators.crosstab import status_crosstab
from ..operators.demographics import clean_demographics
from ..sources import codesets
from ..sources.storage import run_dir, save_parquet
from ..sources.tables import Tables

log = logging.getLogger("cohortspark")


@dataclass(frozen=True)
class StudyParams:
    """Study period, reference date for ages, and definition choice."""

    start: dt.date = dt.date(2020, 3, 1)
    end: dt.date = dt.date(2022, 7, 30)
    as_of: dt.date = dt.date(2023, 3, 1)
    stringent: bool = True
    # definition column that names the condition category (ccsr_category or pasc_name_simple);
    # results keep the column name ccsr_category for either choice
    category: str = "ccsr_category"
    current_window: pasc.PascWindow = field(default=pasc.CURRENT_WINDOW)
    legacy_window: pasc.PascWindow = field(default=pasc.LEGACY_WINDOW)

    @property
    def period(self) -> cohort.StudyPeriod:
        return cohort.StudyPeriod(as_date(self.start), as_date(self.end))


class Study:
    """One run of the study over one set of site tables."""

    def __init__(self, tables: Tables, params: StudyParams = StudyParams(), workdir: str | None = None,
                 save: bool = True, extract_cohort: bool = False):
        """``extract_cohort`` first narrows diagnoses and demographics to patients
        with an in-period indication (a semi join), as an extraction from the
        sites' databases would."""
        self.tables = tables
        self.extract_cohort = extract_cohort
        self.spark = tables.spark
        self.params = params
        self.save = save
        self._workdir = workdir
        self._memo: dict[str, DataFrame] = {}

    # -- storage ---------------------------------------------------------
    @property
    def workdir(self) -> str:
        if self._workdir is None:
            self._workdir = run_dir(self.spark, "study")
        return self._workdir

    # Steps saved by default: the index feeds every branch, and the flat file
    # feeds every report.  ``run`` saves the PASC patient list and crosstab too.
    SAVED_STEPS = frozenset({"index", "flat_file"})

    def _saved(self, name: str, build, force: bool = False) -> DataFrame:
        """Build a step once; when saving, write it to the run folder and read it back."""
        if name not in self._memo:
            df = build()
            if self.save and (force or name in self.SAVED_STEPS):
                df = save_parquet(df, f"{self.workdir}/{name}")
            self._memo[name] = df
        return self._memo[name]

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # -- code tables -----------------------------------------------------
    def definition(self) -> DataFrame:
        return self._once(
            "definition", lambda: codesets.pasc_definition(self.tables.pasc_definition, self.params.stringent)
        )

    def charlson_mapping(self, repaired: bool = False) -> DataFrame:
        if repaired:
            return self._once("mapping_repaired",
                              lambda: charlson.load_mapping_repaired(self.tables.charlson_mapping))
        return self._once("mapping", lambda: charlson.load_mapping(self.tables.charlson_mapping))

    # -- cohort ----------------------------------------------------------
    def index(self) -> DataFrame:
        """One row per cohort patient: the first eligible in-period indication (saved)."""
        return self._saved("index", lambda: cohort.index_events(self.tables.index_all, self.params.period))

    def diagnoses(self) -> DataFrame:
        """Diagnoses up to the study end date (history kept), cohort-extracted if asked."""
        dx = self.tables.diagnosis.filter(
            F.col("admit_date").isNotNull() & (F.col("admit_date") <= F.lit(as_date(self.params.end)))
        )
        if self.extract_cohort:
            dx = cohort.cohort_extract(dx, self.tables.index_all, self.params.period)
        return dx

    def demographic(self) -> DataFrame:
        demo = self.tables.demographic
        if self.extract_cohort:
            demo = cohort.cohort_extract(demo, self.tables.index_all, self.params.period)
        return demo

    # -- PASC ------------------------------------------------------------
    def _coded(self) -> DataFrame:
        """Coded diagnoses with their offsets from the index date.

        The cohort extraction (a semi join on patients with an in-period
        indication) is applied after the code filter and the map-side
        de-duplication, so it moves reduced rows rather than every diagnosis.
        """

        def build():
            coded = pasc.coded_diagnoses(self.tables.diagnosis, self.definition(), self.params.end,
                                         self.params.category)
            if self.extract_cohort:
                coded = cohort.cohort_extract(coded, self.tables.index_all, self.params.period)
            return pasc.with_offsets(coded, self.index())

        return self._once("coded", build)

    def _long_both(self) -> DataFrame:
        """Both PASC windows from one pass over the coded diagnoses."""
        windows = {"current": self.params.current_window, "legacy": self.params.legacy_window}
        return self._once("long_both", lambda: pasc.first_offsets_by_window(self._coded(), windows))

    def pasc_long(self, legacy: bool) -> DataFrame:
        """(patient, category, min_days, first_date) under the legacy or current window."""
        return pasc.window_view(self._long_both(), "legacy" if legacy else "current")

    def pasc_window_rows(self) -> DataFrame:
        return pasc.windowed_diagnoses(self._coded(), self.params.current_window)

    def pasc_all(self) -> DataFrame:
        """Current rules: new categories first seen 31..180 days after the index date."""
        return pasc.new_conditions(self.pasc_long(legacy=False))

    def pasc_status(self) -> DataFrame:
        return pasc.category_status(self.pasc_long(legacy=True))

    def pasc_patients(self, save: bool = False) -> DataFrame:
        """Legacy rules: every index patient with pasc_yn and subphenotype (saved when asked)."""
        return self._saved(
            "pasc_patients", lambda: pasc.pasc_patient_list(self.index(), self.pasc_long(legacy=True)), force=save
        )

    # -- Charlson --------------------------------------------------------
    def charlson_categories(self, repaired: bool = False) -> DataFrame:
        codes = charlson.pre_index_codes(self.tables.diagnosis, self.index())
        return charlson.patient_categories(codes, self.charlson_mapping(repaired))

    def charlson_index(self, repaired: bool = False) -> DataFrame:
        return self._once(f"cci_{repaired}", lambda: charlson.charlson_scores(self.charlson_categories(repaired)))

    def charlson_cohort_scores(self) -> DataFrame:
        return charlson.with_zero_scores(self.index(), self.charlson_index())

    # -- demographics and reports ---------------------------------------
    def demographics(self) -> DataFrame:
        return clean_demographics(self.demographic(), self.params.as_of)

    def flat_file(self) -> DataFrame:
        """Index patients with cleaned demographics, ages and legacy PASC status (saved)."""

        def build():
            demo = self.demographics().select(
                *PATIENT_KEY, "sex", "race_ethnicity", "birth_date", "age_as_of_today", "age_as_of_today_group"
            )
            status = self.pasc_patients().select(*PATIENT_KEY, "pasc_yn", "subphenotype_name")
            age_index = age_years("birth_date", F.col("index_date"))
            return (
                self.index()
                .select(*PATIENT_KEY, "syn_pt_id", "index_date")
                .join(demo, PATIENT_KEY)
                .join(status, PATIENT_KEY)
                .select(
                    "site", "syn_pt_id", "index_date", "sex", "race_ethnicity", "birth_date",
                    "age_as_of_today", "age_as_of_today_group",
                    age_index.alias("age_as_of_index"), age_group(age_index).alias("age_as_of_index_group"),
                    "pasc_yn", "subphenotype_name",
                )
            )

        return self._saved("flat_file", build)

    def crosstab(self, row: str = "sex", approximate: bool = False) -> DataFrame:
        """Distinct index patients by ``row`` and PASC status, with 'All' totals."""
        return status_crosstab(self.flat_file(), row, approximate=approximate)

    def run(self) -> DataFrame:
        """The whole study: save index, PASC patients, flat file and crosstab; return the crosstab."""
        self.index()
        self.pasc_patients(save=True)
        self.flat_file()
        out = self._saved("crosstab", lambda: self.crosstab("sex"), force=True)
        log.info("study tables saved under %s", self.workdir)
        return out
