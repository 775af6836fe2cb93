"""Clean a manually maintained facility list so that every output row passes the strict facility load.

1. Repair values whose intent is unambiguous: unit suffixes, thousands separators, DMS coordinates,
   missing minus signs, month-first dates, yes/no booleans and extra whitespace.
2. Reject rows that lack a usable natural key (name, company and state), since they cannot be
   identified, and rows whose columns are misaligned.
3. Normalize each company name to its most frequent spelling, and deduplicate to one row per facility.
4. Impute remaining nulls from the facility's city, falling back to its state, then the whole dataset.
   Imputed values are estimates, so each is recorded in an audit file alongside the cleaned output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.calendar import date_key, date_from_key
from wattmart.operators.conform import (
    SOURCE_ROW_COL,
    conform,
    preserve_source_row,
    missing_to_null,
)
from wattmart.operators.integrity import BROKEN_RULES_COL, range_rules
from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import union_all
from wattmart.schema.inputs import INPUT_RULES
from wattmart.scratch import Scratch
from wattmart.sources.csv import EXTRA_CELLS_FLAG, write_csv

UNKNOWN_CITY = "Unknown"

_FEED_RULES = INPUT_RULES["facility_feed"]
_KEY_COLUMNS = ("name", "company", "state")
_DETAIL_COLUMNS = tuple(
    name for name in _FEED_RULES.columns if name not in _KEY_COLUMNS
)
_MEAN_IMPUTED_COLUMNS = (
    "latitude",
    "longitude",
    "capacity_mw",
    "opening_date",
    "renewable_pct",
)
_CHANGE_COLUMNS = ("imputed", "repaired")
_MONTH_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DMS_PATTERN = r"""\A([0-9.]+)° ?(?:([0-9.]+)['′] ?)?(?:([0-9.]+)["″] ?)?([NSEW])\z"""


@dataclass(frozen=True)
class CleaningResult:
    """``facilities`` holds the cleaned feed columns plus ``source_rows``, ``repaired`` and ``imputed``.

    ``set_aside`` holds the rejected rows, with columns ``reason`` and ``source_row``.
    """

    facilities: DataFrame
    set_aside: DataFrame

    def changed_cells(self) -> DataFrame:
        """Return one row per repaired or imputed ``value``, with the natural key of its facility."""
        change_structs = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
                F.coalesce(
                    *(
                        F.when(F.find_in_set(F.lit(name), change_type) > 0, change_type)
                        for change_type in _CHANGE_COLUMNS
                    )
                ).alias("change"),
            )
            for name in _FEED_RULES.columns
        )
        return self.facilities.select(
            *_KEY_COLUMNS, F.inline(F.array(*change_structs))
        ).dropna(subset=["change"])

    def write(self, path: str, rejected_path: str, changes_path: str) -> None:
        """Write three new CSV directories: cleaned facilities, rejected rows for manual review, and changed values."""
        write_csv(self.facilities.select(*_FEED_RULES.columns), path)
        write_csv(self.set_aside, rejected_path)
        write_csv(self.changed_cells(), changes_path)


def clean_facility_list(raw_df: DataFrame) -> CleaningResult:
    """Clean a raw, string-typed facility list so that it has no nulls and no duplicate facilities."""
    scratch = Scratch(raw_df.sparkSession)
    repaired_df = scratch.materialize(_repair_values(raw_df))
    is_unusable = _any_null(_KEY_COLUMNS) | F.col(BROKEN_RULES_COL).contains(
        EXTRA_CELLS_FLAG
    )
    usable_df = repaired_df.filter(~is_unusable)
    imputed_df = scratch.materialize(
        _impute(
            scratch.materialize(_merge_duplicates(_normalize_company_names(usable_df)))
        )
    )

    unusable_df = repaired_df.filter(is_unusable).select(
        F.col(BROKEN_RULES_COL).alias("reason"),
        F.to_json(SOURCE_ROW_COL).alias(SOURCE_ROW_COL),
    )
    incomplete_df = imputed_df.filter(_any_null(_DETAIL_COLUMNS)).select(
        F.lit("nothing_to_impute_from").alias("reason"),
        F.to_json(F.struct(*_FEED_RULES.columns)).alias(SOURCE_ROW_COL),
    )
    return CleaningResult(
        imputed_df.filter(~_any_null(_DETAIL_COLUMNS)),
        union_all([unusable_df, incomplete_df]),
    )


def _repair_values(raw_df: DataFrame) -> DataFrame:
    """Repair and cast values, set unrepairable ones to null, and add a ``_fixed_*`` flag per column."""
    trimmed_cols = {
        name: F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
        for name in _FEED_RULES.columns
    }
    repaired_df = missing_to_null(
        preserve_source_row(raw_df).withColumns(trimmed_cols)
    ).withColumns(
        {
            "state": F.when(F.col("state").rlike(r"\A[A-Za-z]{2}\z"), F.upper("state")),
            "latitude": _to_decimal_degrees(F.col("latitude")),
            # All sites are west of Greenwich, so an unsigned longitude is missing its minus sign.
            "longitude": _to_decimal_degrees(
                F.regexp_replace("longitude", r"\A\+?([0-9.]+)\z", "-$1")
            ),
            "capacity_mw": _strip_number_formatting(F.col("capacity_mw"), "MW"),
            "opening_date": _to_iso_date(F.col("opening_date")),
            "is_ai_focused": _normalize_boolean_text(F.col("is_ai_focused")),
            "renewable_pct": _strip_number_formatting(F.col("renewable_pct"), "%"),
        }
    )
    repair_flags = {
        f"_fixed_{name}": F.col(name) != F.col(SOURCE_ROW_COL)[name]
        for name in _FEED_RULES.columns
    }
    typed_df = conform(
        repaired_df.withColumns(repair_flags), _FEED_RULES, carry=list(repair_flags)
    )
    range_checks = range_rules(_FEED_RULES, _FEED_RULES.columns)
    return typed_df.withColumns(
        {
            rule.column: F.when(rule.broken, None).otherwise(F.col(rule.column))
            for rule in range_checks
        }
    )


def _strip_number_formatting(text: Column, unit: str) -> Column:
    return F.regexp_replace(
        text, rf"(?i) ?{unit}\z|(?<=[0-9]),(?=[0-9]{{3}}(?![0-9]))", ""
    )


def _to_decimal_degrees(text: Column) -> Column:
    degrees, minutes, seconds = (
        F.regexp_extract(text, _DMS_PATTERN, group).try_cast("double")
        for group in (1, 2, 3)
    )
    angle = (
        degrees
        + F.coalesce(minutes, F.lit(0)) / 60
        + F.coalesce(seconds, F.lit(0)) / 3600
    )
    signed_angle = angle * F.when(F.right(text, F.lit(1)).isin("S", "W"), -1).otherwise(
        1
    )
    return F.when(text.contains("°"), signed_angle.cast("string")).otherwise(text)


def _to_iso_date(text: Column) -> Column:
    month, day, year = (
        F.split_part(text, F.lit("/"), F.lit(part)) for part in (1, 2, 3)
    )
    iso_date = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(_MONTH_FIRST_PATTERN), iso_date).otherwise(text)


def _normalize_boolean_text(text: Column) -> Column:
    is_true = text.rlike(r"(?i)\A(?:yes|y|t)\z")
    is_false = text.rlike(r"(?i)\A(?:no|n|f)\z")
    return F.when(is_true, "true").when(is_false, "false").otherwise(text)


def _normalize_company_names(df: DataFrame) -> DataFrame:
    """Normalize company names that differ only in case to their most frequent spelling."""
    keyed_df = df.withColumn("_company", F.lower("company"))
    spelling_counts_df = keyed_df.groupBy("_company", "company").count()
    canonical_names_df = spelling_counts_df.groupBy("_company").agg(
        F.max(F.struct("count", "company"))["company"].alias("company")
    )
    return lookup_join(keyed_df.drop("company"), canonical_names_df, ["_company"]).drop(
        "_company"
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate to one row per facility, picking each non-null value by row completeness, then largest capacity."""
    completeness = sum(F.col(name).isNotNull().cast("int") for name in _DETAIL_COLUMNS)
    ranked_df = df.withColumn(
        "_rank", F.struct(completeness, "capacity_mw", F.xxhash64(*_FEED_RULES.columns))
    )
    best_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_rank"))).alias(name)
        for name in ("name", *_DETAIL_COLUMNS)
    ]
    repaired_col_names = [
        F.when(F.bool_or(F.col(f"_fixed_{name}") & F.col(name).isNotNull()), name)
        for name in _FEED_RULES.columns
    ]
    return ranked_df.groupBy(F.lower("name").alias("_name"), "company", "state").agg(
        *best_values,
        F.count("*").alias("source_rows"),
        F.concat_ws(",", *repaired_col_names).alias("repaired"),
    )


def _impute(facilities_df: DataFrame) -> DataFrame:
    """Impute null numbers and dates with the city, state or overall mean, and list the imputed columns in ``imputed``."""
    encoded_df = facilities_df.withColumn("opening_date", date_key("opening_date"))
    means = F.struct(
        *(
            F.avg(name).cast(encoded_df.schema[name].dataType).alias(name)
            for name in _MEAN_IMPUTED_COLUMNS
        )
    )
    with_means_df = encoded_df.withColumn("_overall", encoded_df.agg(means).scalar())
    for level, group_cols in (("_town", ["state", "city"]), ("_state", ["state"])):
        with_means_df = lookup_join(
            with_means_df,
            encoded_df.groupBy(*group_cols).agg(means.alias(level)),
            group_cols,
            "left",
            spread_by=_KEY_COLUMNS,
        )
    imputed_cols = {
        name: F.coalesce(name, f"_town.{name}", f"_state.{name}", f"_overall.{name}")
        for name in _MEAN_IMPUTED_COLUMNS
    }
    imputed_cols |= {
        "opening_date": date_from_key(imputed_cols["opening_date"]),
        "city": F.coalesce("city", F.lit(UNKNOWN_CITY)),
        "is_ai_focused": F.coalesce(
            "is_ai_focused", F.lit(_FEED_RULES.field("is_ai_focused").default)
        ),
        "imputed": F.concat_ws(
            ",", *(F.when(F.col(name).isNull(), name) for name in _DETAIL_COLUMNS)
        ),
    }
    return with_means_df.withColumns(imputed_cols).select(
        *_FEED_RULES.columns, "source_rows", "repaired", "imputed"
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*(F.col(name).isNull() for name in columns))
