"""Relational database constraints implemented as DataFrame checks.

Row-level rules are column expressions and need no shuffle. Key constraints operate on distinct key
values, which are aggregated before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.operators.joins import lookup_join
from wattmart.operators.rows import union_all
from wattmart.schema.spec import Table

# Comma-separated names of the rules a row violates; empty for a valid row. Unlike filtering an
# array, string concatenation keeps the entire check inside whole-stage codegen.
BROKEN_RULES_COL = "broken_rules"


@dataclass(frozen=True, eq=False)
class Rule:
    """A single-column constraint. A row violates it when ``broken`` is true; null is not a violation."""

    column: str
    kind: str
    broken: Column

    @property
    def name(self) -> str:
        return f"{self.column}:{self.kind}"


def not_null_rules(table: Table, columns: Sequence[str]) -> list[Rule]:
    """Return the NOT NULL rules of ``table`` for ``columns``, including primary key columns."""
    fields = [
        field for field in table.fields if field.required and field.name in columns
    ]
    return [
        Rule(field.name, "required", F.col(field.name).isNull()) for field in fields
    ]


def range_rules(table: Table, columns: Sequence[str]) -> list[Rule]:
    """Return the numeric range rules of ``table`` for ``columns``."""
    rules = []
    for field in table.fields:
        if field.name in columns and (field.minimum, field.maximum) != (None, None):
            value = F.col(field.name)
            out_of_range = (value < F.lit(field.minimum)) | (
                value > F.lit(field.maximum)
            )
            rules.append(Rule(field.name, "out_of_range", out_of_range))
    return rules


def domain_rules(table: Table, columns: Sequence[str]) -> list[Rule]:
    """Return the allowed-value rules of ``table`` for ``columns``."""
    fields = [
        field for field in table.fields if field.allowed and field.name in columns
    ]
    return [
        Rule(field.name, "not_allowed", ~F.col(field.name).isin(*field.allowed))
        for field in fields
    ]


def flag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Append the names of the rules each row violates to its ``broken_rules`` column."""
    existing = (
        [F.nullif(F.col(BROKEN_RULES_COL), F.lit(""))]
        if BROKEN_RULES_COL in df.columns
        else []
    )
    return df.withColumn(
        BROKEN_RULES_COL,
        F.concat_ws(
            ",", *existing, *(F.when(rule.broken, rule.name) for rule in rules)
        ),
    )


def is_valid() -> Column:
    """Return a condition that is true for rows in which ``flag_violations`` found no violation."""
    return F.col(BROKEN_RULES_COL) == ""


def count_violations_by_rule(flagged_df: DataFrame) -> DataFrame:
    """Count the flagged rows that violate each rule, returning ``rule_name`` and ``rows``."""
    violations_df = flagged_df.select(
        F.explode(F.split(BROKEN_RULES_COL, ",")).alias("rule_name")
    )
    return (
        violations_df.filter(F.col("rule_name") != "")
        .groupBy("rule_name")
        .agg(F.count("*").alias("rows"))
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    return reduce(or_, (rule.broken for rule in rules), F.lit(False))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once per violated rule, with ``rule_name`` and ``column_name``."""
    violations_df = flag_violations(df.filter(violates_any(rules)), rules).withColumn(
        "rule_name", F.explode(F.split(BROKEN_RULES_COL, ","))
    )
    return violations_df.withColumn(
        "column_name", F.substring_index("rule_name", ":", 1)
    ).drop(BROKEN_RULES_COL)


def check_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a null in a required column."""
    return find_violations(df, not_null_rules(table, df.columns))


def check_ranges(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with an out-of-range number. Cast strings first, since bounds apply after rounding."""
    return find_violations(df, range_rules(table, df.columns))


def check_domains(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a value that is not among its column's allowed values."""
    return find_violations(df, domain_rules(table, df.columns))


def find_duplicate_keys(
    batch_df: DataFrame, keys: Sequence[str], stored_df: DataFrame | None = None
) -> DataFrame:
    """Return keys that are duplicated within ``batch_df`` or appear in both ``batch_df`` and ``stored_df``.

    ``batch_rows`` and ``stored_rows`` hold the row count on each side. As in SQL, a key containing a
    null is never a duplicate.
    """
    key_dfs = [batch_df.select(*keys, F.lit(True).alias("_in_batch"))]
    if stored_df is not None:
        key_dfs.append(stored_df.select(*keys, F.lit(False).alias("_in_batch")))
    in_batch = F.col("_in_batch")
    key_counts_df = (
        union_all(key_dfs)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count_if(in_batch).alias("batch_rows"),
            F.count_if(~in_batch).alias("stored_rows"),
        )
    )
    return key_counts_df.filter(
        (F.col("batch_rows") > 0) & (F.col("batch_rows") + F.col("stored_rows") > 1)
    )


def check_unique(
    batch_df: DataFrame, keys: Sequence[str], stored_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not unique, with ``rule_name``."""
    duplicates_df = lookup_join(
        batch_df,
        find_duplicate_keys(batch_df, keys, stored_df).select(*keys),
        keys,
        "semi",
    )
    return duplicates_df.withColumn(
        "rule_name", F.lit(f"{'+'.join(keys)}:duplicate_key")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys of ``child_df`` that are missing from ``parent_df``."""
    return (
        child_df.select(*keys)
        .dropna()
        .distinct()
        .join(parent_df.select(*keys), list(keys), "anti")
    )


def flag_missing_parent(
    child_df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``key`` is null or missing from ``parent_df``.

    Duplicate parent keys do not duplicate child rows.
    """
    matching_parents_df = parent_df.alias("parent").filter(
        F.col(f"parent.{key}") == F.col(f"child.{key}").outer()
    )
    return child_df.alias("child").withColumn(flag_col, ~matching_parents_df.exists())


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``child_df`` whose non-null key is missing from ``parent_df``, with ``rule_name``."""
    orphans_df = lookup_join(
        child_df.dropna(subset=list(keys)), parent_df.select(*keys), keys, "anti"
    )
    return orphans_df.withColumn("rule_name", F.lit(f"{'+'.join(keys)}:no_parent"))
