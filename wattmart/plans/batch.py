"""Final steps shared by all loads: validate keys, quarantine rejected rows, assign surrogate keys and append."""

import logging
import uuid
from collections import Counter
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wattmart.errors import LoadRejectedError
from wattmart.operators.conform import SOURCE_ROW_COL
from wattmart.operators.integrity import (
    BROKEN_RULES_COL,
    Rule,
    flag_violations,
    is_valid,
    find_orphan_keys,
    find_duplicate_keys,
    count_violations_by_rule,
)
from wattmart.operators.joins import fits_broadcast, lookup_join
from wattmart.operators.keys import assign_row_numbers, with_block_id
from wattmart.operators.rows import observe_metrics, union_all
from wattmart.schema.spec import Table
from wattmart.scratch import Scratch
from wattmart.session import run_concurrently
from wattmart.sources.stored import Token
from wattmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERDICT_COL = "verdict"
ACCEPTED = "accepted"
INVALID = "invalid"
DUPLICATE = "duplicate"
UNMATCHED = "unmatched"
WITHHELD = "withheld"


class OnError(StrEnum):
    """How a load handles rejected rows."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadReport:
    """Row counts by outcome for one load. ``rows_read`` is the sum of the other counts."""

    table_name: str
    rows_read: int = 0
    rows_copies: int = 0
    rows_unmatched: int = 0
    rows_invalid: int = 0
    rows_duplicate_key: int = 0
    rows_withheld: int = 0
    rows_stored: int = 0


def has_verdict(*verdicts: str) -> Column:
    return F.col(VERDICT_COL).isin(*verdicts)


def with_verdict(
    conformed_df: DataFrame, is_unmatched: Column | None = None
) -> DataFrame:
    """Label conformed rows as accepted or invalid, or as unmatched where ``is_unmatched`` is true."""
    verdict = F.when(is_valid(), ACCEPTED).otherwise(INVALID)
    if is_unmatched is not None:
        verdict = F.when(is_unmatched, UNMATCHED).otherwise(verdict)
    return conformed_df.withColumn(VERDICT_COL, verdict)


class Batch:
    """Context manager that stages validated rows for loading into ``table``.

    The rows are staged once, partitioned by verdict. The input is therefore parsed only once, and the
    rows checked are exactly the rows written, even if the input changes or an executor is lost.
    ``counts`` holds the row count per verdict at staging time.
    """

    def __init__(self, warehouse: Warehouse, table: Table, validated_df: DataFrame):
        self.warehouse = warehouse
        self.table = table
        self.target = warehouse.table(table)
        self.base = self.target.current()
        self.scratch = Scratch(warehouse.spark)
        self._stage(_with_source_json(validated_df))

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.scratch.close()

    def check_keys(self, stored: DataFrame | None) -> None:
        """Reject rows that violate a foreign key, and all valid rows that violate a unique constraint.

        ``stored`` holds the existing rows that the batch could conflict with; pass None if the caller has
        already enforced uniqueness. The violating values are found first, using only the key columns.
        There are usually few, in which case they are broadcast so that the full rows are not shuffled.
        """
        valid_df = self._staged.filter(has_verdict(ACCEPTED))
        checks = []
        for foreign_key in self.table.foreign_keys:
            parent_keys_df = self.warehouse.read(foreign_key.parent).select(
                F.col(foreign_key.parent.primary_key).alias(foreign_key.column)
            )
            checks.append(
                (
                    find_orphan_keys(
                        self._staged, parent_keys_df, [foreign_key.column]
                    ),
                    "no_parent",
                    INVALID,
                )
            )
        for column in self.table.unique_columns:
            if stored is not None and column in valid_df.columns:
                checks.append(
                    (
                        find_duplicate_keys(valid_df, [column], stored).select(column),
                        "duplicate_key",
                        DUPLICATE,
                    )
                )
        tasks = [partial(self._search, violations_df) for violations_df, _, _ in checks]
        for violations_df, (_, rule, verdict) in zip(
            run_concurrently(self.warehouse.spark, tasks), checks
        ):
            if violations_df is not None:
                self.set_aside(violations_df, rule, verdict)

    def substitute(self, verdict: str, validated_df: DataFrame) -> None:
        """Replace all rows that have ``verdict`` with the rows of ``validated_df``."""
        self._stage(
            self.rows.filter(~has_verdict(verdict)).unionByName(
                with_block_id(_with_source_json(validated_df))
            )
        )

    def set_aside(self, values_df: DataFrame, rule: str, verdict: str) -> None:
        """Assign ``verdict`` to accepted rows that match ``values_df``, a single column of distinct values.

        Matching rows that already have this verdict also record the violation; other rows are unchanged.
        """
        (column,) = values_df.columns
        lookup_df = values_df.withColumn("_listed", F.lit(True))
        is_match = F.col("_listed") & has_verdict(ACCEPTED, verdict)
        flagged_df = flag_violations(
            lookup_join(self.rows, lookup_df, [column], "left", nulls_equal=True),
            [Rule(column, rule, is_match)],
        )
        self.rows = flagged_df.withColumn(
            VERDICT_COL, F.when(is_match, verdict).otherwise(F.col(VERDICT_COL))
        ).drop("_listed")
        if not fits_broadcast(lookup_df):
            # Restage so that downstream steps do not each repeat the shuffle.
            self._stage(self.rows)

    def fail_if_strict(self, on_error: OnError) -> None:
        """Raise ``LoadRejectedError`` if ``on_error`` is ``FAIL`` and any row was rejected."""
        if (
            OnError(on_error) is OnError.FAIL
            and self._may_have_refused()
            and (rejected_count := self._refused().count())
        ):
            reasons = ", ".join(
                f"{rule} ({count})"
                for rule, count in sorted(
                    count_violations_by_rule(self._refused()).collect()
                )
            )
            raise LoadRejectedError(
                f"{rejected_count} rows cannot be stored in {self.table.name}: {reasons}"
            )

    def settle_refused(self, on_error: OnError, token: Token | None = None) -> None:
        """Fail on rejected rows or copy them to the quarantine table, depending on ``on_error``."""
        self.fail_if_strict(on_error)
        self._quarantine(token)

    def accepted(self) -> DataFrame:
        """Return the accepted rows in the table's schema, assigning the next surrogate keys if the key column is absent."""
        accepted_df = self.rows.filter(has_verdict(ACCEPTED))
        primary_key = self.table.primary_key
        if primary_key is None or primary_key in accepted_df.columns:
            return accepted_df.select(*self.table.columns)
        if self.rows is not self._staged:
            # Rows excluded since staging leave gaps in the staged files' row positions.
            accepted_df = self.scratch.materialize(with_block_id(accepted_df))
        return assign_row_numbers(
            accepted_df, primary_key, self.target.greatest_key()
        ).select(*self.table.columns)

    def append(
        self,
        on_error: OnError,
        token: Token | None = None,
        prevalidated_df: DataFrame | None = None,
    ) -> LoadReport:
        """Apply the error policy to the rejected rows, then commit the accepted rows.

        The table is committed last and both steps are idempotent per ``token``, so a load interrupted
        between them is safe to rerun. ``prevalidated_df`` holds additional rows, in the table's schema, that
        the caller guarantees violate no rule or key constraint; they are written with the accepted rows.
        ``set_aside`` does not apply to them, so a load that withholds valid rows must stage all its rows
        and omit ``prevalidated_df``.
        """
        self.fail_if_strict(on_error)
        extra_dfs = [] if prevalidated_df is None else [prevalidated_df]
        write_tasks = [
            lambda: self.target.write(
                union_all([self.accepted(), *extra_dfs]), self.base
            ),
            lambda: self._quarantine(token),
        ]
        pending_write, rejected_counts = run_concurrently(
            self.warehouse.spark, write_tasks
        )
        accepted_count = (
            self.counts.total() - self.counts[UNMATCHED] - rejected_counts.total()
            if extra_dfs
            else pending_write.rows
        )
        stored_count = self.target.publish(pending_write, token=token)
        log.info("%s: stored %d rows", self.table.name, stored_count)
        return LoadReport(
            self.table.name,
            rows_read=self.counts.total() + pending_write.rows - accepted_count,
            rows_unmatched=self.counts[UNMATCHED],
            rows_invalid=rejected_counts[INVALID],
            rows_duplicate_key=rejected_counts[DUPLICATE],
            rows_withheld=self.counts.total()
            - self.counts[UNMATCHED]
            - rejected_counts.total()
            - accepted_count,
            rows_stored=stored_count,
        )

    def _stage(self, df: DataFrame) -> None:
        df, observation = _observe_verdict_counts(with_block_id(df))
        self.rows = self._staged = self.scratch.materialize(df, VERDICT_COL)
        self.counts = Counter(observation.get)

    def _search(self, violations_df: DataFrame) -> DataFrame | None:
        violations_df, observation = observe_metrics(violations_df, found=F.count("*"))
        materialized_df = self.scratch.materialize(violations_df)
        return materialized_df if observation.get["found"] else None

    def _refused(self) -> DataFrame:
        return self.rows.filter(has_verdict(INVALID, DUPLICATE))

    def _may_have_refused(self) -> bool:
        return (
            self.rows is not self._staged
            or self.counts[INVALID] + self.counts[DUPLICATE] > 0
        )

    def _quarantine(self, token: Token | None) -> Counter:
        """Copy the rejected rows to the quarantine table and return their counts by verdict."""
        if not self._may_have_refused():
            return Counter()
        rejected_df, observation = _observe_verdict_counts(self._refused())
        conformed_json = F.to_json(
            F.struct(
                *(name for name in self.table.columns if name in self.rows.columns)
            )
        )
        quarantine_df = rejected_df.select(
            F.lit(token.writer if token else uuid.uuid4().hex).alias("load_id"),
            F.split(BROKEN_RULES_COL, ",").alias("broken_rules"),
            F.coalesce(SOURCE_ROW_COL, conformed_json).alias("source_row"),
        )
        quarantine_table = self.warehouse.quarantine(self.table).create()
        if quarantined_count := quarantine_table.publish(
            quarantine_table.write(quarantine_df), token=token
        ):
            log.warning(
                "%s: %d rows went to the quarantine", self.table.name, quarantined_count
            )
        return Counter(observation.get)


def _observe_verdict_counts(df: DataFrame) -> tuple[DataFrame, Observation]:
    verdicts = (ACCEPTED, INVALID, DUPLICATE, UNMATCHED, WITHHELD)
    return observe_metrics(
        df, **{verdict: F.count_if(has_verdict(verdict)) for verdict in verdicts}
    )


def _with_source_json(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        SOURCE_ROW_COL,
        F.when(has_verdict(INVALID, UNMATCHED), F.to_json(SOURCE_ROW_COL)),
    )
