"""Cascading deletes of dimension rows and the fact rows that reference them."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.operators.cascade import children_of, not_referring_to, surviving
from wattmart.operators.joins import lookup_join
from wattmart.schema.spec import Table
from wattmart.scratch import Scratch
from wattmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeletionReport:
    table_name: str
    rows_before: int
    rows_deleted: int


def delete_with_cascade(
    warehouse: Warehouse, parent: Table, condition: Column
) -> list[DeletionReport]:
    """Delete the rows of ``parent`` that match ``condition`` and all fact rows that reference them.

    Fact rows are deleted first, so an interrupted job leaves no orphans and a rerun can find the
    remaining work from the parent table. Only monthly partitions with deleted rows are rewritten.
    """
    dimension = warehouse.table(parent)
    facts = [(warehouse.table(child), fk_col) for child, fk_col in children_of(parent)]
    facts = [(fact, fk_col) for fact, fk_col in facts if fact.exists()]
    initial_counts = {
        table: table.row_count() for table in (*(fact for fact, _ in facts), dimension)
    }
    base_versions = {table: table.current() for table in initial_counts}

    with Scratch(warehouse.spark) as scratch:
        keys_df = scratch.materialize(
            dimension.read().filter(condition).select(parent.primary_key)
        )
        min_key, max_key = keys_df.agg(
            F.min(parent.primary_key), F.max(parent.primary_key)
        ).first()
        if min_key is not None:
            for fact, fk_col in facts:
                in_range_df = fact.read().filter(
                    F.col(fk_col).between(min_key, max_key)
                )
                if partitions := fact.sections_of(
                    lookup_join(in_range_df, keys_df.toDF(fk_col), [fk_col], "semi")
                ):
                    fact.replace(
                        not_referring_to(fact.read(partitions), fk_col, keys_df),
                        partitions,
                        base=base_versions[fact],
                    )
            dimension.replace(
                surviving(dimension.read(), condition), base=base_versions[dimension]
            )

    reports = [
        DeletionReport(table.spec.name, count, count - table.row_count())
        for table, count in initial_counts.items()
    ]
    for report in reports:
        log.info(
            "%s: deleted %d of %d rows",
            report.table_name,
            report.rows_deleted,
            report.rows_before,
        )
    return reports
