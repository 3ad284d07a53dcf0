"""The shared stages of cohort analysis over one sales history.

``CohortModel`` names the stages once so that every job builds on the same lazy plans:

* ``kept``: de-duplicated, typed, kept lines (guests included);
* ``report``: kept lines of known customers;
* ``rollup``: one row per (customer, month) of report lines;
* ``histories``: one row per customer with its first purchase and months, guests as a null email;
* ``customers``: the rows of ``histories`` with a customer, with cohort labels;
* ``cells`` and ``sizes``: the cohort cells and cohort sizes of the requested cohort types.

With a ``scope`` (for example ``brand_id``), every stage is computed separately per scope key in
the same job: customers, first purchases, fills and offset sets never cross scopes.

Without a ``stage_folder`` nothing is computed until a job runs an action. With one, the stages
that several later steps read (histories, and cells with sizes) are written there as Parquet
tables the first time they are asked for and read back from then on: each is computed once, the
plans that follow start from small tables, and a lost executor only costs the stage it was in.
Jobs that return lines read the kept lines several times; with ``stage_lines``, a new folder, these are
written there and read back too, so that lines are cleaned and de-duplicated once.
Both folders should lie under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cells import cells_of, cohort_totals, sizes_of
from cohortlens.operators.customers import (
    COHORT_TYPES,
    customer_month_rollup,
    labelled_customers,
    per_customer,
    purchase_histories,
)
from cohortlens.operators.lines import clean_history, report_lines


class CohortModel:
    """Lazy cohort stages over a raw export-lines table."""

    def __init__(self, export_lines: DataFrame, cohort_types=COHORT_TYPES, scope=(), stage_folder: str | None = None, stage_lines: str | None = None):
        self.export_lines = export_lines
        self.cohort_types = tuple(cohort_types)
        self.scope = tuple(scope)
        self.stage_folder = stage_folder.rstrip("/") if stage_folder else None
        self.stage_lines = stage_lines

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        if not self.stage_folder:
            return df
        path = f"{self.stage_folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def kept(self) -> DataFrame:
        kept = clean_history(self.export_lines, self.scope)
        if not self.stage_lines:
            return kept
        kept.write.parquet(self.stage_lines)
        return kept.sparkSession.read.parquet(self.stage_lines)

    @cached_property
    def report(self) -> DataFrame:
        return report_lines(self.kept)

    @cached_property
    def rollup(self) -> DataFrame:
        lines = self.report if self.stage_lines else report_lines(clean_history(self.export_lines, self.scope, by_month=True))
        return customer_month_rollup(lines, self.scope)

    @cached_property
    def histories(self) -> DataFrame:
        histories = per_customer(
            self.export_lines, lambda lines: purchase_histories(customer_month_rollup(lines, self.scope), self.scope), self.scope
        )
        return self._staged("histories", histories)

    @cached_property
    def customers(self) -> DataFrame:
        known = self.histories.filter(F.col("customer_email").isNotNull())
        return labelled_customers(known.drop("last_day"), self.cohort_types, self.scope)

    @cached_property
    def _totals(self) -> DataFrame:
        return self._staged("totals", cohort_totals(self.customers, self.cohort_types, self.scope))

    @cached_property
    def cells(self) -> DataFrame:
        return cells_of(self._totals)

    @cached_property
    def sizes(self) -> DataFrame:
        return sizes_of(self._totals, self.scope)
