"""Incrementally maintained aggregates over a detail table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.joins import null_safe_filter_join
from clickyield.scratch import materialize
from clickyield.store.table_set import Draft, Table


@dataclass(frozen=True)
class Rollup:
    """A `detail` table and its aggregate table, `totals`.

    `summarize` aggregates detail rows into rows of the totals table. Its measures must be
    additive, such as counts and sums. Each upsert then applies a delta to the totals: the
    aggregate of the new rows minus the aggregate of the rows they replace.
    """

    detail: Table
    totals: Table
    summarize: Callable[[DataFrame], DataFrame]

    def upsert(self, draft: Draft, updates: DataFrame) -> None:
        """Upsert materialized `updates` into the detail table and update the affected totals."""
        if draft.was_written(self.detail):
            replaced = null_safe_filter_join(
                draft.read(self.detail), updates, self.detail.key, "left_semi"
            )
            deltas = materialize(self._moves(updates, replaced))
            current_totals = null_safe_filter_join(
                draft.read(self.totals), deltas, self.totals.key, "left_semi"
            )
            totals = self._added_up(current_totals.unionByName(deltas))
        else:
            totals = self.summarize(updates)
        draft.upsert(self.totals, totals)
        draft.upsert(self.detail, updates)

    @property
    def _measures(self) -> list[str]:
        return [
            name
            for name in self.totals.schema.fieldNames()
            if name not in self.totals.key
        ]

    def _added_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._measures)
        return df.groupBy(*self.totals.key).agg(*sums)

    def _moves(self, updates: DataFrame, replaced: DataFrame) -> DataFrame:
        retractions = self.summarize(replaced).withColumns(
            {name: -F.col(name) for name in self._measures}
        )
        deltas = self._added_up(self.summarize(updates).unionByName(retractions))
        return deltas.filter(reduce(or_, (F.col(name) != 0 for name in self._measures)))
