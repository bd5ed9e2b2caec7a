"""Bin values into labeled bands using fixed thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted, string_literal


@dataclass(frozen=True)
class Bands:
    """Labeled bins, where `labels[i]` covers the half-open interval `[bounds[i], bounds[i + 1])`.

    All other values map to `otherwise`, including nulls and values below the first bound.
    """

    bounds: tuple[float, ...]
    labels: tuple[str, ...]
    otherwise: str

    def __post_init__(self) -> None:
        if not self.labels or len(self.bounds) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one bound more than labels"
            )
        if any(low >= high for low, high in pairwise(self.bounds)):
            raise ValueError("band bounds must rise")

    def as_sql(self, column: str) -> str:
        """Return a SQL CASE expression that maps `column` to its band label, for use in a view."""
        quoted_column = quoted(column)
        when_clauses = " ".join(
            f"WHEN {quoted_column} >= {low} AND {quoted_column} < {high} THEN {string_literal(label)}"
            for (low, high), label in zip(
                pairwise(self.bounds), self.labels, strict=True
            )
        )
        return f"CASE {when_clauses} ELSE {string_literal(self.otherwise)} END"

    def classify(self, column: str) -> Column:
        """Map `column` to its band label."""
        return expr(self.as_sql(column))


# Volume bands for the bill count per category and month.
BILL_BANDS = Bands(bounds=(0, 100, 200, 300), labels=("D", "C", "B"), otherwise="A")
