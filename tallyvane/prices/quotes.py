"""Deduplication and validation of raw quotes into current prices."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane.functions.numeric import is_finite, nan_to_null
from tallyvane.operators.dedup import keep_latest
from tallyvane.sources.schemas import PRICE_KEY


class DateRange(NamedTuple):
    """An inclusive date range from ``start`` to ``end``."""

    start: dt.date = dt.date(2017, 1, 1)
    end: dt.date = dt.date(2017, 1, 31)

    @classmethod
    def parse(
        cls, start: dt.date | str | None, end: dt.date | str | None
    ) -> "DateRange":
        """Parse a date range. Pass both bounds, or neither for the default range."""
        if start is None and end is None:
            return cls()
        if start is None or end is None:
            raise ValueError("give both a start date and an end date, or neither")
        return cls(dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end)))

    def holds(self, date_col: str) -> Column:
        """Return a predicate that is true where ``date_col`` is within the range."""
        return F.col(date_col).between(
            *[F.lit(bound.isoformat()).cast("date") for bound in self]
        )


def replace_nan_with_null(quotes: DataFrame) -> DataFrame:
    """Replace NaN with null in ``close_adj`` and ``split_coef``."""
    return quotes.withColumns(
        {name: nan_to_null(name) for name in ("close_adj", "split_coef")}
    )


def is_finite_positive(value: Column) -> Column:
    """Check that a value is finite and positive, as a valid close or split coefficient must be."""
    return is_finite(value) & (value > 0)


def current_prices(quotes: DataFrame) -> DataFrame:
    """Deduplicate to the latest quote for each company and date, even if its close is missing.

    A merged price table has no ``seq`` column. It is already deduplicated and needs no shuffle.
    """
    if "seq" not in quotes.columns:
        return replace_nan_with_null(quotes)
    quote_versions = quotes.selectExpr(
        *PRICE_KEY, "close_adj", "split_coef", "seq as source_seq"
    )
    return replace_nan_with_null(keep_latest(quote_versions, PRICE_KEY, ["source_seq"]))


def get_valid_prices(quotes: DataFrame) -> DataFrame:
    """Return the current prices with a valid close, never falling back to an older version."""
    valid_prices = current_prices(quotes).filter(is_finite_positive(F.col("close_adj")))
    return valid_prices.select(*PRICE_KEY, "close_adj")
