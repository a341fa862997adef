"""Plan and batch requests to the data service."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvane.feeds.formats import NO_DATA_ERRORS, PRICE, STATEMENT, STATEMENT_TYPES
from tallyvane.feeds.responses import with_status
from tallyvane.operators.ranking import with_position
from tallyvane.operators.sampling import exact_sample
from tallyvane.operators.skew import skew_join
from tallyvane.universe.companies import (
    Companies,
    distinct_companies,
    filter_by_companies,
)

# Statement types required to compute ROIC.
ROIC_STATEMENT_TYPES = ("bs", "pl")

_REQUEST_KEY = ["company_id", "fiscal_year", "period_type", "statement_type"]


def _validate_statement_types(
    statement_types: Sequence[str], allowed: Sequence[str]
) -> None:
    if not statement_types or not set(statement_types) <= set(allowed):
        raise ValueError(
            f"statement types must be among {allowed}, not {statement_types!r}"
        )


@dataclass(frozen=True)
class StatementRequests:
    """The statements to request for each company: every combination of year, period and type."""

    fiscal_years: Sequence[int] = range(2008, 2018)
    period_types: Sequence[str] = ("fy",)
    statement_types: Sequence[str] = ROIC_STATEMENT_TYPES

    def __post_init__(self):
        _validate_statement_types(self.statement_types, STATEMENT_TYPES)

    def grid(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per requested statement, avoiding a join."""
        for name, values in self._axes().items():
            data_type = "int" if name == "fiscal_year" else "string"
            df = df.withColumn(
                name, F.explode(F.lit(values).cast(f"array<{data_type}>"))
            )
        return df

    def matching(self, df: DataFrame, companies: Companies = None) -> DataFrame:
        """Filter lines or responses to the requested statements for the given companies."""
        for name, values in self._axes().items():
            df = df.filter(F.col(name).isin(values))
        return filter_by_companies(df, companies)

    def _axes(self) -> dict[str, list]:
        return {
            "fiscal_year": sorted(set(self.fiscal_years)),
            "period_type": sorted(set(self.period_types)),
            "statement_type": sorted(set(self.statement_types)),
        }


def find_pending_requests(
    catalog: DataFrame,
    lines: DataFrame,
    responses: DataFrame,
    requests: StatementRequests = StatementRequests(),
) -> DataFrame:
    """Return pending statement requests with their attempt count and last attempt time.

    A request is resolved once its statement is stored, received, or known not to exist.
    """
    is_resolved = F.expr("reason is null or reason = 'statement_not_found'")
    attempt_stats = (
        with_status(requests.matching(responses), STATEMENT)
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.bool_or(is_resolved).alias("settled"),
        )
    )
    return (
        requests.grid(distinct_companies(catalog))
        .join(
            requests.matching(lines).select(*_REQUEST_KEY).distinct(),
            _REQUEST_KEY,
            "left_anti",
        )
        .join(attempt_stats, _REQUEST_KEY, "left")
        .filter("settled is not true")
        .selectExpr(
            *_REQUEST_KEY, "coalesce(attempts, 0) as attempts", "last_attempt_at"
        )
    )


def find_pending_price_ranges(responses: DataFrame) -> DataFrame:
    """Return the maximal date ranges that were requested but have no successful response.

    A no-data response counts as successful. Each range becomes a +1 delta on its start date and
    a -1 delta on the day after its end. Deltas are summed by day, so a company has at most one
    row per day regardless of how often it is polled.
    """
    is_answered = F.isnull("reason") | F.col("error_text").isin(*NO_DATA_ERRORS)
    daily_deltas = (
        with_status(responses.filter("start_date <= end_date"), PRICE)
        .withColumn("answered", is_answered)
        .selectExpr(
            "*", "stack(2, start_date, 1, date_add(end_date, 1), -1) as (day, step)"
        )
        .groupBy("company_id", "day")
        .agg(
            F.sum("step").alias("calls"),
            F.expr("sum(if(answered, step, 0))").alias("answers"),
        )
    )
    window = Window.partitionBy("company_id").orderBy("day")
    is_open = (F.sum("calls").over(window) > 0) & (F.sum("answers").over(window) == 0)
    return (
        daily_deltas.withColumn("is_open", is_open)
        .withColumn("was_open", F.lag("is_open", default=False).over(window))
        .filter("is_open != was_open")
        .withColumn("end_date", F.date_sub(F.lead("day").over(window), 1))
        .filter("is_open")
        .selectExpr("company_id", "day as start_date", "end_date")
    )


def missing_companies(
    catalog: DataFrame,
    lines: DataFrame,
    statement_types: Sequence[str] = ROIC_STATEMENT_TYPES,
) -> DataFrame:
    """For each statement type, return the catalog rows whose company has no stored lines."""
    _validate_statement_types(statement_types, ROIC_STATEMENT_TYPES)
    types = sorted(set(statement_types))
    join_keys = ["statement_type", "company_id"]
    loaded = (
        lines.filter(F.col("statement_type").isin(types)).select(*join_keys).distinct()
    )
    expected = catalog.select(
        F.explode(F.lit(types)).alias("statement_type"),
        "catalog_pos",
        "company_id",
        "ticker",
    )
    return skew_join(expected, loaded, join_keys, "left_anti")


def sample_missing_tickers(
    catalog: DataFrame,
    lines: DataFrame,
    statement_type: str = "bs",
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size`` catalog rows missing the statement type; fail if there are fewer."""
    candidates = missing_companies(catalog, lines, [statement_type]).drop(
        "statement_type"
    )
    return exact_sample(candidates, "catalog_pos", size, seed)


def build_request_batches(companies: DataFrame, batch_size: int = 25) -> DataFrame:
    """Assign companies, ordered by ID, to consecutive batches numbered from 0."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    return with_position(distinct_companies(companies), [], ["company_id"]).selectExpr(
        "company_id",
        f"position div {batch_size:d} as batch_no",
        f"cast(position % {batch_size:d} as int) as batch_slot",
    )
