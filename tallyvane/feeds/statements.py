"""Extract statement lines from responses, either as reported (for analysis) or staged for loads."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.feeds.formats import STATEMENT
from tallyvane.feeds.responses import get_accepted_records, decode, flatten
from tallyvane.operators.dedup import keep_latest
from tallyvane.sources.schemas import LINE_KEY, STATEMENT_KEY
from tallyvane.universe.companies import CompanyFilter
from tallyvane.universe.requests import StatementRequests
from tallyvane.universe.tickers import find_companies_by_tickers, with_ticker

VALUE_COLUMNS = ("value_assigned", "value_calculated", "value_chosen")
_DERIVED_COLUMNS = ("line_pos", "ticker", "line_id")


class StatementTable(NamedTuple):
    """Statement lines for a set of requests, and the requests with no valid response."""

    lines: DataFrame
    unanswered: DataFrame


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add ``line_id``, such as ``1_2012_fy_3``. It is only unique within a statement type."""
    id_columns = ["company_id", "fiscal_year", "period_type", "tid"]
    return lines.withColumn("line_id", F.concat_ws("_", *id_columns))


def fill_nulls_with_zero(lines: DataFrame) -> DataFrame:
    """Replace null numbers with 0 and null strings with "0", as the stored tables expect."""
    return lines.fillna(0).fillna("0")


def get_landed_lines(validated: DataFrame) -> DataFrame:
    """Deduplicate lines by key, keeping the last record of the latest response with that key."""
    latest = keep_latest(
        get_accepted_records(validated).drop("fetched_at"),
        LINE_KEY,
        ["seq", "record_pos"],
    )
    return latest.drop("record_pos").withColumnRenamed("seq", "source_seq")


def build_staged_lines(
    validated: DataFrame, catalog: DataFrame, zero_fill: bool = True
) -> DataFrame:
    """Stage the landed lines for storage by adding ``ticker`` and ``line_id``.

    ``zero_fill`` makes missing values look like reported zeros; disable it to preserve nulls.
    """
    lines = with_line_id(with_ticker(get_landed_lines(validated), catalog))
    return fill_nulls_with_zero(lines) if zero_fill else lines


def statement_table(
    responses: DataFrame,
    catalog: DataFrame,
    tickers: DataFrame | Iterable[str],
    requests: StatementRequests = StatementRequests(),
    extra_fields: Sequence[str] = (),
) -> StatementTable:
    """Return long-format line items for ``tickers`` from each request's latest valid response.

    Lines are returned as reported: duplicates are kept, values are not truncated, and missing or
    unparseable values are null. ``extra_fields`` lists additional payload keys to include.
    """
    as_reported_fields = [
        field._replace(data_type="double") if field.column in VALUE_COLUMNS else field
        for field in STATEMENT.fields
    ]
    feed = replace(STATEMENT, fields=tuple(as_reported_fields), strict=False)
    feed = feed.carrying(extra_fields, beside=[*responses.columns, *_DERIVED_COLUMNS])
    companies = find_companies_by_tickers(catalog, tickers)
    company_filter = CompanyFilter(companies)
    valid_responses = (
        decode(company_filter.at_scan(requests.matching(responses)), feed, feed.keys)
        .filter("reason is null")
        .drop("body")
    )
    latest = scratch.checkpoint(
        company_filter.afterwards(keep_latest(valid_responses, STATEMENT_KEY, ["seq"]))
    )
    enriched = with_ticker(latest, catalog).withColumn(
        "body", F.lit(None).cast("string")
    )
    lines = with_line_id(get_accepted_records(flatten(enriched, feed)))
    line_pos = F.col("record_pos").alias("line_pos")
    return StatementTable(
        lines=lines.select(
            *STATEMENT_KEY, line_pos, "ticker", "line_id", *feed.columns
        ),
        unanswered=requests.grid(companies).join(latest, STATEMENT_KEY, "left_anti"),
    )
