"""Input table schemas and the key columns shared across jobs."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPANY_YEAR = ["company_id", "fiscal_year"]
PRICE_KEY = ["company_id", "price_date"]
STATEMENT_KEY = ["statement_type", "company_id", "fiscal_year", "period_type"]
LINE_KEY = [*STATEMENT_KEY, "tid"]

# Landing tables for data service responses: arrival sequence, request parameters and raw body.
LANDED = {
    "catalog_responses": "seq bigint, fetched_at timestamp, body string",
    "profile_responses": "seq bigint, company_id bigint, fetched_at timestamp, body string",
    "statement_responses": """
        seq bigint, company_id bigint, fiscal_year int, period_type string,
        statement_type string, fetched_at timestamp, body string""",
    "price_responses": """
        seq bigint, company_id bigint, start_date date, end_date date,
        fetched_at timestamp, body string""",
}

STORED = {
    "ticker_catalog": "catalog_pos bigint, company_id bigint, ticker string, company_name string",
    "companies": """
        company_id bigint, ticker string, company_name string, sector_name string,
        fyear_end int, employees bigint, loaded_at timestamp""",
    "statement_lines": """
        statement_type string, company_id bigint, fiscal_year int, period_type string, tid bigint,
        line_id string, ticker string, standardised_name string, item_uid bigint,
        parent_tid bigint, display_level int, check_possible string,
        value_assigned bigint, value_calculated bigint, value_chosen bigint""",
    "price_quotes": """
        seq bigint, company_id bigint, price_date date, close_adj double, split_coef double,
        received_at timestamp""",
    "filings": "company_id bigint, fiscal_year int, filing_date date",
    "watchlists": "list_id bigint, ticker string",
    "line_weights": """
        metric string, statement_type string, tid bigint, standardised_name string, weight int""",
}

INPUTS = LANDED | STORED

# (stored type, declared type) pairs that convert losslessly on read.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp_ntz", "timestamp"),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@cache
def parse(columns: str) -> StructType:
    """Parse DDL column definitions into a schema."""
    return StructType.fromDDL(columns)


def check_columns(
    actual_schema: StructType, declared_schema: StructType, table_name: str
) -> None:
    """Validate that every declared column exists with a compatible type.

    Spark would otherwise silently read a missing column as null.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in declared_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual != expected and (actual, expected) not in _COMPATIBLE_TYPES:
            errors.append(
                f"{field.name} should be {expected} but is {actual or 'absent'}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimiser recognises as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
