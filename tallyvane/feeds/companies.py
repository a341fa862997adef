"""Extract the company catalog and company profiles from validated responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.feeds.formats import CATALOG, PROFILE
from tallyvane.feeds.responses import get_accepted_records
from tallyvane.operators.dedup import keep_latest


def get_landed_catalog(screened: DataFrame) -> DataFrame:
    """Return each company's first entry in the latest catalog response that lists it."""
    entries = get_accepted_records(screened).select(
        *CATALOG.columns, "seq", "record_pos"
    )
    latest = keep_latest(entries, ["company_id"], ["seq", -F.col("record_pos")])
    return latest.selectExpr(*CATALOG.columns, "seq as source_seq")


def landed_profiles(screened: DataFrame) -> DataFrame:
    """Return the latest profile per company, keyed by the requested id, not the payload's id."""
    profiles = get_accepted_records(screened).selectExpr(
        "company_id", *PROFILE.columns, "fetched_at as loaded_at", "seq as source_seq"
    )
    return keep_latest(profiles, ["company_id"], ["source_seq"])
