"""Load jobs for the company catalog and company profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.feeds.companies import get_landed_catalog, landed_profiles
from tallyvane.feeds.formats import CATALOG, PROFILE
from tallyvane.feeds.responses import (
    get_accepted_records,
    validate_responses,
    with_status,
)
from tallyvane.operators.dedup import keep_latest
from tallyvane.operators.skew import skew_join
from tallyvane.plans.load import Load, quarantining


class NoUsableResponseError(RuntimeError):
    """Raised when a download has no usable response, so loading it would erase existing data."""


def load_catalog(load: Load) -> DataFrame:
    """Overwrite the catalog with the downloaded company list and return it."""
    responses = load.data.landed(CATALOG.table)
    warehouse = load.warehouse
    with quarantining(
        validate_responses(responses, CATALOG), CATALOG, warehouse, load.step()
    ) as validated:
        # An empty page has no records but is still a valid response.
        if get_accepted_records(validated).isEmpty():
            if with_status(responses, CATALOG).filter("reason is null").isEmpty():
                raise NoUsableResponseError(
                    "no download of the company list can be read"
                )
        warehouse.catalog.overwrite(get_landed_catalog(validated), load.step())
    return warehouse.catalog.read()


def append_profiles(load: Load, per_stored_row: bool = False) -> DataFrame:
    """Append each company's landed profile without checking for duplicates.

    With ``per_stored_row``, append one copy per existing row for the company, which may be zero.
    Returns the full table with an ``appended`` column that flags the new rows.
    """
    table = load.warehouse.companies
    table.seed(
        load.data.or_empty("companies").withColumn(
            "load_id", F.lit(None).cast("string")
        )
    )
    validated = validate_responses(load.data.landed(PROFILE.table), PROFILE)
    with quarantining(validated, PROFILE, load.warehouse, load.step()):
        profiles = landed_profiles(validated).withColumn("load_id", F.lit(load.load_id))
        if per_stored_row:
            profiles = skew_join(
                table.read().select("company_id"), profiles, ["company_id"]
            )
        table.append(profiles, load.step())
    is_appended = F.col("load_id").eqNullSafe(load.load_id)
    return table.read().withColumn("appended", is_appended).drop("load_id")


def upsert_profiles(load: Load) -> DataFrame:
    """Upsert the latest profile per company. Failed responses never overwrite a stored profile."""
    profiles = load.warehouse.profiles
    profiles.seed(
        keep_latest(load.data.or_empty("companies"), ["company_id"], ["loaded_at"])
    )
    validated = validate_responses(load.data.landed(PROFILE.table), PROFILE)
    with quarantining(validated, PROFILE, load.warehouse, load.step()):
        profiles.upsert(landed_profiles(validated), load.step())
    return profiles.rows_after(load.load_id)
