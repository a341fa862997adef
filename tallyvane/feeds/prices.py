"""Extract daily prices from validated responses."""

from pyspark.sql import DataFrame

from tallyvane.feeds.formats import PRICE
from tallyvane.feeds.responses import get_accepted_records
from tallyvane.operators.dedup import keep_latest
from tallyvane.sources.schemas import PRICE_KEY


def landed_prices(screened: DataFrame) -> DataFrame:
    """Deduplicate prices by company and date, keeping the last record of the latest response."""
    prices = get_accepted_records(screened).select(
        "company_id", *PRICE.columns, "seq", "record_pos"
    )
    latest = keep_latest(prices, PRICE_KEY, ["seq", "record_pos"])
    return latest.drop("record_pos").withColumnRenamed("seq", "source_seq")
