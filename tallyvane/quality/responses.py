"""Data quality checks on raw feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.feeds.formats import FEEDS
from tallyvane.feeds.responses import decode, with_status
from tallyvane.operators.union import union_by_name
from tallyvane.sources.dataset import Dataset


def response_rejects(dataset: Dataset) -> DataFrame:
    """Return invalid responses from all feeds, each with its rejection reason and raw body."""
    checked_responses = union_by_name(
        with_status(dataset.landed(feed.table), feed).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in FEEDS
    )
    return checked_responses.filter("reason is not null").select(
        "feed", "seq", "company_id", "reason", "error_text", "body"
    )


def payload_fields(dataset: Dataset) -> DataFrame:
    """Count how often each field appears in each feed's records, to detect schema drift."""
    records = union_by_name(
        decode(dataset.landed(feed.table), feed, keys=None).select(
            F.lit(feed.name).alias("feed"), "seq", F.explode("records").alias("record")
        )
        for feed in FEEDS
    )
    # Count each record once: at its first key, or at the null key emitted for an empty record.
    field_counts = scratch.checkpoint(
        records.selectExpr(
            "feed", "seq", "posexplode_outer(record) as (place, field_name, value)"
        )
        .groupBy("feed", "field_name")
        .agg(
            F.count("*").alias("records_with"),
            F.expr("count_if(value != '')").alias("records_filled"),
            F.expr("count_if(coalesce(place, 0) = 0)").alias("records_opened"),
            F.min("seq").alias("first_seq"),
        )
    )
    feed_totals = field_counts.groupBy("feed").agg(
        F.sum("records_opened").alias("records")
    )
    return (
        field_counts.filter("field_name is not null")
        .join(F.broadcast(feed_totals), "feed")
        .selectExpr(
            "feed",
            "field_name",
            "records_with",
            "records_filled",
            "records_with / records as share",
            "first_seq",
        )
    )
