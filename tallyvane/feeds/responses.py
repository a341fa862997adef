"""Parse response bodies and validate their records. All steps are shuffle-free and streamable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane.feeds.bodies import parse_body
from tallyvane.feeds.formats import NO_DATA_ERRORS, Feed
from tallyvane.functions.parsing import is_unparseable, parse_as


def decode(responses: DataFrame, feed: Feed, keys: Sequence[str] | None) -> DataFrame:
    """Parse the response bodies and add four columns.

    - ``status``: ``no_body``, ``error`` (reported by the service), ``ok`` or ``malformed``.
    - ``error_text``: the service's error message.
    - ``reason``: the rejection reason, or null if the response is valid.
    - ``records``: the records of an ok response, with ``keys`` (all keys if None) as strings.
    """

    def is_record(record: Column) -> Column:
        identifiers = [record[key] for key in feed.identified_by]
        return (F.coalesce(*identifiers) if identifiers else record).isNotNull()

    status = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnotnull("error_text"), "error")
        .when(F.forall("records", is_record), "ok")
        .otherwise("malformed")
    )
    # The generator blocks predicate pushdown, so downstream filters don't reparse the body.
    return (
        responses.select("*", F.inline(F.array(parse_body(F.col("body"), feed, keys))))
        .withColumn("status", status)
        .withColumns(
            {
                "records": F.expr("if(status = 'ok', records, null)"),
                "reason": _response_rejection_reason(feed),
            }
        )
    )


def with_status(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add status columns and ``record_count``. Cheaper than :func:`decode`: no fields are read."""
    decoded = decode(responses, feed, keys=[])
    return decoded.withColumn("record_count", F.array_size("records")).drop("records")


def flatten(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid responses into one typed row per record; keep one row per rejected response.

    Request columns are preserved. ``record_pos`` is the zero-based array index. Rejected rows
    have a ``reason`` and the ``raw`` body or record.
    """
    request_columns = decoded.drop(
        "body", "status", "error_text", "records", "reason"
    ).columns
    return (
        decoded.withColumn("raw", F.expr("if(reason is null, null, body)"))
        .selectExpr(
            *request_columns,
            "reason",
            "raw",
            "posexplode_outer(if(reason is null, records, null)) as (record_pos, record)",
        )
        .filter("reason is not null or record_pos is not null")
        .withColumns(
            {
                field.column: parse_as(F.col("record")[field.key], field.data_type)
                for field in feed.fields
            }
        )
        .withColumn("reason", F.coalesce("reason", *_record_rejection_reasons(feed)))
        .withColumn(
            "raw", F.expr("if(reason is null, null, coalesce(to_json(record), raw))")
        )
        .drop("record")
    )


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Decode and flatten responses into accepted and rejected rows."""
    return flatten(decode(responses, feed, feed.keys), feed)


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter("reason is null").drop("reason", "raw")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the responses and records that failed validation, ready for a quarantine table."""
    return validated.filter("reason is not null").select(
        "seq", "company_id", "record_pos", "reason", "raw"
    )


def _response_rejection_reason(feed: Feed) -> Column:
    known_errors = F.create_map(
        *[F.lit(text) for pair in NO_DATA_ERRORS.items() for text in pair]
    )
    error_reason = F.coalesce(
        F.try_element_at(known_errors, "error_text"), F.lit("other_error")
    )
    status = F.col("status")
    return (
        F.when(status == "ok", F.expr(feed.request_fault))
        .when(status == "error", error_reason)
        .otherwise(status)
    )


def _record_rejection_reasons(feed: Feed) -> list[Column]:
    reasons = []
    for field in feed.fields:
        text = F.col("record")[field.key]
        value = F.col(field.column)
        if field.data_type != "string" and (feed.strict or field.required):
            reasons.append(
                F.when(is_unparseable(text, value), f"unreadable_{field.column}")
            )
        if field.required:
            reasons.append(F.when(value.isNull(), f"missing_{field.column}"))
    return reasons
