"""Load every profile field that the service returns, evolving the table schema as needed."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.feeds.bodies import parse_raw_fields
from tallyvane.feeds.formats import PROFILE
from tallyvane.feeds.responses import get_accepted_records, validate_responses
from tallyvane.plans.load import Load, quarantining, split_seq_ranges
from tallyvane.universe.companies import filter_by_companies

# Each field becomes a column, and tables much wider than this perform poorly.
MAX_FIELDS = 2000


def field_to_column(field: str) -> str:
    """Encode a field as a safe, unique column name: ``sectorName`` becomes ``f_sector_name``."""

    def escape_char(match: re.Match) -> str:
        return (
            f"_{match[0].lower()}"
            if "A" <= match[0] <= "Z"
            else f"_0{ord(match[0]):x}_"
        )

    return "f_" + re.sub("[^a-z0-9]", escape_char, field)


def column_to_field(column: str) -> str:
    """Decode a column name produced by :func:`field_to_column`."""

    def unescape_char(match: re.Match) -> str:
        return match[1].upper() if match[1] else chr(int(match[2], 16))

    return re.sub("_([a-z])|_0([0-9a-f]+)_", unescape_char, column.removeprefix("f_"))


def load_profile_fields(load: Load, num_batches: int = 2) -> DataFrame:
    """Append profiles not yet stored for known companies, and return the table in long format.

    Responses are appended in successive batches covering equal ``seq`` ranges.
    """
    table = load.warehouse.profile_fields
    responses = load.data.landed(PROFILE.table)
    seq_ranges = split_seq_ranges(responses, num_batches)
    validated = validate_responses(responses.withColumn("sent", F.col("body")), PROFILE)
    with quarantining(validated, PROFILE, load.warehouse, load.step()):
        profiles = get_accepted_records(validated).select(
            F.col("seq").alias("source_seq"),
            "company_id",
            parse_raw_fields("sent").alias("fields"),
        )
        filtered = filter_by_companies(profiles, load.data["companies"])
        new_profiles = scratch.materialize_to_parquet(
            filtered.join(table.read(), "source_seq", "left_anti")
        )
    for first_seq, last_seq in seq_ranges:
        batch = new_profiles.filter(F.col("source_seq").between(first_seq, last_seq))
        table.append(_to_wide_format(batch), load.step(last_seq))
    scratch.delete_materialized(new_profiles)
    stored = table.read()
    field_cols = stored.drop(*table.schema.names).columns
    field_map = F.create_map(
        *[part for name in field_cols for part in (F.lit(column_to_field(name)), name)]
    )
    unpivoted = F.explode(field_map.cast("map<string, string>")).alias(
        "field_name", "field_value"
    )
    return stored.select(*table.schema.names, unpivoted).filter(
        "field_value is not null"
    )


def _to_wide_format(profiles: DataFrame) -> DataFrame:
    fields = (
        profiles.select(F.explode(F.map_keys("fields"))).distinct().take(MAX_FIELDS + 1)
    )
    if len(fields) > MAX_FIELDS:
        raise ValueError(f"the profiles have more than {MAX_FIELDS} different fields")
    field_cols = [
        F.col("fields")[field].alias(field_to_column(field)) for (field,) in fields
    ]
    return profiles.select("source_seq", "company_id", *field_cols)
