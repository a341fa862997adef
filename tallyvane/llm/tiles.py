"""Blocked row comparison that salts skewed blocks into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.skew import skew_join


def find_skewed_blocks(df: DataFrame, load: Column, max_load: int) -> DataFrame:
    """Return each ``block`` whose total load exceeds ``max_load``, with its salt count ``parts``."""
    salt_counts = df.groupBy("block").agg(F.ceil(F.sum(load) / max_load).alias("parts"))
    return scratch.materialize_to_parquet(salt_counts.filter("parts > 1"))


def with_part(df: DataFrame, crowded: DataFrame) -> DataFrame:
    """Add the block's salt count ``parts`` and a salt ``part`` hashed from ``id`` and ``block``."""
    with_salt_counts = skew_join(df, crowded, ["block"], "left").fillna({"parts": 1})
    return with_salt_counts.withColumn(
        "part", F.pmod(F.xxhash64("id", "block"), "parts")
    )


def compare_in_tiles(
    residents: DataFrame,
    visitors: DataFrame,
    crowded: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare(residents, visitors)`` once per (``block``, ``part``) tile.

    For the skewed blocks in ``crowded``, the probe side (``visitors``) is salted so that each row
    goes to exactly one tile. The build side (``residents``) is replicated to every tile of its
    block, so each block's build side must fit in one task. Both sides must have the same columns,
    and either side of a tile may be empty.
    """
    combined = residents.withColumn("resident", F.lit(True)).unionByName(
        visitors.withColumn("resident", F.lit(False))
    )
    salted = with_part(combined, crowded).withColumn(
        "part", F.explode(F.expr("if(resident, sequence(0, parts - 1), array(part))"))
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(
            tile.filter(tile["resident"]), tile.filter(pc.invert(tile["resident"]))
        )

    return salted.groupBy("block", "part").applyInArrow(compare_tile, schema)
