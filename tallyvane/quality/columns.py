"""Column profiling: missing, zero and distinct counts, and value ranges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyvane.functions.dates import to_utc_date
from tallyvane.functions.numeric import nan_to_null
from tallyvane.operators.union import union_by_name

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def profile_columns(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per column, scanning each relation once and shuffling only sketches."""
    return union_by_name(
        df.agg(F.array(*map(_build_column_stats, df.schema)).alias("profiles")).select(
            F.lit(name).alias("relation_name"), F.inline("profiles")
        )
        for name, df in relations.items()
    )


def _build_column_stats(field: StructField) -> Column:
    data_type = field.dataType
    value = F.col(f"`{field.name.replace('`', '``')}`")
    numeric_value = F.lit(None).cast("double")
    date_value = F.lit(None).cast("date")
    is_zero = F.lit(False)
    if isinstance(data_type, FloatType | DoubleType):
        value = nan_to_null(value)
    if isinstance(data_type, NumericType):
        numeric_value = value.cast("double")
        is_zero = value == 0
    elif isinstance(data_type, StringType):
        is_zero = value == "0"
    elif isinstance(data_type, TimestampType):
        date_value = to_utc_date(value)
    elif isinstance(data_type, DateType | TimestampNTZType):
        date_value = value.cast("date")
    elif not isinstance(data_type, AtomicType):
        value = value.cast("string")
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_REGISTERS
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(value).alias("filled_count"),
        F.count_if(value.isNull()).alias("missing_count"),
        F.count_if(is_zero).alias("zero_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(date_value).alias("min_date"),
        F.max(date_value).alias("max_date"),
    )
