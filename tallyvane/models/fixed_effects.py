"""Regression of forward returns on ROIC with company and year fixed effects."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyvane import scratch

# Residual variation in ROIC below this fraction of its sum of squares is floating-point noise.
_NOISE_TOLERANCE = 1e-20


def fit_fixed_effects(panel: DataFrame) -> DataFrame:
    """Compute the exact least-squares slope and residual sum of squares in closed form.

    By the Frisch-Waugh-Lovell theorem, the fixed effects can be partialled out of both variables
    first. Company effects are removed by demeaning. Year effects are then solved from a linear
    system with one equation per year, which is the only data collected to the driver.
    """
    demeaned = scratch.checkpoint(
        panel.select(
            "company_id",
            "fiscal_year",
            "roic",
            _demean_by_company(F.col("roic")).alias("x"),
            _demean_by_company(F.col("pct_change_fwd")).alias("y"),
            F.collect_list("fiscal_year")
            .over(Window.partitionBy("company_id"))
            .alias("years"),
        )
    )
    year_effects = _fit_year_effects(demeaned)
    residuals = demeaned.withColumns(
        {
            name: F.col(name) - _demean_by_company(effect)
            for name, effect in year_effects.items()
        }
    )
    xx, xy, yy = (F.sum(F.expr(product)) for product in ("x * x", "x * y", "y * y"))
    slope = F.when(
        xx > _NOISE_TOLERANCE * F.sum(F.expr("roic * roic")), F.try_divide(xy, xx)
    )
    return residuals.agg(
        F.count("*").alias("observations"),
        F.expr("count_if(fiscal_year = array_min(years))").alias("company_count"),
        F.count_distinct("fiscal_year").alias("year_count"),
        slope.alias("slope"),
        F.abs(yy - slope * xy).alias("residual_squares"),
    )


def _demean_by_company(value: Column) -> Column:
    return value - F.avg(value).over(Window.partitionBy("company_id"))


def _fit_year_effects(demeaned: DataFrame) -> dict[str, Column]:
    """Return column expressions for each row's fitted year effect on ``x`` and ``y``."""
    years = sorted(demeaned.agg(F.collect_set("fiscal_year")).first()[0])
    if not years:
        return {}
    # Year indicator variables, demeaned within each company.
    indicators = [
        F.expr(
            f"sum(int(fiscal_year = {year}) - int(array_contains(years, {year})) / size(years))"
        )
        for year in years
    ]
    sums = (
        demeaned.groupBy("fiscal_year")
        .agg(F.sum("x"), F.sum("y"), *indicators)
        .collect()
    )
    equations = np.array(sorted(sums), dtype=float)
    year_effects = np.linalg.lstsq(equations[:, 3:], equations[:, 1:3], rcond=1e-12)[0]
    return {
        name: F.map_from_arrays(F.lit(years), F.lit(values.tolist()))[
            F.col("fiscal_year")
        ]
        for name, values in zip("xy", year_effects.T)
    }
