"""Sector prediction from a company's common-size statements."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.ranking import with_position
from tallyvane.operators.union import union_by_name
from tallyvane.sources.reports import Reports
from tallyvane.statements.reshape import SHARES
from tallyvane.universe.companies import get_latest_profiles


def impute_sectors(
    common_size: DataFrame,
    companies: DataFrame,
    reports: Reports,
    num_folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the predicted and known sector of every company with a profile.

    Labelled companies are split into folds, and unlabelled companies form an extra fold. Each fold
    is predicted by a model trained on the others, which prevents label leakage. Writes the
    ``predicted_sectors`` and ``accuracy`` reports; the stored profiles are not modified.
    """
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")
    sectors = get_latest_profiles(companies, "sector_name").selectExpr(
        "company_id",
        "nullif(sector_name, '') as known_sector",
        "known_sector is null as unknown",
    )
    # The median across a company's years is robust to a single misreported statement.
    medians = common_size.groupBy("company_id").agg(
        F.array(*map(F.median, SHARES)).alias("shares")
    )
    hash_order = [F.xxhash64(F.lit(seed), "company_id")]
    folds_df = scratch.checkpoint(
        with_position(
            medians.join(sectors, "company_id"), ["unknown"], hash_order
        ).select(
            "company_id",
            "known_sector",
            array_to_vector(F.col("shares")).alias("features"),
            F.expr(f"if(unknown, -1, position * {num_folds:d} div group_size)").alias(
                "fold"
            ),
        )
    )
    fold_filters = [F.col("fold") == fold for fold in range(-1, num_folds)]
    predictions = union_by_name(
        _predict_naive_bayes(folds_df.filter(~in_fold), folds_df.filter(in_fold))
        for in_fold in fold_filters
    )
    saved_predictions = reports.write("predicted_sectors", predictions)
    accuracy = (
        saved_predictions.filter("known_sector is not null")
        .groupBy("known_sector")
        .agg(
            F.count("*").alias("companies"),
            F.expr("avg(int(predicted_sector <=> known_sector))").alias("accuracy"),
        )
    )
    reports.write("accuracy", accuracy)
    return saved_predictions


def _predict_naive_bayes(training_folds: DataFrame, held_out: DataFrame) -> DataFrame:
    """Predict sectors with Gaussian naive Bayes, which fits in one pass and is deterministic."""
    training = training_folds.filter("known_sector is not null")
    output_cols = ["company_id", "known_sector"]
    indexer = StringIndexer(inputCol="known_sector", outputCol="label").fit(training)
    if len(indexer.labels) < 2:
        only_sector = F.lit(next(iter(indexer.labels), None)).cast("string")
        return held_out.select(*output_cols, only_sector.alias("predicted_sector"))
    model = NaiveBayes(modelType="gaussian").fit(indexer.transform(training))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sector", labels=indexer.labels
    )
    return decoder.transform(model.transform(held_out)).select(
        *output_cols, "predicted_sector"
    )
