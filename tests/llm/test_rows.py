"""Test training data sampling on synthetic texts."""

from tallyvane.llm.rows import sample_per_label
from tests.compare import rows


def test_duplicates_do_not_reduce_sample_size(spark):
    df = spark.range(100_000).selectExpr(
        "concat('t', least(id, 99)) as text", "'xa' as label"
    )
    assert sample_per_label(df, 200).count() == 100
    assert rows(sample_per_label(df, 50)) == rows(sample_per_label(df.distinct(), 50))
