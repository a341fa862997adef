"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "xa": "ka ke ki ko ku ta te ti to tu na ni no ma mi".split(),
    "xb": "bré vau lè gon dou ré eau ille où ça fé".split(),
    "xc": "жи ва ло ны ря ще бу до ме ся ск".split(),
}
# Temporary column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id key row size label count digest content serial block example page turns position"
).split()


def words(rng: random.Random, count: int, lang: str = "xa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, lang: str = "xa") -> str:
    """Generate random text with a full stop after roughly every eighth word."""
    return " ".join(
        word + "." * (rng.random() < 0.12) for word in words(rng, count, lang)
    )


def texts(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents from the texts, with IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(values)), "doc_id long, text string"
    ).coalesce(2)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*INTERNAL_COLUMN_NAMES, "a.b", *extra_names]}
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return any(
        node in get_physical_plan(df) for node in ("Python", "InArrow", "InPandas")
    )
