"""Licence detection by hashing canonicalised text, using only Spark SQL functions.

Texts are canonicalised to remove insignificant differences, loosely following the SPDX matching
guidelines. The resulting digest is then looked up among known licences. Matching is exact, so a
licence with an added or modified clause is never mistaken for the original.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvane.llm import known_licenses
from tallyvane.operators.skew import broadcast_if_small

MAX_BROADCAST_DIGESTS = 200_000

# Patterns stripped from the start of a line: an entire copyright notice or a list item number.
_COPYRIGHT_LINE = (
    r"(?:copyright\h*(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*\d{4})[^\n]*"
    r"(?:\n[^\p{L}\n]*+all rights reserved)?"
)
_ITEM_NUMBER = r"(?:\d{1,2}[.)]|[a-z]\))(?=\h)"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT_LINE}|{_ITEM_NUMBER})"
# Listing a-z first avoids the slower Unicode lookup for most characters.
_SEPARATORS = r"[^a-z\n\p{L}\p{N}]+"

# Spelling variants and their canonical forms, applied after removing spaces and punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def canonicalise_lines(text: Column) -> Column:
    """Reduce lines to lower-case alphanumerics, normalise spelling and drop copyright lines."""
    lowered = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    canonical = F.replace(
        F.regexp_replace(lowered, _LINE_PREFIX, "\n"), F.lit("&"), F.lit("and")
    )
    canonical = F.regexp_replace(F.replace(canonical, F.lit(" ")), _SEPARATORS, "")
    # "copyright owner" is the only two-word variant and may span a line break.
    canonical = F.replace(
        canonical, F.lit("copyright\nowner"), F.lit("copyright\nholder")
    )
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return canonical


def license_digests(texts: DataFrame) -> DataFrame:
    """Build a ``digest`` to ``license_id`` lookup table from ``license_id`` and ``text`` columns.

    Rows are dropped if either column is null or the text has no letters or digits.
    """
    digests = texts.select(
        _digest(canonicalise_lines(F.col("text"))).alias("digest"), "license_id"
    )
    return digests.dropna().distinct().filter(F.col("digest") != _digest(F.lit("")))


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return the digests of the licences and notices in :mod:`tallyvane.llm.known_licenses`."""
    ids, texts = zip(*known_licenses.iter_license_texts())
    return license_digests(
        spark.createDataFrame(pa.table({"license_id": ids, "text": texts}))
    )


def scan_licenses(
    docs: DataFrame,
    digests: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``digests``.

    Returns each document's id, the ``digest`` of its full canonical text, the ``license_id`` that
    matches the full text (or null), and a sorted ``licenses`` array of matches at any level.

    Null text is treated as empty and matches nothing; long text is not truncated. If several
    licences share a digest, all are listed and the first becomes ``license_id``. Rows are
    deduplicated by id (including null) and canonical text. Other columns are ignored, no text is
    shuffled, and empty input produces empty output.
    """
    texts = docs.select(id_column, canonicalise_lines(F.col(text_column))).toDF(
        "id", "lines"
    )
    passages = F.expr(
        r"array_distinct(array(lines) || split(lines, '\n\n') || split(lines, '\n'))"
    )
    # The first passage is the full text. The explode stops Spark from recomputing the digests.
    hashed = texts.select(
        "id", F.explode(F.array(F.transform(passages, _digest))).alias("all")
    )
    lookups = hashed.select(
        "id", F.col("all")[0].alias("entire"), F.explode("all").alias("digest")
    )
    return (
        lookups.join(
            broadcast_if_small(digests, MAX_BROADCAST_DIGESTS), "digest", "left"
        )
        .filter("digest = entire or license_id is not null")
        .groupBy("id", "entire")
        .agg(
            F.min(F.when(F.col("digest") == F.col("entire"), F.col("license_id"))),
            F.sort_array(F.collect_set("license_id")),
        )
        .toDF(id_column, "digest", "license_id", "licenses")
    )


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)
