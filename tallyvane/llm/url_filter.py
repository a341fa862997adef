"""URL filtering with allow/block lists and mined association rules, using only the DataFrame API.

FP-growth finds token sets that are frequent among unwanted URLs. A set becomes a rule if it meets
the confidence threshold and none of its subsets is already a rule. Each rule is indexed by its
rarest token, so a URL is only tested against likely matches.

FP-growth enumerates every frequent subset, so its input is pruned first: tokens that are rules on
their own are dropped, and tokens that always co-occur are merged. URLs that still have too many
tokens use a level-wise search, which only extends itemsets that can still become rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.operators.skew import skew_join

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least the fraction ``min_support`` of unwanted URLs, and at least
    ``min_count`` of them. URLs with up to ``max_tokens`` tokens after pruning use FP-growth; longer
    ones use the level-wise search. This cutoff affects performance but not the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.7
    max_tokens: int = 12


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct lower-case alphanumeric tokens, each prefixed with its URL component."""

    def extract_tokens(prefix: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_distinct(
        F.concat(
            extract_tokens("host:", 1),
            extract_tokens("path:", 2),
            extract_tokens("query:", 3),
        )
    )


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and boolean ``unwanted``.

    Returns each rule's sorted ``tokens``, ``support`` (the number of matching unwanted URLs),
    ``confidence`` and index ``key``. Rows with a null are ignored. Duplicate URLs count once, as
    unwanted if any of their rows is. The result is empty if there are no unwanted URLs.
    """
    examples = scratch.materialize_to_parquet(
        labelled.select("url", "unwanted")
        .dropna()
        .groupBy("url")
        .agg(F.max("unwanted").cast("int").alias("unwanted"))
        .withColumn("url_tokens", url_tokens(F.col("url")))
    )
    n_unwanted = examples.agg(F.sum("unwanted")).first()[0] or 0
    min_count = max(config.min_count, config.min_support * n_unwanted, 1)
    postings = examples.select(
        "url", "unwanted", F.explode("url_tokens").alias("token")
    )
    # Two hash sums fingerprint each token's URL set, to detect tokens that always co-occur.
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "url").cast("decimal(20)")) for seed in range(2)
    )
    frequent_tokens = scratch.materialize_to_parquet(
        postings.groupBy("token")
        .agg(F.count("*"), F.sum("unwanted"), F.array(*hash_sums))
        .toDF("token", "urls", "support", "cover")
        .filter(F.col("support") >= min_count)
        .withColumn("confidence", F.expr("support / urls"))
    )
    is_rule = F.col("confidence") >= config.min_confidence
    token_groups = scratch.materialize_to_parquet(
        frequent_tokens.filter(~is_rule)
        .groupBy("urls", "support", "cover")
        .agg(
            F.min("token").alias("token"),
            F.sort_array(F.collect_list("token")).alias("twins"),
        )
    )
    # Rules never contain infrequent tokens. Dropping them lets many URLs be aggregated together.
    pruned_urls = scratch.materialize_to_parquet(
        skew_join(postings, token_groups.select("token", "urls"), ["token"])
        .groupBy("url", "unwanted")
        .agg(_collect_rarest_first("token").alias("url_tokens"))
        .filter("size(url_tokens) > 1")
        .select(
            "unwanted",
            "url_tokens",
            (F.size("url_tokens") > config.max_tokens).alias("long"),
        )
    )
    multi_token_rules = _expand_equivalent_tokens(
        _mine_multi_token_rules(pruned_urls, token_groups, min_count, config),
        token_groups,
    )
    single_token_rules = frequent_tokens.filter(is_rule).withColumns(
        {"tokens": F.array("token"), "key": F.col("token")}
    )
    return multi_token_rules.unionByName(
        single_token_rules.select(*multi_token_rules.columns)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns.

    ``listed_rules`` has ``host``, ``path`` and ``verdict``. A listed rule matches by path prefix on
    its host and all subdomains. The longest match takes precedence, and ties resolve to block. If
    none matches, the URL is blocked if a rule from :func:`mine_rules` matches, and allowed
    otherwise. ``mined_rule`` is the mined match with the highest confidence.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Long URLs are not
    truncated. Listed rules with a null are ignored. Returns one row per input row, including
    duplicates.
    """
    rows = pages.select(F.col(url_column).alias("url"), F.struct("*").alias("page"))
    urls = rows.select("url").dropna().distinct()
    listed_matches = _match_listed_rules(urls, listed_rules).select(
        "url", F.struct(F.length("rule"), "verdict", "rule").alias("listed")
    )
    tokenised = urls.withColumn("url_tokens", url_tokens(F.col("url")))
    mined_matches = _match_token_rules(
        tokenised, scratch.materialize_to_parquet(mined_rules)
    ).select("url", F.struct("confidence", "support", "tokens").alias("mined"))
    best_matches = (
        listed_matches.unionByName(mined_matches, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )
    mined_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    results = {
        "host": extract_host(F.col("url")),
        "path": extract_path(F.col("url")),
        "rule": F.col("listed.rule"),
        "mined_rule": F.col("mined.tokens"),
        "verdict": F.coalesce("listed.verdict", mined_verdict),
    }
    passthrough = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in results
    }
    joined = skew_join(rows, best_matches, ["url"], "left")
    return joined.select(
        *(column.alias(name) for name, column in (passthrough | results).items())
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _collect_rarest_first(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("urls", column)))[column]


def _mine_multi_token_rules(
    pruned_urls: DataFrame,
    token_groups: DataFrame,
    min_count: float,
    config: MiningConfig,
) -> DataFrame:
    """Mine rules with two or more merged tokens.

    Each rule either occurs in a long unwanted URL or gets all of its support from short URLs.
    """
    url_groups = pruned_urls.groupBy("url_tokens", "long").agg(
        F.sum("unwanted"), F.count("*")
    )
    url_groups = scratch.materialize_to_parquet(
        url_groups.toDF("url_tokens", "long", "unwanted", "urls")
    )
    baskets = pruned_urls.filter("unwanted = 1 and not long").select(
        F.col("url_tokens").alias("items")
    )
    itemsets = _mine_frequent_itemsets(baskets, min_count).filter("size(tokens) > 1")
    for long_url_rules in _mine_long_url_rules(
        url_groups, token_groups, min_count, config.min_confidence
    ):
        itemsets = itemsets.union(long_url_rules.select(F.sort_array("tokens")))
    itemset_tokens = itemsets.withColumn("token", F.explode("tokens"))
    candidates = scratch.materialize_to_parquet(
        skew_join(itemset_tokens, token_groups.select("token", "urls"), ["token"])
        .groupBy("tokens")
        .agg(F.min(F.struct("urls", "token"))["token"].alias("key"))
    )
    rules = scratch.materialize_to_parquet(
        _match_token_rules(url_groups, candidates)
        .groupBy("tokens", "key")
        .agg(
            F.expr("sum(unwanted) as support"),
            F.expr("sum(unwanted) / sum(urls) as confidence"),
        )
        .filter(F.col("confidence") >= config.min_confidence)
    )
    subset_matches = _match_token_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.filter("tokens != url_tokens").select(
        F.col("url_tokens").alias("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")


def _mine_long_url_rules(
    url_groups: DataFrame,
    token_groups: DataFrame,
    min_count: float,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield the ``tokens`` of rules found in long unwanted URLs, by itemset size from two upwards.

    An itemset is extended only if it is frequent, contains no rule, and occurs in a URL group that
    itself meets ``min_confidence``. Each token must also exclude a wanted URL that the other tokens
    match; otherwise any superset would have at least the same confidence without that token.
    """
    long_url_tokens = url_groups.filter("long and unwanted > 0").select(
        F.explode("url_tokens").alias("token")
    )
    frontier = scratch.materialize_to_parquet(
        token_groups.join(long_url_tokens.distinct(), "token", "left_semi").selectExpr(
            "array(token) as tokens", "urls - support as wanted"
        )
    )
    # Itemsets and URLs both order their tokens rarest first, so each itemset is generated once.
    last_position = "array_position(url_tokens, element_at(tokens, -1))"
    remaining_tokens = F.expr(
        f"slice(url_tokens, {last_position} + 1, size(url_tokens))"
    )
    subsets = F.expr("transform(tokens, token -> array_remove(tokens, token))")
    is_rule = F.expr("support / (support + wanted)") >= min_confidence
    while not frontier.isEmpty():
        candidates = (
            _match_token_rules(
                url_groups, frontier.selectExpr("tokens", "tokens[0] as key")
            )
            .withColumn("token", F.explode(remaining_tokens))
            .groupBy(F.concat("tokens", F.array("token")).alias("tokens"))
            .agg(
                F.expr("sum(unwanted) as support"),
                F.expr("sum(urls - unwanted) as wanted"),
                F.expr("any(long and unwanted > 0) as long"),
                F.expr("max(unwanted / urls) as best"),
            )
            .filter("long")
            .filter((F.col("support") >= min_count) & (F.col("best") >= min_confidence))
            .withColumn("part", F.explode(subsets))
        )
        level = scratch.materialize_to_parquet(
            skew_join(candidates, frontier.toDF("part", "wanted_by_part"), ["part"])
            .filter("wanted < wanted_by_part")
            .groupBy("tokens", "support", "wanted")
            .count()
            .filter("count = size(tokens)")
        )
        yield level.filter(is_rule)
        frontier = level.filter(~is_rule).select("tokens", "wanted")


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    rules = scratch.materialize_to_parquet(
        skew_join(rule_tokens, token_groups.select("token", "urls", "twins"), ["token"])
        .groupBy("tokens", "support", "confidence")
        .agg(_collect_rarest_first("twins").alias("twins"))
    )
    token_columns = [
        f"choice{n}" for n in range(rules.agg(F.max(F.size("twins"))).first()[0] or 1)
    ]
    for index, column in enumerate(token_columns):
        rules = rules.withColumn(column, F.explode_outer(F.get("twins", index)))
    tokens = F.sort_array(F.array_compact(F.array(*token_columns))).alias("tokens")
    return rules.select(
        tokens, F.col(token_columns[0]).alias("key"), "support", "confidence"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Return the sorted ``tokens`` of every itemset found in at least ``min_count`` baskets."""
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.toDF("tokens")
    # Subtract an epsilon so that rounding error in minSupport cannot raise the required count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 1e-6) / n_baskets).fit(baskets).freqItemsets
    )
    return itemsets.select(F.sort_array("items").alias("tokens"))


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of its ``url_tokens``."""
    probes = df.withColumn("key", F.explode("url_tokens"))
    return skew_join(probes, rules, ["key"]).filter(
        "size(array_except(tokens, url_tokens)) = 0"
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each URL to every matching listed ``rule``, using host suffixes as the join key."""
    rules = scratch.materialize_to_parquet(
        listed_rules.select(
            extract_host(F.concat(F.lit("://"), "host")), "path", "verdict"
        )
        .toDF("domain", "prefix", "verdict")
        .dropna()
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    probes = urls.withColumn("host", extract_host(F.col("url"))).select(
        "url", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    matches = skew_join(probes, rules, ["domain"]).filter(
        F.startswith(extract_path("url"), "prefix")
    )
    return matches.withColumn("rule", F.concat("domain", "prefix"))
