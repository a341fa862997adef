"""Test URL rules against brute-force itemset mining and handwritten cases. URLs are synthetic."""

import random
from itertools import combinations

import pytest

from tallyvane.llm.queries import LISTED_URL_RULES
from tallyvane.llm.url_filter import MiningConfig, classify_urls, mine_rules
from tests.compare import rows
from tests.llm.corpora import uses_python_workers, with_clashing_columns

LABELLED_URL_SCHEMA = "url string, unwanted boolean"


def generate_labelled_urls(seed, count):
    """Yield (url, tokens, unwanted), flagging URLs with "casino" or with both "free" and "pills"."""
    rng = random.Random(seed)
    for i in range(count):
        domain = rng.choice(["free", "news", "shop", "wiki", "casino"])
        tld = rng.choice(["org", "io"])
        topic = rng.choice(["pills", "maps", "art", "law"])
        tokens = {f"host:{domain}", f"host:{tld}", f"path:{topic}", f"query:{i}"}
        unwanted = domain == "casino" or (domain, topic) == ("free", "pills")
        yield f"http://{domain}.{tld}/{topic}?{i}", tokens, unwanted


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame(LISTED_URL_RULES)


@pytest.fixture(scope="module")
def noisy():
    examples = enumerate(generate_labelled_urls(0, 500))
    return [
        (url, tokens, unwanted != (n % 15 == 0))
        for n, (url, tokens, unwanted) in examples
    ]


@pytest.fixture(scope="module")
def mined(spark, noisy):
    data = [(url, unwanted) for url, _, unwanted in noisy] + [
        (None, True),
        ("http://x.io", None),
    ]
    return mine_rules(
        with_clashing_columns(
            spark.createDataFrame(data * 2, LABELLED_URL_SCHEMA), "tokens"
        )
    )


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(mined, noisy):
    labels_by_itemset = {}
    for _, tokens, unwanted in noisy:
        for size in range(1, 5):
            for itemset in combinations(sorted(tokens), size):
                labels_by_itemset.setdefault(itemset, []).append(unwanted)
    rules = {
        s: labels
        for s, labels in labels_by_itemset.items()
        if sum(labels) >= max(5, 0.7 * len(labels))
    }
    expected = [
        (list(itemset), sum(labels), sum(labels) / len(labels))
        for itemset, labels in sorted(rules.items())
        if not any(set(other) < set(itemset) for other in rules)
    ]
    assert [rule[0] for rule in expected] == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]
    assert rows(mined, "tokens", "support", "confidence") == expected


def test_mined_rules_classify_holdout_urls(spark, listed, mined):
    holdout = [
        (url + "x", unwanted) for url, _, unwanted in generate_labelled_urls(1, 200)
    ]
    classified_df = classify_urls(
        spark.createDataFrame(holdout, LABELLED_URL_SCHEMA), listed, mined
    )
    assert not uses_python_workers(classified_df)
    assert set(rows(classified_df, "unwanted", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_applies_longest_matching_listed_rule_and_allows_malformed_urls(
    spark, listed, mined
):
    long_host = "a." * 50_000 + "net"
    expected = [
        (
            "HTTP://M.Example.COM/en/A?b/c",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://badexample.com/en/#f", "badexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://casino.com/", "casino.com", "/", "com/", "allow"),
        ("x://casino.com?/", "casino.com", "", None, "block"),
        ("x://É.net/es", "É.net", "/es", None, "allow"),
        ("x://net/fr/y://com/\n", "net", "/fr/y://com/\n", "net/fr/", "block"),
        (f"x://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        *[(url, "", "", None, "allow") for url in (None, "", "casino.net/es/")],
    ]
    pages = spark.createDataFrame(
        [(n, row[0]) for n, row in enumerate(expected)] * 2, ["n", "url"]
    )
    classified_df = classify_urls(
        with_clashing_columns(pages, "Host", "verdict"), listed, mined
    )
    actual = rows(classified_df, "n", "url", "host", "path", "rule", "verdict", "`a.b`")
    assert actual == [
        (n, *row, "extra") for n, row in enumerate(expected) for _ in range(2)
    ]


def test_long_urls_with_shared_tokens_avoid_combinatorial_explosion(spark):
    path = "/".join(f"t{n}" for n in range(200))
    data = [(f"x://h/{path}?{n}", True) for n in range(6)]
    assert (
        mine_rules(
            spark.createDataFrame(data, LABELLED_URL_SCHEMA), MiningConfig(max_tokens=8)
        ).count()
        == 201
    )


def test_mines_multi_token_rules_from_long_urls(spark, listed):
    shared_path = "/".join(f"t{n}" for n in range(200))
    data = [(f"x://h/{shared_path}/free/pills?{n}", True) for n in range(6)]
    data += [(f"x://h/{shared_path}?{n}", False) for n in range(6)]
    data += [
        (f"x://h/{word}?{n}", False) for word in ("free", "pills") for n in range(20)
    ]
    mined_rules = mine_rules(spark.createDataFrame(data, LABELLED_URL_SCHEMA))
    pages = spark.createDataFrame([("x://new/free",), ("x://new/free/pills",)], ["url"])
    assert [
        row[1]
        for row in rows(classify_urls(pages, listed, mined_rules), "url", "verdict")
    ] == [
        "allow",
        "block",
    ]
    assert mined_rules.count() == 1 + 2 * 200


@pytest.mark.parametrize("max_tokens", [0, 5, 12])
def test_mined_rules_are_independent_of_max_tokens(spark, max_tokens):
    rng = random.Random(3)
    cases = []
    data = []
    labels_by_itemset = {}
    for _ in range(300):
        parts = [part for part in ["a/b", "c/d/e", *"fghijk"] if rng.random() < 0.6]
        unwanted = rng.random() < (0.9 if {"a/b", "c/d/e", "f"} <= set(parts) else 0.4)
        cases.append((parts, unwanted))
    # Add a four-token itemset that is unwanted even though none of its three-token subsets is.
    cases += [
        (parts, size == 4) for size in (3, 4) for parts in combinations("wxyz", size)
    ] * 6
    for i, (parts, unwanted) in enumerate(cases):
        data.append((f"x://h/{'/'.join(parts)}?{i}", unwanted))
        tokens = [
            "host:h",
            *(f"path:{word}" for part in parts for word in part.split("/")),
        ]
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(itemset), []).append(unwanted)
    rules = {
        s: labels
        for s, labels in labels_by_itemset.items()
        if sum(labels) >= max(5, 0.7 * len(labels))
    }
    expected = sorted(
        (sorted(itemset), sum(labels), sum(labels) / len(labels))
        for itemset, labels in rules.items()
        if not any(other < itemset for other in rules)
    )
    assert max(len(rule[0]) for rule in expected) > 3
    mined_rules = mine_rules(
        spark.createDataFrame(data, LABELLED_URL_SCHEMA),
        MiningConfig(max_tokens=max_tokens),
    )
    assert rows(mined_rules, "tokens", "support", "confidence") == expected


def test_handles_empty_labels_rules_and_pages(spark, listed):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA)
    empty_rules = mine_rules(empty_df)
    page = spark.createDataFrame([("x://casino.net/es/",)], ["url"])
    assert rows(classify_urls(page, listed.limit(0), empty_rules), "verdict") == [
        ("allow",)
    ]
    assert rows(classify_urls(empty_df, listed, empty_rules)) == []
