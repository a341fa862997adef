"""Query tests on small tables with hand-calculated results, independent of the SQL definitions."""

import datetime as dt
import math

import pyarrow as pa
import pytest

from tallyvane.registry import get_all_queries
from tallyvane.sources.warehouse import Warehouse
from tests.compare import assert_tables_equal, run_sql_definition, rows
from tests.tables import NOON, append_input_file

QUERIES = get_all_queries()
WEIGHTS = [
    {"metric": "invested_capital", "statement_type": "bs", "tid": 1, "weight": 1},
    {"metric": "ebit", "statement_type": "pl", "tid": 1, "weight": 1},
]


def day(day_number):
    """Convert a day number to a date, where day 1 is 1 January 2017."""
    return dt.date(2016, 12, 31) + dt.timedelta(days=day_number)


def quotes(closes):
    """Build price quote rows from ``{company: {day: close}}``."""
    records = [
        (company, *item)
        for company, series in closes.items()
        for item in series.items()
    ]
    return [
        {
            "seq": seq,
            "company_id": company,
            "price_date": day(day_number),
            "close_adj": close,
        }
        for seq, (company, day_number, close) in enumerate(records)
    ]


def closes_from_returns(returns):
    """Compound daily returns into ``{day: close}``, starting from a close of 1 on day 1."""
    return {
        n + 1: math.prod(1 + r for r in returns[:n]) for n in range(len(returns) + 1)
    }


def line(statement_type, year, value, company=1, **overrides):
    key = {
        "statement_type": statement_type,
        "company_id": company,
        "fiscal_year": year,
        "tid": 1,
    }
    return key | {"value_chosen": value} | overrides


def make_market_tables(roic_percent, filing_days):
    """Build input tables from ``{company: {year: ROIC in percent}}`` and ``{year: filing day}``."""
    records = [
        (company, *item)
        for company, series in roic_percent.items()
        for item in series.items()
    ]
    capital_keys = {
        (company, year - lag) for company, year, _ in records for lag in (0, 1)
    }
    return {
        "line_weights": WEIGHTS,
        "companies": [
            {"company_id": company, "ticker": "T"} for company in roic_percent
        ],
        "statement_lines": [
            line("bs", year, 100, company) for company, year in capital_keys
        ]
        + [line("pl", year, percent, company) for company, year, percent in records],
        "filings": [
            {
                "company_id": company,
                "fiscal_year": year,
                "filing_date": day(filing_days[year]),
            }
            for company, year, _ in records
            if year in filing_days
        ],
    }


def approx_rows(*expected):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends input tables, runs a query and returns its sorted rows."""

    def run_query(query_name, *args, **tables):
        for table_name, records in tables.items():
            append_input_file(tmp_path, table_name, records)
        return rows(QUERIES[query_name](spark, str(tmp_path), *args))

    return run_query


def test_portfolios_are_held_in_month_after_formation(run):
    price_quotes = quotes({1: {31: 10, 59: 11, 90: 22}, 2: {31: 10, 59: 5}})
    tables = make_market_tables({1: {2016: 30}, 2: {2016: 10}}, {2016: 15})
    assert run(
        "roic_portfolio_backtest", price_quotes=price_quotes, **tables
    ) == approx_rows(
        (day(32), 1, 1, -0.5, 0.5),
        (day(32), 3, 1, 0.1, 1.1),
        (day(60), 1, 1, 0.0, 0.5),
        (day(60), 3, 1, 1.0, 2.2),
    )


def test_exiting_company_transitions_to_quintile_zero(run):
    tables = make_market_tables(
        {1: {2014: 10, 2015: 30, 2016: 5}, 2: {2014: 20, 2015: 20}}, {}
    )
    actual = run("roic_transitions", **tables)
    assert actual == [(1, 1, 0, 1, 0.5), (1, 1, 3, 1, 0.5), (1, 3, 1, 2, 1)]


def test_drawdown_is_measured_from_peak_within_year_after_filing(run):
    price_quotes = quotes({1: {9: 99, 10: 10, 20: 20, 30: 15, 375: 15, 376: 1}})
    actual = run(
        "post_filing_drawdown",
        price_quotes=price_quotes,
        **make_market_tables({1: {2016: 10}}, {2016: 10}),
    )
    assert actual == [(1, 2016, day(10), 0.1, 4, -0.25, day(30))]


def test_beta_uses_equal_weighted_market_return(run):
    base_returns = [0.01, -0.02] * 10
    closes = {
        company: closes_from_returns([company * r for r in base_returns])
        for company in range(5)
    }
    assert run("market_beta", price_quotes=quotes(closes)) == approx_rows(
        *[
            (company, 2017, 20, 0.0, company / 2, 1.0 if company else None)
            for company in range(5)
        ]
    )


def test_comovement_excludes_member_from_its_own_benchmark(run):
    base_returns = [0.01, -0.02] * 10
    closes = {
        company: closes_from_returns([company * r for r in base_returns])
        for company in (0, 1, 3)
    }
    memberships = [(1, "0"), (1, "1"), (1, "3"), (2, "0"), (2, "1"), (3, "1")]
    assert run(
        "watchlist_comovement",
        price_quotes=quotes(closes),
        ticker_catalog=[
            {"catalog_pos": n, "company_id": n, "ticker": str(n)} for n in closes
        ],
        watchlists=[
            {"list_id": list_id, "ticker": ticker} for list_id, ticker in memberships
        ],
    ) == approx_rows(
        *[(1, 0, 20, None, 0.0), (1, 1, 20, 1.0, 1 / 1.5), (1, 3, 20, 1.0, 6.0)],
        *[(2, 0, 20, None, 0.0), (2, 1, 20, None, None)],
    )


def test_sector_index_compounds_mean_constituent_return(run):
    assert run(
        "sector_index",
        price_quotes=quotes(
            {1: {31: 10, 59: 12, 90: 6}, 2: {31: 10, 59: 10}, 3: {31: 1, 59: 9}}
        ),
        companies=[{"company_id": company, "sector_name": "S"} for company in (1, 2)],
    ) == approx_rows(("S", day(32), 2, 0.1, 110.0), ("S", day(60), 1, -0.5, 55.0))


def test_unadjusted_prices_reverse_only_later_splits(run):
    price_quotes = quotes({1: {1: 5, 2: None, 3: 7}})
    split_quotes = [
        quote | {"split_coef": coef} for quote, coef in zip(price_quotes, [None, 2, 3])
    ]
    assert run(
        "unadjusted_prices", price_quotes=[*split_quotes, split_quotes[2] | {"seq": 9}]
    ) == approx_rows(
        (1, day(1), 5.0, 6.0, 30.0),
        (1, day(2), None, 3.0, None),
        (1, day(3), 7.0, 1.0, 7.0),
    )


def test_trailing_year_requires_four_consecutive_quarters(run):
    quarters = [(2016, "Q1", 1), (2016, "Q2", None), (2016, "Q3", 3), (2016, "Q4", 4)]
    quarters += [(2017, "Q1", 10), (2017, "Q3", 99), (2016, "fy", 10)]
    lines = [
        line("pl", year, value, period_type=period) for year, period, value in quarters
    ]
    actual = run("trailing_year_lines", statement_lines=lines)
    assert actual == [(1, 1, 2016, 4, 8, 2), (1, 1, 2017, 1, 17, None)]


def test_price_gaps_count_only_trading_days(run):
    price_quotes = quotes({1: {2: 1, 5: 0, 20: 1, 21: 1}, 2: {1: None, 9: None, 30: 1}})
    assert run("price_gaps", price_quotes=price_quotes) == [(1, day(5), day(9), 2)]


def test_price_known_at_filing_excludes_late_corrections(run):
    first, second = quotes({1: {8: 5.0, 9: 6.0}})
    before_cutoff = dt.datetime(2017, 1, 10, 23, 59, tzinfo=dt.timezone.utc)
    assert run(
        "price_known_at_filing",
        price_quotes=[
            first | {"received_at": before_cutoff},
            second,
            first | {"seq": 7, "close_adj": 1},
        ],
        filings=[
            {"company_id": 1, "fiscal_year": 2016, "filing_date": day(n)}
            for n in (10, 900)
        ],
    ) == [(1, 2016, day(10), day(8), 5.0, day(9), 6.0)]


def test_payload_fields_distinguish_present_from_populated(run):
    pages = [
        [{"simId": 1, "name": ""}],
        [{"simId": None, "Name": {"x": 1}}, {}, {}],
        "[{",
    ]
    responses = [{"seq": seq, "body": body} for seq, body in enumerate(pages)]
    empty_feeds = dict.fromkeys(
        ["profile_responses", "statement_responses", "price_responses"], []
    )
    assert run("payload_fields", catalog_responses=responses, **empty_feeds) == [
        ("catalog", "Name", 1, 1, 0.25, 1),
        ("catalog", "name", 1, 0, 0.25, 0),
        ("catalog", "simId", 2, 1, 0.5, 0),
    ]


def test_pivot_selects_requested_items_and_takes_max_of_duplicate_names(run):
    items = [
        ("pl", "Revenue", 5),
        ("pl", "Revenue", 7),
        ("pl", "tax", 1),
        ("bs", "Cash", 3),
    ]
    lines = [
        line(statement_type, 2016, value, tid=tid, standardised_name=name)
        for tid, (statement_type, name, value) in enumerate(items)
    ]
    assert run("pivot_statements", statement_lines=lines) == [
        (1, 2016, "fy", 3, *[None] * 13)
    ]
    assert run("pivot_statements", "pl", ["Revenue", "Tax"]) == [
        (1, 2016, "fy", 7, None)
    ]


def test_table_shape_and_scan_include_extra_columns_and_views(run):
    tables = make_market_tables({1: {2016: 10}}, {}) | {
        "ticker_catalog": [],
        "price_quotes": [],
    }
    filing = {
        "company_id": [1],
        "fiscal_year": pa.array([2016], "int32"),
        "filing_date": [day(1)],
    }
    shapes = run(
        "table_shape", **tables | {"filings": pa.table({"note": ["x"]} | filing)}
    )
    assert {
        ("filings", 1, 4),
        ("invested_capital", 2, 5),
        ("price_quotes", 0, 6),
    } < set(shapes)
    assert run("scan_table", "filings") == [(1, 2016, day(1), "x")]
    assert run("scan_table", "ebit") == [(1, "T", 2016, 10.0, 1)]
    with pytest.raises(ValueError, match="no table or view is called 'ebitda'"):
        run("scan_table", "ebitda")


def test_column_profile_treats_nan_as_missing_and_string_zero_as_zero(run):
    price_quotes = quotes({1: {1: math.nan, 2: None, 3: -0.0, 4: 0.0, 5: math.inf}})
    watchlists = [{"list_id": 1, "ticker": ticker} for ticker in ("0", "", "0.0", None)]
    tables = {"price_quotes": price_quotes, "watchlists": watchlists}
    assert set(run("column_profile", list(tables), **tables)) > {
        ("price_quotes", "close_adj", 3, 2, 2, 2, 0, math.inf, None, None),
        (
            "price_quotes",
            "received_at",
            5,
            0,
            0,
            1,
            None,
            None,
            NOON.date(),
            NOON.date(),
        ),
        ("price_quotes", "split_coef", 0, 5, 0, 0, None, None, None, None),
        ("watchlists", "ticker", 3, 1, 1, 3, None, None, None, None),
    }


def test_column_profile_is_exact_except_for_approx_distinct_count(spark, samples):
    expected = run_sql_definition("exact_column_profile", samples / "sf0.001")
    actual = QUERIES["column_profile"](spark, str(samples / "sf0.001")).toArrow()
    assert_tables_equal(
        actual.drop("distinct_estimate"), expected.drop("distinct_estimate")
    )
    sort_keys = [("relation_name", "ascending"), ("column_name", "ascending")]
    estimates, exact_counts = (
        t.sort_by(sort_keys)["distinct_estimate"].to_pylist()
        for t in (actual, expected)
    )
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_daily_panel_forward_fills_over_invalid_closes(spark, run, tmp_path):
    price_quotes = quotes({1: {1: 10, 2: 100, 3: 0, 9: 11, 12: None}, 2: {5: None}})
    warehouse = str(tmp_path / "warehouse")
    assert run("daily_price_panel", warehouse, 2, price_quotes=price_quotes) == [
        *[(1, day(n), 10, day(1), n - 1) for n in (1, 2, 3)],
        (1, day(5), None, day(1), 4),
        (1, day(9), 11, day(9), 0),
    ]
    quarantined_df = (
        Warehouse(spark, warehouse).bad_prices.read().filter("company_id = 1")
    )
    assert [row[-1] for row in rows(quarantined_df)] == [
        "spike_up",
        "impossible_close",
        "missing_close",
    ]


def test_censoring_reduces_risk_set_but_not_survival_probability(run):
    # The first three of the eleven companies form quintile 1 and are the only ones with prices.
    tables = make_market_tables(
        {company: {2016: company} for company in range(11)}, {2016: 1}
    )
    price_quotes = quotes({0: {11: 1}, 1: {635: 1}, 2: {1000: 1}})
    assert run(
        "delisting_survival", price_quotes=price_quotes, **tables
    ) == approx_rows(
        (1, 10, 3, 1, 0, 2 / 3), (1, 634, 2, 0, 1, 2 / 3), (1, 999, 1, 0, 1, 2 / 3)
    )


def test_event_days_are_trading_day_offsets_from_filing(run):
    closes = {company: dict.fromkeys([1, 2, 5, 6], 10) for company in range(1, 6)}
    closes |= {1: {1: 10, 2: 10, 5: 15, 6: 15}, 6: {1: 10, 2: 99, 5: 10}}
    tables = make_market_tables({1: {2015: 10, 2016: 20}}, {2015: 2, 2016: 3})
    assert run(
        "filing_event_study", price_quotes=quotes(closes), **tables
    ) == approx_rows(
        (True, -1, 1, 0.0, 0.0), (True, 0, 1, 0.4, 0.4), (True, 1, 1, 0.0, 0.4)
    )


def test_queries_accept_custom_grid_date_range_companies_and_fields(run):
    catalog = [{"catalog_pos": n, "company_id": n, "ticker": "AB"[n]} for n in (0, 1)]
    grid = run(
        "request_grid", ["B"], [2001], ["Q1", "Q2"], ["cf"], ticker_catalog=catalog
    )
    assert grid == [(1, 2001, "Q1", "cf"), (1, 2001, "Q2", "cf")]

    price_quotes = quotes({company: {5: 10, 400: 11} for company in (1, 2)})
    probe_result = run(
        "price_range_probe", 1, day(5), day(6), price_quotes=price_quotes
    )
    assert probe_result == [(None, 1, day(5), day(6), False)]
    assert run("price_range_probe", 1, day(6), day(7))[0][-1]

    tables = make_market_tables(
        {company: {2016: 10, 2017: 10} for company in (1, 2)}, {2016: 5, 2017: 400}
    )
    assert [row[0] for row in run("filter_company", [2], **tables)] == [2]

    profile_responses = [
        {"seq": 1, "company_id": 1, "body": {"ticker": "A", "city": "Bonn"}}
    ]
    assert (
        run("ingest_profiles", ["city"], profile_responses=profile_responses)[0][-2]
        == "Bonn"
    )
