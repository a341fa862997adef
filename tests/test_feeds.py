"""Tests for response body parsing. All bodies, valid or malformed, are synthetic."""

import re

import pytest

from tallyvane.feeds import queries
from tallyvane.feeds.formats import CATALOG, PRICE, PROFILE, STATEMENT
from tallyvane.feeds.responses import get_accepted_records, decode, validate_responses
from tallyvane.registry import get_all_queries
from tests.compare import (
    assert_tables_equal,
    run_sql_definition,
    get_physical_plan,
    rows,
)
from tests.tables import write_dataset


def make_responses_df(spark, bodies):
    return spark.createDataFrame(
        [(seq, "bs", body) for seq, body in enumerate(bodies)],
        "seq bigint, statement_type string, body string",
    )


@pytest.mark.parametrize(
    ("feed", "statuses"),
    [
        (
            STATEMENT,
            {
                None: "no_body",
                '{"error": "busy", "values": []}': "error",
                '{"error": {"code": 1}}': "error",
                '{"values": [1, {"tid": 1}], "error": "busy"}': "error",
                '{"values": [{"tid": 1, "tid": 2, "error": "of one line"}]}': "ok",
                '{"values": []}]}': "malformed",
                '{"values":[{"tid":1,"valueChosen":5}]}],"x":[1': "malformed",
                '{"values": []}, "x": null': "malformed",
                '{"values": []}, "body": {"values": []}': "malformed",
                '{"values": []}}, "x": {"y": null': "malformed",
                '{"values": []}}}': "malformed",
                '{"values":[{"tid":1,"x":1,"x":2,"valueChosen":5.5}]}': "ok",
                '{"values":[{"tid":1,"x":1,"x":2,"valueChosen":55555555.5}]}': "ok",
                '{"values": [{"tid": 01.5}]}': "malformed",
                '{"values": [{"tid": 1.}]}': "malformed",
                '{"values": "[]"}': "malformed",
                '{"values": []}, null': "malformed",
                '{"error": null, "values": []}': "ok",
                ' {"values": [{}, {"tid": 1}]}\n': "ok",
                '{"values": [{"tid": 1}, {"tid"': "malformed",
                '{"error": "cut off"': "malformed",
                '{"values": []} and more': "malformed",
                '{"values": []}{"values": []}': "malformed",
                '{"values": []}, 1': "malformed",
                '{"values": []}]': "malformed",
                "{'values': []}": "malformed",
                '{"values": [{"tid": NaN}]}': "malformed",
                '{"values": [{"tid": 1},]}': "malformed",
                '{"values": [{"tid": 1}, null]}': "malformed",
                '{"values": {"tid": 1}}': "malformed",
                '{"Values": []}': "malformed",
                '[{"values": []}]': "malformed",
            },
        ),
        (
            PRICE,
            {
                '{"priceData":[{"closeAdj":5}]}],"x":[1': "malformed",
                '{"priceData":[{"x":1,"x":2,"closeAdj":5.5}]}': "ok",
                '{"priceData":[{"x":1,"x":2,"closeAdj":55555555.5}]}': "ok",
            },
        ),
        (
            CATALOG,
            {
                "[]": "ok",
                '[{"error": "x"}]': "ok",
                '{"simId": 1}': "malformed",
                "[1]": "malformed",
            },
        ),
        (
            PROFILE,
            {
                '{"ticker": ""}': "ok",
                '{"simId": "pending"}': "ok",
                '{"simId": null, "employees": 3}': "malformed",
                '[{"simId": 1}]': "malformed",
            },
        ),
    ],
)
def test_response_status_is_independent_of_selected_keys(spark, feed, statuses):
    statuses = statuses | dict.fromkeys(
        ["", " ", "null", "7", '"text"', "<html>"], "malformed"
    )
    for keys in (feed.keys, [], None):
        decoded_df = decode(make_responses_df(spark, statuses), feed, keys)
        assert dict(decoded_df.select("body", "status").collect()) == statuses


def test_unquoted_numbers_preserve_precision(spark):
    body = '{"values": [{"tid":1,"valueChosen":9007199254740993.9,"valueAssigned":-0.00000001}]}'
    lines_df = validate_responses(make_responses_df(spark, [body]), STATEMENT)
    assert rows(lines_df, "value_chosen", "value_assigned", "reason") == [
        (9007199254740993, 0, None)
    ]


@pytest.mark.parametrize(
    ("feed", "template", "column", "nearly_one"),
    [
        (STATEMENT, '{"values": [{"tid": 1, "valueChosen" : %s }]}', "value_chosen", 0),
        (
            PRICE,
            '{"priceData": [{"closeAdj":%s,"date": "2017-01-03"}]}',
            "close_adj",
            1.0,
        ),
    ],
)
def test_quoted_and_unquoted_numbers_parse_identically(
    spark, feed, template, column, nearly_one
):
    cases = {
        "1e3": None,
        "1e9": None,
        "-2.0E+1": None,
        "0." + "9" * 20: nearly_one,
        "-7.00": -7,
    }
    for quote in ("", '"'):
        bodies = [template % f"{quote}{number}{quote}" for number in cases]
        assert rows(
            validate_responses(make_responses_df(spark, bodies), feed),
            "seq",
            column,
            "reason",
        ) == [
            (seq, value, f"unreadable_{column}" if value is None else None)
            for seq, value in enumerate(cases.values())
        ]


@pytest.mark.parametrize(
    "name", ["statement_table", "ingest_statements", "statement_backfill"]
)
def test_raw_bodies_are_not_shuffled_when_broadcast_is_disabled(
    spark, messy, settings, monkeypatch, written_plans, name
):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("tallyvane.sources.dataset._BYTES_PER_CORE", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = get_all_queries()[name](spark, messy)
    plans = "\n".join([*written_plans(), get_physical_plan(result_df)])
    scan_to_parse_plans = re.findall(r"from_json.*?FileScan", plans, re.DOTALL)
    assert scan_to_parse_plans and not any(
        "Exchange" in plan for plan in scan_to_parse_plans
    )
    assert_tables_equal(result_df, run_sql_definition(name, messy))


def test_rejected_records_include_reason_and_raw_text(spark):
    bodies = [
        '{"error": "no share price data found for company"}',
        '{"error": "no share classes found for company"}',
        '{"error": "specified statement was not found for company"}',
        '{"error": "No share classes found for company"}',
        "<html>",
        '{"priceData": []}',
        '{"priceData": [{"closeAdj": 1}, {"date": "2017-01-03", "closeAdj": "NaN"},'
        ' {"date": "2017-01-04", "closeAdj": ""}]}',
    ]
    assert rows(
        validate_responses(make_responses_df(spark, bodies), PRICE),
        "seq",
        "record_pos",
        "reason",
        "raw",
    ) == [
        (0, None, "no_price_data", bodies[0]),
        (1, None, "no_share_classes", bodies[1]),
        (2, None, "statement_not_found", bodies[2]),
        (3, None, "other_error", bodies[3]),
        (4, None, "malformed", "<html>"),
        (6, 0, "missing_price_date", '{"closeAdj":"1"}'),
        (6, 1, "unreadable_close_adj", '{"date":"2017-01-03","closeAdj":"NaN"}'),
        (6, 2, None, None),
    ]


def test_validation_has_no_redundant_parsing_or_shuffle(spark):
    plan = get_physical_plan(
        get_accepted_records(
            validate_responses(make_responses_df(spark, ["{}"]), STATEMENT)
        )
    )
    # The second from_json is a fallback that runs only for bodies with an unexpected structure.
    assert plan.count("from_json") == 2
    assert "Exchange" not in plan


@pytest.fixture
def landed(tmp_path):
    request = {"company_id": 1, "fiscal_year": 2012, "statement_type": "bs"}
    lines = [
        {"tid": None},
        {"tid": "3", "valueChosen": 1.5, "footnote": "see"},
        {"tid": 3},
    ]
    return write_dataset(
        tmp_path / "data",
        ticker_catalog=[
            {"catalog_pos": 1, "company_id": 1, "ticker": "NEW"},
            {"catalog_pos": 2, "company_id": 1, "ticker": "OLD"},
        ],
        statement_responses=[
            request | {"seq": 1, "body": {"values": [{"tid": 9}]}},
            request | {"seq": 2, "body": {"values": lines}},
            request | {"seq": 3, "body": {"error": "busy"}},
        ],
    )


def test_statement_table_includes_extra_fields_and_reports_gaps(
    spark, landed, tmp_path
):
    report_dir = str(tmp_path / "reports")
    result_df = queries.statement_table(
        spark,
        landed,
        ["OLD", "OLD", "?"],
        [2012, 2013],
        ["fy"],
        ["bs"],
        ["footnote"],
        report_dir,
    )
    assert rows(
        result_df, "line_pos", "ticker", "line_id", "value_chosen", "footnote"
    ) == [
        (1, "NEW", "1_2012_fy_3", 1.5, "see"),
        (2, "NEW", "1_2012_fy_3", None, None),
    ]
    assert rows(spark.read.parquet(f"{report_dir}/unanswered")) == [
        ("bs", 1, 2013, "fy")
    ]


def test_statement_table_is_empty_but_keeps_schema_for_unknown_tickers(spark, landed):
    result_df = queries.statement_table(spark, landed, ["?"])
    assert result_df.isEmpty()
    assert dict(result_df.dtypes)["value_chosen"] == "double"


def test_extra_field_colliding_with_existing_column_raises(spark, landed):
    with pytest.raises(ValueError, match="Ticker"):
        queries.statement_table(spark, landed, extra_fields=["Ticker"])
