"""Streaming tests covering multiple micro-batches, out-of-order input and crash recovery."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallyvane.plans.queries import upsert_profiles
from tallyvane.research.queries import sort_by_roic
from tallyvane.streaming import loads, monitors, queries, quotes, study
from tallyvane.streaming.runner import Streams
from tests.compare import assert_tables_equal, connect, run_sql_definition, rows
from tests.messy_market import MessyMarket
from tests.tables import NOON, append_input_file, write_dataset

# query name -> (start function, source tables, crash before/after commit, table being committed)
STREAMS = {
    "stream_price_load": (loads.load_prices, ["price_responses"], "before", "prices"),
    "stream_statement_load": (
        loads.load_statements,
        ["statement_responses"],
        "after",
        "statements",
    ),
    "stream_roic_panel": (
        loads.keep_roic_current,
        ["statement_responses"],
        "before",
        "roic",
    ),
    "stream_study_changes": (
        study.keep_study_current,
        ["profile_responses", "statement_responses", "price_responses"],
        "before",
        "live_study",
    ),
    "stream_latest_price": (
        quotes.keep_latest_prices,
        ["price_quotes"],
        "after",
        "latest_prices",
    ),
    "stream_weekly_bars": (
        quotes.keep_weekly_bars,
        ["price_quotes"],
        "before",
        "weekly_bars",
    ),
    "stream_quote_dedup": (
        quotes.pass_on_new_quotes,
        ["price_quotes"],
        "after",
        "distinct_quotes",
    ),
    "stream_request_health": (
        monitors.watch_request_health,
        ["statement_responses", "price_responses"],
        "before",
        "request_health",
    ),
    "stream_statement_pairs": (
        monitors.pair_statements,
        ["statement_responses"],
        "after",
        "statement_pairs",
    ),
}


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, data, warehouse, commits, name
):
    start_stream, sources, crash_timing, crash_table = STREAMS[name]
    tables = MessyMarket(seed=1).tables()
    for source in sources:
        random.Random(0).shuffle(tables[source])
    write_dataset(data, **tables | {source: tables[source][0::3] for source in sources})
    for source in sources:
        append_input_file(data, source, tables[source][1::3])

    streams = Streams.open(spark, data, warehouse, files_per_batch=1)
    commits.crash(crash_timing, crash_table, 2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_stream(streams).awaitTermination()
    for source in sources:
        append_input_file(data, source, tables[source][2::3])

    assert_tables_equal(
        getattr(queries, name)(spark, data, warehouse), run_sql_definition(name, data)
    )
    for feed in ("price", "statement"):
        quarantined_keys = rows(
            streams.warehouse.quarantine(feed).read(), "seq", "record_pos"
        )
        assert len(quarantined_keys) == len(set(quarantined_keys))
    if name == "stream_weekly_bars":
        late_quotes_sql = "SELECT seq FROM price_quotes WHERE epoch(received_at) >= epoch(price_date + 8)"
        expected = sorted(connect(data).sql(late_quotes_sql).fetchall())
        assert rows(streams.warehouse.late_quotes.read(), "seq") == expected


def test_study_on_streamed_tables_includes_historical_data(spark, messy, warehouse):
    queries.stream_price_load(spark, messy, warehouse)
    queries.stream_statement_load(spark, messy, warehouse)
    upsert_profiles(spark, warehouse)
    assert_tables_equal(
        sort_by_roic(spark, warehouse), run_sql_definition("refresh_and_study", messy)
    )


def test_correction_can_delete_weekly_bar(spark, data, warehouse):
    quote = {"company_id": 1, "price_date": NOON.date()}
    write_dataset(data, price_quotes=[quote | {"seq": 1, "close_adj": 5.0}])
    assert queries.stream_weekly_bars(spark, data, warehouse).count() == 1
    append_input_file(data, "price_quotes", [quote | {"seq": 2, "close_adj": None}])
    assert queries.stream_weekly_bars(spark, data, warehouse).isEmpty()


def test_backfilling_missing_year_updates_next_year_roic(spark, data, warehouse):
    def make_line(statement_type, year, value):
        key = {"company_id": 1, "statement_type": statement_type, "fiscal_year": year}
        return key | {"tid": 1, "value_chosen": value}

    def make_response(seq, statement_type, year, value):
        body = {"values": [{"tid": 1, "valueChosen": value}]}
        return make_line(statement_type, year, None) | {"seq": seq, "body": body}

    def ingest_and_get_roic(*responses):
        append_input_file(data, "statement_responses", responses)
        return rows(
            queries.stream_roic_panel(spark, data, warehouse), "fiscal_year", "roic"
        )

    write_dataset(
        data,
        companies=[{"company_id": 1, "ticker": "A"}],
        statement_lines=[
            make_line("bs", 2010, 100),
            make_line("bs", 2012, 300),
            make_line("pl", 2012, 100),
        ],
        line_weights=[
            {
                "metric": "invested_capital",
                "statement_type": "bs",
                "tid": 1,
                "weight": 1,
            },
            {"metric": "ebit", "statement_type": "pl", "tid": 1, "weight": 1},
        ],
    )
    assert ingest_and_get_roic(make_response(1, "bs", 2011, 500)) == [(2012, 0.25)]
    assert (
        ingest_and_get_roic(
            make_response(2, "bs", 2011, -300), make_response(3, "pl", 2012, 0)
        )
        == []
    )


def test_running_stream_picks_up_new_files(spark, data, warehouse):
    quote = {"company_id": 1, "price_date": NOON.date()}
    write_dataset(data, price_quotes=[quote | {"seq": 1, "close_adj": 5.0}])
    streams = Streams.open(spark, data, warehouse, interval="100 milliseconds")
    query = quotes.keep_latest_prices(streams)
    try:
        query.processAllAvailable()
        append_input_file(data, "price_quotes", [quote | {"seq": 2, "close_adj": 6.0}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(streams.warehouse.latest_prices.rows(), "close_adj", "quotes_seen") == [
        (6.0, 2)
    ]


def test_stream_raises_on_missing_source_table(spark, data, warehouse):
    with pytest.raises(FileNotFoundError, match="price_quotes"):
        queries.stream_latest_price(spark, data, warehouse)


def test_stream_reads_json_lines_responses(spark, data, warehouse):
    body = json.dumps({"priceData": [{"date": "2017-01-03", "closeAdj": 9.5}]})
    (data / "price_responses.json").mkdir(parents=True)
    assert queries.stream_price_load(spark, data, warehouse).isEmpty()
    response = {"seq": 4, "company_id": 1, "body": body}
    (data / "price_responses.json" / "first.json").write_text(json.dumps(response))
    prices = queries.stream_price_load(spark, warehouse)
    assert rows(prices, "close_adj", "source_seq") == [(9.5, 4)]


def test_referencing_data_dir_differently_does_not_reprocess_files(
    spark, data, warehouse
):
    write_dataset(
        data, price_quotes=[{"seq": 1, "company_id": 1, "price_date": NOON.date()}]
    )
    queries.stream_latest_price(spark, data, warehouse)
    assert rows(queries.stream_latest_price(spark, warehouse), "quotes_seen") == [(1,)]
