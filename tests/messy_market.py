"""A small synthetic market dataset with frequent edge cases.

All data is generated for the tests, including the deliberately malformed response bodies. Values
are sampled from small pools to produce ties, zero capital, shared tickers, cycles and duplicate keys.
"""

import datetime as dt
import json
import math
import random

from tallyvane.feeds.formats import NO_DATA_ERRORS
from tests.tables import NOON

COMPANIES = [-7, 0, *range(1, 38), 2**40]
YEARS = range(2009, 2019)
TICKERS = [
    None,
    "",
    "aa",
    " AA",
    "É",
    *[letter * 2 for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"],
]
SECTORS = [
    None,
    None,
    "",
    "Oil & Gas - E&P",
    "Oil & Gas - E&P",
    "Oil & Gas - E&P ",
    "Cafés",
]
NAMES = [None, "", "Acme", "Acme ", 'A "quoted" 株式会社']
ITEMS = {
    "bs": ["Cash", "Equity", "Long-Term Debt", "Total Assets", "Inventory"],
    "pl": ["Revenue", "Cost of Sales", "Research"],
    "cf": ["Operating Cash Flow"],
}
WEIGHTS = [
    ("invested_capital", "bs", 1, -1),
    ("invested_capital", "bs", 2, 1),
    ("invested_capital", "bs", 3, 1),
    ("ebit", "pl", 1, 1),
    ("ebit", "pl", 2, -1),
    ("ebit", "pl", 3, 0),
    ("revenue", "pl", 1, 1),
    ("net_debt", "bs", 3, 1),
    ("free_cash_flow", "cf", 1, 1),
]
BAD_CLOSES = [None, math.nan, 0.0, -3.0, math.inf, 900.0, 0.01]
EDGE_CASE_NUMBERS = [None, "", "n/a", "NaN", "1,200", " 7", "7\n", "+7", "1e3", "-1.9"]
EDGE_CASE_NUMBERS += [123456789.5, 10**20]
EDGE_CASE_DATES = [
    None,
    "",
    "2017-02-30",
    "09/02/2017",
    "2017-1-5",
    "2017-01-05T10:00",
    20170105,
]
BAD_BODIES = [
    None,
    "",
    "null",
    "<html>Gateway gave up</html>",
    '{"status": "queued"}',
    '{"error": "allowance used up", "retryAfter": 60}',
    '{"error": ""}',
    '{"values": {"tid": 1}, "priceData": "none"}',
    '{"values": [1], "priceData": [null]}',
    '[["nested"]]',
    *[json.dumps({"error": message}) for message in NO_DATA_ERRORS],
]


class MessyMarket:
    """Generates rows for every input table, deterministically for a given seed."""

    def __init__(self, seed: int = 0):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        """Generate all input tables, keyed by table name."""
        weight_columns = ("metric", "statement_type", "tid", "weight")
        return {
            "ticker_catalog": self._numbered(self._catalog(), "catalog_pos"),
            "companies": list(self._profiles()),
            "statement_lines": list(self._lines()),
            "price_quotes": self._numbered(self._quotes()),
            "filings": list(self._filings()),
            "watchlists": [
                {
                    "list_id": self._pick([1, 1, 2, 3, 4]),
                    "ticker": self._pick([*TICKERS, "?"]),
                }
                for _ in range(50)
            ],
            "line_weights": [dict(zip(weight_columns, weight)) for weight in WEIGHTS],
            "catalog_responses": self._responses(25, self._catalog_response),
            "profile_responses": self._responses(60, self._profile_response),
            "statement_responses": self._responses(500, self._statement_response),
            "price_responses": self._responses(150, self._price_response),
        }

    def _sometimes(self, probability: float, edge_cases: list, default):
        return (
            self._pick(edge_cases) if self._random.random() < probability else default
        )

    def _most(self, values, fraction: float = 0.9) -> list:
        return [value for value in values if self._random.random() < fraction]

    def _numbered(self, rows, column: str = "seq") -> list[dict]:
        rows = list(rows)
        row_ids = self._random.sample(range(-50, 10 * len(rows)), len(rows))
        return [row | {column: row_id} for row, row_id in zip(rows, row_ids)]

    def _catalog(self):
        for company in self._most(COMPANIES) + self._most(COMPANIES, 0.2):
            ticker = self._pick(TICKERS)
            name = self._pick(NAMES)
            yield {"company_id": company, "ticker": ticker, "company_name": name}

    def _profiles(self):
        for company in self._most(COMPANIES):
            profile = {"company_id": company, "sector_name": self._pick(SECTORS)}
            for days_ago in range(100, 100 + self._pick([1, 2, 5])):
                changes = {
                    "ticker": self._sometimes(0.15, TICKERS, f"T{company}"),
                    "sector_name": self._sometimes(
                        0.2, SECTORS, profile["sector_name"]
                    ),
                    "loaded_at": NOON - dt.timedelta(days=days_ago),
                }
                yield from [profile | changes] * self._pick([1, 1, 2])

    def _lines(self):
        for company in self._most(COMPANIES, 0.8):
            periods = (
                ["fy", "FY", "Q1", "Q2", "Q3", "Q4", "q1"] if company < 4 else ["fy"]
            )
            for year in self._most(YEARS):
                for period in self._most(periods, 0.95):
                    for statement_type in self._most(ITEMS, 0.95) + self._most(
                        ["BS", ""], 0.02
                    ):
                        key = {
                            "company_id": company,
                            "fiscal_year": year,
                            "period_type": period,
                        }
                        yield from (
                            key | line for line in self._statement(statement_type)
                        )

    def _statement(self, statement_type: str):
        for tid, name in self._most(
            enumerate(ITEMS.get(statement_type, ["Cash"]), start=1), 0.95
        ):
            yield {
                "statement_type": statement_type,
                "tid": tid,
                "standardised_name": self._sometimes(
                    0.05, [None, "cash", "Cash", "Revenue"], name
                ),
                "parent_tid": self._pick([None, 0, 1, 2, 3, 4, 99]),
                "value_chosen": self._sometimes(
                    0.1, [None, 0, -40], self._pick([10, 20, 30, 47])
                ),
            }

    def _quotes(self):
        dense_days = [
            dt.date(2016, 12, 1) + dt.timedelta(days=n) for n in range(130) if n % 7 < 5
        ]
        sparse_days = [
            dt.date(2010, 1, 1) + dt.timedelta(days=n) for n in range(0, 3200, 33)
        ]
        for company in self._most(COMPANIES):
            for day in self._most([dt.date(1969, 12, 30), *sparse_days, *dense_days]):
                close = self._pick([8.0, 9.5, 10.0, 11.25, 13.0])
                for _ in range(self._pick([1, 1, 1, 2, 4])):
                    delay = dt.timedelta(
                        hours=self._pick([-30, 0, 23, 24, 191, 192, 900])
                    )
                    yield {
                        "company_id": company,
                        "price_date": day,
                        "close_adj": self._sometimes(0.12, BAD_CLOSES, close),
                        "split_coef": self._sometimes(
                            0.03, [2.0, 0.5, *BAD_CLOSES[:5]], None
                        ),
                        "received_at": dt.datetime.combine(day, dt.time(), NOON.tzinfo)
                        + delay,
                    }

    def _filings(self):
        edge_dates = [
            None,
            dt.date(2012, 2, 29),
            dt.date(1969, 12, 31),
            dt.date(1960, 1, 1),
        ]
        for company in self._most(COMPANIES, 0.95):
            for year in self._most(YEARS) + self._most(YEARS, 0.2):
                delay = self._sometimes(0.1, [500], self._random.randrange(30, 120))
                day = self._sometimes(
                    0.1, edge_dates, dt.date(year, 12, 31) + dt.timedelta(delay)
                )
                yield {"company_id": company, "fiscal_year": year, "filing_date": day}

    def _responses(self, count: int, make_response) -> list[dict]:
        rows = []
        for _ in range(count):
            request, payload = make_response()
            text = json.dumps(payload)
            body = self._sometimes(
                0.3, [*BAD_BODIES, text[:-1], f"{text} and more"], text
            )
            fetched_at = NOON + dt.timedelta(minutes=self._random.randrange(2000))
            rows.append(request | {"body": body, "fetched_at": fetched_at})
        return self._numbered(rows)

    def _number(self, default):
        return self._sometimes(
            0.06, EDGE_CASE_NUMBERS, self._pick([default, str(default)])
        )

    def _record(self, **fields) -> dict:
        extras = self._most(
            [("note", {"deep": [1]}), ("Name", "other case"), ("blank", "")], 0.1
        )
        pairs = self._most(fields.items(), 0.95) + extras
        return self._sometimes(0.02, [{}], dict(self._random.sample(pairs, len(pairs))))

    def _catalog_response(self):
        ids = [
            self._number(company) for company in self._most([*COMPANIES, 99, 99], 0.1)
        ]
        return {}, [
            self._record(
                simId=company, ticker=self._pick(TICKERS[:3]), name=self._pick(NAMES)
            )
            for company in ids + ids[:1]
        ]

    def _profile_response(self):
        return {"company_id": self._pick([*COMPANIES, 99])}, self._record(
            simId=self._pick([None, 5]),
            ticker=self._pick(TICKERS),
            name=self._pick(NAMES),
            sectorName=self._pick(SECTORS),
            fyearEnd=self._pick([12, "3", 2**31]),
            employees=self._pick([250, *EDGE_CASE_NUMBERS]),
        )

    def _statement_response(self):
        request = {
            "company_id": self._sometimes(0.3, [1, 99], self._pick(COMPANIES)),
            "fiscal_year": self._pick([2007, *YEARS]),
            "period_type": self._sometimes(0.1, ["FY", "Q1"], "fy"),
            "statement_type": self._sometimes(
                0.15, ["cf", "BS", "eq"], self._pick(["bs", "pl"])
            ),
        }
        lines = [
            self._record(
                tid=self._number(self._pick([1, 2, 3, 4])),
                standardisedName=self._pick(NAMES),
                itemUid=self._number(1001),
                parentTid=self._number(0),
                displayLevel=self._number(self._sometimes(0.05, [2**31], 1)),
                checkPossible=self._pick(["yes", "no", True, None]),
                valueAssigned=self._number(5),
                valueCalculated=None,
                valueChosen=self._number(self._pick([0, 0, 10, 20.75, -30.5])),
            )
            for _ in range(self._pick([0, 3, 6]))
        ]
        return request, {"values": lines, "error": None}

    def _price_response(self):
        start = self._pick(
            [dt.date(2016, 12, 28), dt.date(2017, 1, 27), dt.date(2014, 2, 20)]
        )
        days = [start + dt.timedelta(days=self._random.randrange(8)) for _ in range(7)]
        request = {
            "company_id": self._sometimes(0.3, [1, 99], self._pick(COMPANIES)),
            "start_date": days[0],
            "end_date": days[1],
        }
        prices = [
            self._record(
                date=self._sometimes(0.1, EDGE_CASE_DATES, day.isoformat()),
                closeAdj=self._number(self._pick([9.5, 12])),
                splitCoef=self._sometimes(0.1, [2, "two"], None),
            )
            for day in days[: self._pick([0, 7, 7])]
        ]
        return request, {"priceData": prices}
