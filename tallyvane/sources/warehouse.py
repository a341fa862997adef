"""Schemas and storage layouts of the tables written by batch loads and streams."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from tallyvane import scratch
from tallyvane.sources.dataset import Dataset
from tallyvane.sources.files import Folder
from tallyvane.sources.schemas import COMPANY_YEAR, LINE_KEY, PRICE_KEY, STORED
from tallyvane.sources.tables import KeyedTable, Table, WideningTable

SETTINGS_FILE = "warehouse.json"

# Target partition for the lines of each statement type.
STATEMENT_TARGETS = {
    "bs": "balance_sheets",
    "pl": "income_statements",
    "cf": "cash_flows",
}

_LARGE_INPUTS = [
    "price_quotes",
    "price_responses",
    "statement_lines",
    "statement_responses",
]
_BUCKETING_THRESHOLD_BYTES = 32 * 1024**2
_BYTES_PER_BUCKET = 32 * 1024**3
_MIN_BUCKETS = 4
_MAX_BUCKETS = 1024

_PRICE_SCHEMA = (
    "company_id bigint, price_date date, close_adj double, split_coef double"
)
_STUDY_SCHEMA = """
    company_id bigint, ticker string, sector_name string, fiscal_year int, filing_date date,
    invested_capital double, avg_invested_capital double, ebit double, roic double,
    close_adj_at_filing_date double, pct_change_fwd double, pct_change_fwd2 double,
    pct_change_fwd3 double"""


def company_bucket(num_buckets: int) -> str:
    """Return the SQL expression for a company's hash bucket.

    Buckets nest: each bucket of an 8-way split is contained in one bucket of a 4-way split.
    """
    return f"cast(pmod(xxhash64(company_id), {num_buckets}) as int)"


def compute_bucket_count(table_bytes: int) -> int:
    """Return a power-of-two bucket count that limits each partition to a few GB.

    Partition size matters because an upsert rewrites whole partitions.
    """
    if table_bytes < _BUCKETING_THRESHOLD_BYTES:
        return 1
    required_buckets = max(_MIN_BUCKETS, table_bytes / _BYTES_PER_BUCKET)
    return min(_MAX_BUCKETS, 2 ** math.ceil(math.log2(required_buckets)))


class Warehouse:
    """The output tables stored under one root directory.

    Large tables are partitioned by period and company bucket, so loading a single day or
    company rewrites only a small part of the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        settings = Folder(spark, self.root).read_json(SETTINGS_FILE)
        self.data_dir = settings["data_dir"]
        self.company_buckets = settings["company_buckets"]
        self._by_company = {"company_bucket": company_bucket(self.company_buckets)}
        self._has_months = settings.get("monthly_partitions", False)

    @classmethod
    def for_dataset(
        cls,
        dataset: Dataset,
        root: str | None = None,
        company_buckets: int | None = None,
    ) -> "Warehouse":
        """Open or create the warehouse for ``dataset``, by default in the shared scratch directory.

        The bucket count is fixed at creation. By default it is derived from the dataset size.
        """
        folder = Folder(
            dataset.spark, root or scratch.new_scratch_path(dataset.spark, "warehouse")
        )
        if not folder.exists(SETTINGS_FILE):
            num_buckets = company_buckets or compute_bucket_count(
                max(map(dataset.size, _LARGE_INPUTS))
            )
            settings = {
                "data_dir": dataset.folder.uri,
                "company_buckets": num_buckets,
                # Monthly partitions would only create tiny files in tables too small to bucket.
                "monthly_partitions": num_buckets >= _MIN_BUCKETS,
            }
            folder.create_json(SETTINGS_FILE, settings)
        return cls(dataset.spark, folder.path)

    @cached_property
    def input_bytes(self) -> int:
        """Size of the largest input table, used to partition the work on these tables."""
        return max(map(Dataset(self.spark, self.data_dir).size, _LARGE_INPUTS))

    @cached_property
    def catalog(self) -> Table:
        """The most recently downloaded company list."""
        columns = (
            "company_id bigint, ticker string, company_name string, source_seq bigint"
        )
        return self._table("catalog", columns, sort_by=["company_id"])

    @cached_property
    def companies(self) -> Table:
        """Append-only history of company profiles."""
        return self._table("companies", f"{STORED['companies']}, load_id string")

    @cached_property
    def profiles(self) -> KeyedTable:
        """The current profile of each company."""
        return self._loaded("profiles", STORED["companies"], ["company_id"], {})

    @cached_property
    def statements(self) -> KeyedTable:
        """Statement lines, partitioned by statement type. A single commit covers all types."""
        when_clauses = " ".join(
            f"when '{kind}' then '{target}'"
            for kind, target in STATEMENT_TARGETS.items()
        )
        by_target = {"target": f"case statement_type {when_clauses} else 'other' end"}
        # Yearly partitions would only create small files in a table that needs few buckets.
        by_year = (
            {"fiscal_year": "fiscal_year"}
            if self.company_buckets > _MIN_BUCKETS
            else {}
        )
        columns = STORED["statement_lines"]
        partition_by = by_target | by_year
        return self._loaded(
            "statements", columns, LINE_KEY, partition_by, few_partitions=not by_year
        )

    @cached_property
    def prices(self) -> KeyedTable:
        """Daily prices, upserted from price responses."""
        return self._loaded(
            "prices", _PRICE_SCHEMA, PRICE_KEY, self._by_period("price", "price_date")
        )

    @cached_property
    def on_time_prices(self) -> KeyedTable:
        """Daily prices from quotes that arrived within the allowed lateness for weekly bars."""
        by_week = self._by_period("week", "trunc(price_date, 'week')")
        return self._loaded("on_time_prices", _PRICE_SCHEMA, PRICE_KEY, by_week)

    @cached_property
    def price_load_log(self) -> Table:
        """Per-company statistics for the latest price history load."""
        columns = """
            company_id bigint, rows_inserted bigint, rows_updated bigint, elements_rejected bigint,
            responses_failed bigint, rows_after bigint, first_date date, last_date date"""
        return self._table("price_load_log", columns, sort_by=["company_id"])

    @cached_property
    def rejects(self) -> Table:
        """Rejected responses from all feeds, with their raw bodies."""
        columns = """
            feed string, seq bigint, company_id bigint, reason string, error_text string,
            body string"""
        return self._table("rejects", columns, partition_by={"feed": "feed"})

    @cached_property
    def study(self) -> Table:
        """The published study, clustered by company and sorted by fiscal year within each."""
        return self._table(
            "study", _STUDY_SCHEMA, sort_by=COMPANY_YEAR, cluster_by=["company_id"]
        )

    @cached_property
    def live_study(self) -> KeyedTable:
        """The study, updated incrementally as responses arrive."""
        return self._keyed("live_study", _STUDY_SCHEMA, COMPANY_YEAR, self._by_company)

    @cached_property
    def opening_study(self) -> Table:
        """The initial snapshot of the live study."""
        return self._table("opening_study", _STUDY_SCHEMA)

    @cached_property
    def profile_fields(self) -> WideningTable:
        """All valid profile responses. The schema evolves to include every field received."""
        columns = "source_seq bigint, company_id bigint"
        return WideningTable(self.spark, f"{self.root}/profile_fields", columns)

    @cached_property
    def price_panel(self) -> Table:
        """Cleaned closing prices for every company and trading day."""
        columns = """
            company_id bigint, price_date date, close_adj double, source_date date, age_days int"""
        return self._table(
            "price_panel", columns, sort_by=PRICE_KEY, cluster_by=["company_id"]
        )

    @cached_property
    def bad_prices(self) -> Table:
        """Quarantine table for current prices excluded from the price panel."""
        columns = "company_id bigint, price_date date, close_adj double, reason string"
        return self._table("quarantine/price_panel", columns)

    @cached_property
    def roic(self) -> KeyedTable:
        """ROIC per company and fiscal year."""
        columns = """
            company_id bigint, ticker string, fiscal_year int, invested_capital double,
            avg_invested_capital double, ebit double, roic double"""
        return self._keyed("roic", columns, COMPANY_YEAR, self._by_company)

    @cached_property
    def latest_prices(self) -> KeyedTable:
        """Each company's most recent price."""
        columns = """
            company_id bigint, price_date date, close_adj double, source_seq bigint,
            quotes_seen bigint"""
        return self._keyed("latest_prices", columns, ["company_id"], self._by_company)

    @cached_property
    def weekly_bars(self) -> KeyedTable:
        """One price bar per company and week."""
        columns = """
            company_id bigint, week_start date, first_close double, high_close double,
            low_close double, last_close double, price_days bigint"""
        partition_by = self._by_period("week", "week_start") | self._by_company
        return self._keyed(
            "weekly_bars", columns, ["company_id", "week_start"], partition_by
        )

    @cached_property
    def late_quotes(self) -> Table:
        """Late-arriving quotes excluded from the weekly bars."""
        return self._table("late_quotes", STORED["price_quotes"])

    @cached_property
    def distinct_quotes(self) -> Table:
        """Deduplicated price quotes."""
        partition_by = self._by_period("price", "price_date") | self._by_company
        sort_cols = [*PRICE_KEY, "close_adj", "split_coef"]
        return self._table(
            "distinct_quotes",
            _PRICE_SCHEMA,
            partition_by=partition_by,
            sort_by=sort_cols,
        )

    @cached_property
    def request_health(self) -> KeyedTable:
        """Data service request counts by outcome, per feed and hour."""
        columns = """
            feed string, hour_start timestamp, calls bigint, ok_calls bigint,
            no_data_calls bigint, failed_calls bigint, alert boolean"""
        return self._keyed("request_health", columns, ["feed", "hour_start"], {})

    @cached_property
    def statement_pairs(self) -> KeyedTable:
        """Arrival times of each company-year's balance sheet and income statement."""
        columns = """
            company_id bigint, fiscal_year int, bs_at timestamp, pl_at timestamp,
            complete_at timestamp, waiting_for string"""
        return self._keyed("statement_pairs", columns, COMPANY_YEAR, self._by_company)

    def quoted_prices(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a price table upserted from flat quotes, which have their own arrival sequence."""
        by_date = self._by_period("price", "price_date") if "price_date" in keys else {}
        by_company = self._by_company if "company_id" in keys else {}
        columns = f"{_PRICE_SCHEMA}, source_seq bigint"
        return self._keyed(
            name, columns, list(keys), by_date | by_company, "source_seq"
        )

    def quarantine(self, feed: str) -> Table:
        """Return a feed's quarantine table. ``record_pos`` is null for response-level rejects."""
        columns = """
            load_id string, seq bigint, company_id bigint, record_pos int, reason string,
            raw string"""
        return self._table(f"quarantine/{feed}", columns)

    def load_folder(self, load_id: str) -> Folder:
        """Return the folder where a load persists its initial plan for recovery on restart."""
        return Folder(self.spark, f"{self.root}/loads/{load_id}")

    def work_list(self, load_id: str, columns: str) -> Table:
        """Return the table of work items selected for a load."""
        return Table(self.spark, f"{self.load_folder(load_id).path}/work_list", columns)

    def _by_period(self, name: str, date_expr: str) -> dict[str, str]:
        by_month = {f"{name}_month": f"month({date_expr})"} if self._has_months else {}
        return {f"{name}_year": f"year({date_expr})"} | by_month

    def _table(self, name: str, columns: str, **options) -> Table:
        path = f"{self.root}/{name}"
        return Table(
            self.spark, path, columns, input_bytes=lambda: self.input_bytes, **options
        )

    def _keyed(
        self,
        name: str,
        columns: str,
        keys: list[str],
        partition_by: dict[str, str],
        newest_by: str | None = None,
        **options,
    ) -> KeyedTable:
        path = f"{self.root}/{name}"
        options = options | {"input_bytes": lambda: self.input_bytes}
        return KeyedTable(
            self.spark, path, columns, keys, partition_by, newest_by, **options
        )

    def _loaded(
        self,
        name: str,
        columns: str,
        keys: list[str],
        partition_by: dict[str, str],
        **options,
    ) -> KeyedTable:
        """Return a table where the highest ``source_seq`` per key wins, regardless of load order."""
        columns = f"{columns}, source_seq bigint"
        partition_exprs = partition_by | self._by_company
        return self._keyed(
            name, columns, keys, partition_exprs, "source_seq", **options
        )
