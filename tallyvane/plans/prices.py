"""Load jobs for daily prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane.feeds.formats import PRICE
from tallyvane.feeds.prices import landed_prices
from tallyvane.feeds.responses import validate_responses
from tallyvane.operators.dedup import keep_latest
from tallyvane.plans.load import Load, quarantining, split_seq_ranges
from tallyvane.prices.quotes import DateRange, current_prices, replace_nan_with_null
from tallyvane.sources.tables import KeyedTable, LoadStep, Table
from tallyvane.sources.warehouse import company_bucket
from tallyvane.universe.companies import Companies, CompanyFilter, distinct_companies


def parse_company_id(company_id: int | str) -> int:
    """Parse a company ID, raising ``ValueError`` if it is not an integer."""
    try:
        return int(str(company_id))
    except ValueError:
        raise ValueError(
            f"the company id must be an integer, not {company_id!r}"
        ) from None


def load_prices(load: Load, companies: Companies, dates: DateRange | None) -> DataFrame:
    """Upsert the landed prices for ``companies`` in ``dates`` (None for all); return the table."""
    prices = load.warehouse.prices
    prices.seed(current_prices(load.data.or_empty("price_quotes")))
    company_filter = CompanyFilter(companies)
    validated = validate_responses(
        company_filter.at_scan(load.data.landed(PRICE.table)), PRICE
    )
    if dates is not None:
        validated = validated.filter(F.isnull("price_date") | dates.holds("price_date"))
    _upsert_validated(load, validated, company_filter, load.step())
    return prices.rows_after(load.load_id)


def load_price_history(load: Load, rounds: int = 4) -> DataFrame:
    """Load all landed prices for known companies in resumable rounds; return the load log.

    Response bodies are parsed once into a staging table with one partition per round. If
    ``rounds`` divides the warehouse's company bucket count, no price partition is rewritten twice.
    A restart reuses the staging table and the original number of rounds.
    """
    if rounds < 1:
        raise ValueError(f"the number of rounds must be positive, not {rounds}")
    warehouse = load.warehouse
    known_companies = distinct_companies(load.data["companies"])
    rounds = warehouse.load_folder(load.load_id).setdefault_json("rounds.json", rounds)
    warehouse.prices.seed(current_prices(load.data.or_empty("price_quotes")))
    company_filter = CompanyFilter(known_companies)
    validated = validate_responses(
        company_filter.at_scan(load.data.landed(PRICE.table)), PRICE
    )
    validated = validated.drop("start_date", "end_date", "fetched_at")
    staging_table = Table(
        warehouse.spark,
        f"{warehouse.load_folder(load.load_id).path}/screened_prices",
        validated.schema.toNullable().toDDL(),
        partition_by={"round": company_bucket(rounds)},
    )
    staging_table.seed(validated)
    for i in range(rounds):
        _upsert_validated(
            load, staging_table.read({f"round={i}"}), company_filter, load.step(i)
        )
    warehouse.price_load_log.overwrite(
        _build_load_log(load, known_companies), load.step()
    )
    return warehouse.price_load_log.read()


def upsert_quotes(
    quotes: DataFrame, target: KeyedTable, load_id: str, num_batches: int = 2
) -> None:
    """Upsert flat quotes into ``target`` in successive batches covering equal ``seq`` ranges."""
    cleaned = replace_nan_with_null(quotes).withColumnRenamed("seq", "source_seq")
    for first_seq, last_seq in split_seq_ranges(quotes, num_batches):
        batch = cleaned.filter(F.col("source_seq").between(first_seq, last_seq))
        # Use the last seq as the step number, so a batch is skipped only if it was fully applied.
        target.upsert(
            keep_latest(batch, target.keys, ["source_seq"]), LoadStep(load_id, last_seq)
        )


def _upsert_validated(
    load: Load, validated: DataFrame, company_filter: CompanyFilter, step: LoadStep
) -> None:
    with quarantining(validated, PRICE, load.warehouse, step, company_filter):
        load.warehouse.prices.upsert(
            company_filter.afterwards(landed_prices(validated)), step
        )


def _build_load_log(load: Load, companies: DataFrame) -> DataFrame:
    price_stats = (
        load.warehouse.prices.rows_after(load.load_id)
        .groupBy("company_id")
        .agg(
            F.expr("count_if(merge_action = 'inserted')").alias("rows_inserted"),
            F.expr("count_if(merge_action = 'updated')").alias("rows_updated"),
            F.count("*").alias("rows_after"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
    reject_stats = (
        load.warehouse.quarantine(PRICE.name)
        .read()
        .filter(F.col("load_id") == load.load_id)
        .groupBy("company_id")
        .agg(
            F.count("record_pos").alias("elements_rejected"),
            F.count_if(F.isnull("record_pos")).alias("responses_failed"),
        )
    )
    log = companies.join(price_stats, "company_id", "left").join(
        reject_stats, "company_id", "left"
    )
    return log.fillna(0)
