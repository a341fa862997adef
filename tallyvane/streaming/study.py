"""Incrementally update the warehouse and the study from all three feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyvane import scratch
from tallyvane.feeds.companies import landed_profiles
from tallyvane.feeds.formats import PRICE, PROFILE, STATEMENT
from tallyvane.feeds.prices import landed_prices
from tallyvane.feeds.responses import validate_responses
from tallyvane.feeds.statements import build_staged_lines
from tallyvane.operators.dedup import keep_latest
from tallyvane.operators.union import union_by_name
from tallyvane.plans.load import quarantining
from tallyvane.prices.quotes import current_prices
from tallyvane.research.study import StudyInputs, build_screened_study
from tallyvane.sources.schemas import COMPANY_YEAR
from tallyvane.sources.tables import LoadStep
from tallyvane.streaming.runner import Streams
from tallyvane.universe.companies import distinct_companies, filter_by_companies


def keep_study_current(streams: Streams) -> StreamingQuery:
    """Upsert new profiles, statements and prices, and recompute the study for affected companies.

    The feeds are unioned into one stream so that each table has a single writer. Run this instead
    of the other loads, never concurrently with them. Prices are stored for every company, but are
    only used in the study once the company has a profile.
    """
    data, warehouse = streams.data, streams.warehouse
    catalog = data["ticker_catalog"]
    feed_targets = {
        PROFILE: (warehouse.profiles, landed_profiles),
        STATEMENT: (
            warehouse.statements,
            lambda validated: build_staged_lines(validated, catalog),
        ),
        PRICE: (warehouse.prices, landed_prices),
    }

    def read_study_inputs() -> StudyInputs:
        return StudyInputs(
            lines=warehouse.statements.read(),
            weights=data["line_weights"],
            companies=warehouse.profiles.read(),
            filings=data["filings"],
            quotes=warehouse.prices.read(),
        )

    def update_study(affected_ids: DataFrame, step: LoadStep) -> None:
        inputs = replace(
            read_study_inputs(),
            lines=warehouse.statements.read_near(affected_ids, "company_bucket"),
            quotes=warehouse.prices.read_near(affected_ids, "company_bucket"),
        )
        published = filter_by_companies(
            warehouse.live_study.read_near(affected_ids), affected_ids
        )
        # Published years that are no longer in the study get a null ROIC and are deleted.
        years = published.select(*COMPANY_YEAR)
        updates = build_screened_study(inputs, affected_ids).join(
            years, COMPANY_YEAR, "full"
        )
        warehouse.live_study.upsert(updates, step, keep_if="roic is not null")

    def write_batch(responses: DataFrame, step: LoadStep) -> None:
        with scratch.cached(responses):
            for feed, (table, parse_responses) in feed_targets.items():
                feed_df = responses.filter(F.col("feed") == feed.name).select(
                    *data[feed.table].columns
                )
                with quarantining(
                    validate_responses(feed_df, feed), feed, warehouse, step
                ) as validated:
                    table.upsert(parse_responses(validated), step)
            with scratch.cached(distinct_companies(responses)) as affected_ids:
                update_study(affected_ids, step)

    warehouse.profiles.seed(
        keep_latest(data.or_empty("companies"), ["company_id"], ["loaded_at"])
    )
    warehouse.statements.seed(data.or_empty("statement_lines"))
    warehouse.prices.seed(current_prices(data.or_empty("price_quotes")))
    warehouse.opening_study.seed(build_screened_study(read_study_inputs()))
    warehouse.live_study.seed(warehouse.opening_study.read())
    feeds = union_by_name(
        streams.read(feed.table).withColumn("feed", F.lit(feed.name))
        for feed in feed_targets
    )
    return streams.start("study", feeds, write_batch)
