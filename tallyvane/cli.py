"""Command-line interface: ``python -m tallyvane QUERY DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from tallyvane.registry import get_all_queries
from tallyvane.research.views import RELATIONS
from tallyvane.session import build_session

# argparse settings for every query parameter other than the session and the data directory.
_OPTIONS = {
    "warehouse_dir": {
        "help": "where the tables are kept; by default a new scratch folder"
    },
    "reports_dir": {"help": "a new folder for models and reports"},
    "load_id": {"help": "names the load; give the same id again to resume it"},
    "company_id": {"type": int, "help": "this company only"},
    "company_ids": {"type": int, "nargs": "+", "help": "use these companies only"},
    "sector": {"help": "the sector's exact name"},
    "sectors": {"nargs": "+", "help": "the sectors' exact names"},
    "start_date": {"help": "YYYY-MM-DD; needs --end-date"},
    "end_date": {"help": "YYYY-MM-DD, included"},
    "tickers": {"nargs": "+", "help": "use the companies under these tickers only"},
    "fiscal_years": {"type": int, "nargs": "+"},
    "period_types": {"nargs": "+", "help": "as requested, such as fy or Q1"},
    "statement_types": {"nargs": "+", "help": "of bs, pl and cf"},
    "statement_type": {"help": "bs, pl or, for a pivot, cf"},
    "items": {"nargs": "+", "help": "standardised item names"},
    "extra_fields": {"nargs": "+", "help": "further payload keys to carry as text"},
    "roic_band": {"type": float, "nargs": 2, "metavar": ("MIN", "MAX")},
    "return_cap": {"type": float, "help": "the largest next return that is kept"},
    "target": {"help": "the name of the table in the warehouse"},
    "keys": {"nargs": "+", "help": "the target's key columns"},
    "table": {"choices": RELATIONS},
    "tables": {"nargs": "+", "choices": RELATIONS, "metavar": "TABLE"},
    "max_age_days": {
        "type": int,
        "help": "for how long a close may be carried forward",
    },
    "text": {"help": "SQL with ? or :name markers"},
    "parameters": {
        "type": json.loads,
        "help": "their values as a JSON array or object",
    },
    "seed": {"type": int},
    "size": {"type": int, "help": "how many to draw"},
    "count": {"type": int, "help": "how many rows"},
    "top": {"type": int, "help": "how many per group"},
    "batch_size": {"type": int},
    "rounds": {"type": int},
    "deliveries": {"type": int},
    "peers": {"type": int},
    "clusters": {"type": int},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallyvane", description="Run a load or a query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or a warehouse"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, print this many rows"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in list(inspect.signature(query).parameters)[2:]:
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write or print its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    query, output, num_rows = (
        options.pop(name) for name in ("query", "output", "show")
    )
    settings = {
        key: value for key, _, value in (s.partition("=") for s in options.pop("conf"))
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyvane").setLevel(logging.INFO)
    try:
        result = query(build_session(settings=settings), **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(2, f"tallyvane: {exc}\n")
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)
