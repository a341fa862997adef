"""Writing small input tables for a test."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyvane.sources.schemas import INPUTS

NOON = dt.datetime(2019, 2, 1, 12, tzinfo=dt.timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# What a row gets for a column that may not be null, unless it says otherwise.
_DEFAULTS = {
    "fetched_at": NOON,
    "loaded_at": NOON - dt.timedelta(days=100),
    "received_at": NOON,
    "period_type": "fy",
    "line_id": "stored",
    "start_date": dt.date(2017, 1, 1),
    "end_date": dt.date(2017, 1, 31),
}


def append_input_file(
    data_dir: Path, name: str, rows: Iterable[dict] | pa.Table
) -> None:
    """Add one file to an input table. A body that is not text is written as JSON."""
    if not isinstance(rows, pa.Table):
        columns = [column.split() for column in INPUTS[name].split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[kind]) for column, kind in columns])
        rows = pa.Table.from_pylist(
            [_DEFAULTS | _serialize_body(row) for row in rows], schema
        )
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    # A running stream must never see a half-written file, and it skips names that start with "_".
    pq.write_table(rows, folder / "_landing")
    (folder / "_landing").rename(folder / f"{uuid.uuid4().hex}.parquet")


def write_dataset(data_dir: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Write every input table; those that are not given are empty."""
    for name in INPUTS:
        append_input_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def _serialize_body(row: dict) -> dict:
    body = row.get("body")
    return row | {"body": json.dumps(body)} if isinstance(body, (dict, list)) else row
