"""Test data builders. Each row is a dict, or a tuple in the table's column order."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.period import RUN_DATE
from lendlens.tables import DECLARED_TABLES, FACT_SCHEMA, FEED_KEYS, Table

_ids = count(1)


def fact(**changes) -> dict:
    """Build a fact row with default values, overriding the given columns."""
    return {
        "loan_year": 2023,
        "loan_month": 1,
        "province": "North",
        "district": "Hill",
        "sector_group": "trade",
        "sector": "stall",
        "distributor": "Lender",
        "linkage": "Union",
        "gender": "F",
        "age_band": "20-29",
        "tenor_band": "short",
        "contract_type": "sharia",
        "scheme": "group",
        "financing_band": "small",
        "borrowers": 1,
        "disbursed": Decimal(100),
    } | changes


def feed_fields(**changes) -> dict:
    """Build a `fact` row in the source format: string values keyed by feed field name."""
    row = fact(**changes)
    return {
        key: None if row[name] is None else str(row[name])
        for name, key in FEED_KEYS.items()
    }


def record(cutoff_date: date = RUN_DATE, **changes) -> dict:
    """Build a decoded record for the `feed_records` table."""
    return {
        "record_id": next(_ids),
        **_arrival_fields(cutoff_date),
        **feed_fields(**changes),
    }


def response(
    body: list[dict] | str | None, cutoff_date: date = RUN_DATE, **changes
) -> dict:
    """Build a source service response, serializing `body` to JSON if it is a list of records."""
    return {
        "response_id": next(_ids),
        "request_year": cutoff_date.year,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **_arrival_fields(cutoff_date),
    } | changes


def make_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str = FACT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, using the fact schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, table: Table, rows: Iterable) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table.schema), path)


def write_tables(data_dir: Path, **rows: Iterable) -> str:
    """Write every declared table to `data_dir`. Tables not in `rows` are written empty."""
    assert set(rows) <= {table.name for table in DECLARED_TABLES}
    for table in DECLARED_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, rows.get(table.name, ()))
    return str(data_dir)


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _arrival_fields(cutoff_date: date) -> dict:
    return {
        "cutoff_date": cutoff_date,
        "received_at": datetime.combine(cutoff_date, time(1)),
    }


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
