"""Helpers for building small marketplace datasets and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from quadmart.model.tables import INPUT_TABLES, TABLES
from quadmart.plans import load_job_sql
from quadmart.runtime.session import session_settings

# Valid synthetic defaults for every required column that a test omits.
_DEFAULT_VALUES = {
    "universities": {
        "university_name": "North",
        "country": "Chile",
        "email_domain": "@u{id}.test",
    },
    "accounts": {
        "university_id": 1,
        "full_name": "User {id}",
        "email": "user{id}@example.test",
        "password_hash": "not-a-real-hash",
        "registered_at": "2025-01-01",
        "is_admin": False,
        "permission_level": "Soporte",
        "assigned_at": "2025-01-01",
        "support_area": "General",
        "is_seller": True,
        "rating": "5.0",
        "completed_sales": 0,
        "is_buyer": True,
    },
    "listings": {
        "seller_id": 1,
        "item_type": "Producto",
        "title": "Advert {id}",
        "listed_at": "2025-01-01",
        "status": "Activa",
    },
    "products": {"listing_id": 1, "price": 10, "item_condition": "NUEVO", "stock": 1},
    "services": {
        "listing_id": 1,
        "modality": "Virtual",
        "hourly_rate": 10,
        "availability": "any",
    },
    "offers": {
        "buyer_id": 1,
        "listing_id": 1,
        "amount": 10,
        "offered_at": "2026-01-01",
        "status": "Pendiente",
    },
    "loans": {
        "buyer_id": 1,
        "listing_id": 1,
        "requested_at": "2026-01-01",
        "started_at": "2026-01-02",
        "due_at": "2026-01-10",
        "status": "Activo",
    },
    "purchases": {
        "buyer_id": 1,
        "listing_id": 1,
        "amount": 10,
        "purchased_at": "2026-01-01",
        "payment_method": "Giro",
    },
    "barters": {
        "buyer_id": 1,
        "wanted_listing_id": 1,
        "offered_listing_id": 2,
        "proposed_at": "2026-01-01",
        "status": "Pendiente",
    },
    "sanctions": {
        "user_id": 1,
        "admin_id": 1,
        "motive": "late",
        "started_at": "2026-01-01",
        "status": "Vigente",
    },
    "audit_log": {
        "event_type": "NUEVA_COMPRA",
        "detail": "noted",
        "logged_at": "2026-01-01",
        "actor": "tester",
    },
    "write_requests": {"batch_id": 1, "received_at": "2026-08-30", "actor": "app"},
    "followup_requests": {"batch_id": 1, "received_at": "2026-08-30", "actor": "app"},
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def row(row_id: int, **values) -> dict:
    """Build a partial row from an ID and the column values relevant to a test."""
    return {"id": row_id, **values}


def request(request_id: int, kind: str, fields: dict | None = None, **values) -> dict:
    """Build a write request in its own batch, with ``fields`` as its JSON payload."""
    payload = None if fields is None else json.dumps(fields)
    return row(
        request_id,
        **{"kind": kind, "batch_id": request_id, "payload": payload, **values},
    )


def fill_row_defaults(table_name: str, partial_row: dict) -> dict:
    """Return the row with defaults for missing columns and values cast to the schema's types."""
    table = TABLES[table_name]
    defaults = {
        column: value.format(id=partial_row["id"]) if isinstance(value, str) else value
        for column, value in _DEFAULT_VALUES[table_name].items()
    }
    assert partial_row.keys() <= {"id", *table.columns}
    values = {**defaults, **partial_row, table.id: partial_row["id"]}
    return {
        field.name: _cast_value(values.get(field.name), field.type)
        for field in table.fields
    }


def append_source_file(
    folder: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Atomically add a Parquet file to a source table so streams never read a partial file."""
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    records = [fill_row_defaults(table_name, partial_row) for partial_row in rows]
    file_index = len(list(table_path.iterdir()))
    schema = to_arrow_schema(TABLES[table_name].schema)
    temp_path = table_path / ".draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(table_path / f"{file_index:04d}.parquet")


def write_source_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    assert tables.keys() <= set(INPUT_TABLES)
    for table_name in INPUT_TABLES:
        append_source_file(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame whose size is known to Spark's optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row_values)) for row_values in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def largest_task_share(spark: SparkSession, build_df: Callable[[], DataFrame]) -> float:
    """Measure skew as the fraction of output rows in the largest of 32 shuffle partitions."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        partition_ids = (
            build_df()
            .withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def count_file_scans(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the file scans that read ``column`` in the final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_plan = plan.split("\n+- == Initial Plan ==")[0]
    return len(re.findall(rf"FileScan parquet \S*\b{column}#", final_plan))


def values(df: DataFrame, *columns: str) -> list:
    """Sort by all columns and collect the selection: scalars for one column, otherwise tuples."""
    records = df.orderBy(*df.columns).select(*(columns or df.columns)).collect()
    return [record[0] if len(record) == 1 else tuple(record) for record in records]


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_same_multiset(map(repr, actual.collect()), map(repr, expected.collect()))


def assert_matches_sql(
    result_df: DataFrame, job: Callable, folder: str, name: str | None = None
) -> None:
    """Assert that column names, types and rows match the reference SQL stored next to ``job``."""
    expected = run_duckdb_query(folder, load_job_sql(job, name))
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_same_multiset(tuples(actual), tuples(expected))


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            table_path = Path(folder, f"{table_name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_same_multiset(actual: Iterable, expected: Iterable) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"


def _cast_value(value, data_type):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value)).quantize(Decimal(1).scaleb(-data_type.scale))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return at(value)
    return value
