"""Publish the marketplace as a database in the Spark session catalog for SQL users."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import PUBLISHED_TABLES
from quadmart.operators.frames import row_counts
from quadmart.operators.layouts import normalise
from quadmart.operators.scoring import ESTABLISHED_SELLER_MIN_SALES, PRIOR_SALES
from quadmart.runtime.folders import Folder
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.scratch import Scratch
from quadmart.sources.tables import Source, open_market
from quadmart.views import VIEWS, load_view_sql


def load_database(
    spark: SparkSession,
    source: Source,
    database: str,
    location: str,
    *,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Append rows with new keys from ``source`` to the eighteen tables of ``database``.

    The first load creates the tables under ``location`` and the five views, which reflect all later
    loads. Loads are insert-only and idempotent, so reruns and restarts add no duplicates. Existing
    categories keep their ids, and new ones are numbered after them. Returns each table's row count.
    """
    root = Folder(spark, location)
    if root.has("_commits"):
        raise ValueError(f"{root.uri} is the target of another job")
    for name in PUBLISHED_TABLES:
        root.create_folder(name)
    table_uris = {name: f"{root.uri}/{name}" for name in PUBLISHED_TABLES}
    tables = define_database(spark, database, root.uri, table_uris, as_of)

    with Scratch(spark) as scratch:
        existing_categories = spark.table(tables["category"])
        incoming = normalise(open_market(spark, source), scratch, existing_categories)

        def append_new_rows(name: str) -> None:
            keys = PUBLISHED_TABLES[name].key
            existing = spark.table(tables[name])
            join_condition = [
                col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in keys
            ]
            new_rows = incoming[name].alias("new")
            if existing.inputFiles():
                new_rows = new_rows.join(
                    existing.alias("old"), join_condition, "left_anti"
                )
            new_rows.write.insertInto(tables[name])

        run_in_parallel(
            spark, PUBLISHED_TABLES.keys() - {"category_product"}, append_new_rows
        )
        # Load the junction table last so an interrupted run leaves no dangling category ids.
        append_new_rows("category_product")
    return row_counts(
        {name: spark.table(table) for name, table in tables.items()}, "table_name"
    )


def define_database(
    spark: SparkSession,
    database: str,
    db_uri: str,
    table_uris: Mapping[str, str],
    as_of: datetime,
) -> dict[str, str]:
    """Register the tables of ``database`` at ``table_uris`` and return their qualified SQL names.

    Creates the database (at ``db_uri``), tables and views if missing. An existing view is replaced
    only when ``as_of`` changes.
    """
    quoted_db = "`" + database.replace("`", "``") + "`"
    tables = {name: f"{quoted_db}.{name}" for name in PUBLISHED_TABLES}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {_quote_sql_string(db_uri)}"
    )
    for name, table in tables.items():
        location_clause = f"LOCATION {_quote_sql_string(table_uris[name])}"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        else:
            schema_ddl = PUBLISHED_TABLES[name].schema.toDDL()
            spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet {location_clause}"
            )

    view_params = {
        "as_of": as_of,
        "prior_sales": PRIOR_SALES,
        "min_sales": ESTABLISHED_SELLER_MIN_SALES,
    }
    comment = f"As of {as_of}"
    for name in VIEWS:
        view = f"{quoted_db}.{name}"
        query = load_view_sql(name).format(**tables, **view_params)
        existing_comment = (
            spark.catalog.tableExists(view) and spark.catalog.getTable(view).description
        )
        if existing_comment != comment:
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {_quote_sql_string(comment)} AS {query}"
            )
    return tables


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
