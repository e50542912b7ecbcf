"""Exchange tables with the operational database as SQL dumps."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadmart.model.tables import PUBLISHED_TABLES
from quadmart.sources.dump import read_dump, write_dump
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market

UNREADABLE_TUPLES_TABLE = "unreadable_tuples"


def insert_dump_round_trip(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Dump the listings as INSERT statements under ``target``, and load that dump back.

    Returns each loaded listing along with its raw tuple text.
    """
    store = Store(spark, target)
    table = PUBLISHED_TABLES["listing"]
    dump_dir = f"{store.uri}/{table.name}_dump/{uuid4().hex}"
    write_dump(open_market(spark, source)["listings"], table, dump_dir)
    return load_dump(spark, dump_dir, store.uri, table=table.name)


def load_dump(
    spark: SparkSession,
    dump_dir: str,
    target: str | None = None,
    *,
    table: str = "listing",
) -> DataFrame:
    """Load the dump of a published ``table``, and return its rows with their ``tuple_text``.

    Malformed tuples are written to the ``unreadable_tuples`` table in ``target``.
    """
    store = Store(spark, target)
    tuples_table = f"{table}_tuples"
    staged_files = store.stage(
        tuples_table, read_dump(spark, dump_dir, PUBLISHED_TABLES[table])
    )
    malformed_df = (
        staged_files.read(spark).filter(~col("readable")).select("tuple_text")
    )
    store.commit(
        replace={tuples_table: staged_files, UNREADABLE_TUPLES_TABLE: malformed_df},
        notes={"dump": dump_dir},
    )
    return store.read(tuples_table).filter("readable").drop("readable")
