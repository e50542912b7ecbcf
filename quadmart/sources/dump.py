"""Read and write the operational database's load format: text files of multi-row INSERTs.

::

    INSERT INTO listing (listing_id, title) VALUES
    (1, 'it''s new'),
    (2, NULL);

Only single quotes are escaped, so a string may contain line breaks or even a whole statement, and
files are not splittable. Dumps are therefore written as many small files, each read as a whole.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode_outer,
    get,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import NumericType

from quadmart.functions.conditions import any_of
from quadmart.functions.parsing import parse_as
from quadmart.model.rules import Field, Table

STATEMENT_BYTES = 1 << 20
STATEMENTS_PER_FILE = 16
MAX_FILE_BYTES = 256 << 20

# Possessive quantifiers keep matching linear and prevent stack overflows on long strings.
_QUOTED_STRING_PATTERN = "(?:'[^']*+')++"
_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+"


def write_dump(
    df: DataFrame, table: Table, folder: str, statement_bytes: int = STATEMENT_BYTES
) -> None:
    """Write ``df`` to a new ``folder`` as files of complete statements, without a shuffle."""
    header = _insert_header(table) + "\n"

    def chunk_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tuples = batch.column(0).cast(pa.string())
            statement_ids = (
                np.cumsum(pc.binary_length(tuples).to_numpy()) // statement_bytes
            )
            offsets = np.flatnonzero(np.diff(statement_ids, prepend=-1))
            grouped = pa.ListArray.from_arrays(np.append(offsets, len(tuples)), tuples)
            yield pa.record_batch([pc.binary_join(grouped, ",\n")], names=["tuples"])

    values = concat_ws(", ", *map(_to_sql_literal, table.fields))
    chunks = df.select(concat(lit("("), values, lit(")")).alias("tuple")).mapInArrow(
        chunk_tuples, "tuples string"
    )
    statements = chunks.select(concat(lit(header), "tuples", lit(";")))
    statements.write.option("maxRecordsPerFile", STATEMENTS_PER_FILE).text(folder)


def read_dump(
    spark: SparkSession, folder: str, table: Table, largest_file: int = MAX_FILE_BYTES
) -> DataFrame:
    """Parse a dump into one row per tuple, with typed columns, ``tuple_text`` and ``readable``.

    Only statement headers and comment lines are dropped. If the input does not match the tuple
    pattern for ``table``, the rest of the line becomes an unreadable row and parsing resumes after
    it. If a file also inserts into other tables or columns, all its rows are marked unreadable.
    Each file must fit in one task's memory, so any file over ``largest_file`` bytes raises
    ``ValueError``.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    if oversized := files.filter(col("length") > largest_file).first():
        raise ValueError(
            f"{oversized.path} is over {largest_file} bytes; split it at a statement"
        )
    tuple_pattern = (
        r"\("
        + ", ".join(f"(?:NULL|{_literal_pattern(field)})" for field in table.fields)
        + r"\)"
    )
    header = _insert_header(table)
    tokens = regexp_extract_all(
        "value", lit(rf"{tuple_pattern}(?=[,;])|[^\s,;][^\r\n]*+"), 0
    )
    header_mismatch = exists(
        "pieces", lambda token: token.startswith("INSERT INTO ") & (token != header)
    )
    text = col("tuple_text")
    is_well_formed = ~col("foreign") & text.rlike(rf"\A{tuple_pattern}\z")
    literals = regexp_extract_all(
        text, lit(f"NULL|{_QUOTED_STRING_PATTERN}|{_NUMBER_PATTERN}"), 0
    )
    raw_values = {
        f.name: _unquote(get("literals", i)) for i, f in enumerate(table.fields)
    }
    parse_failed = any_of(
        raw_values[name].isNotNull() & col(name).isNull() for name in table.columns
    )
    return (
        spark.read.text(folder, wholetext=True)
        .select(tokens.alias("pieces"))
        .select("pieces", header_mismatch.alias("foreign"))
        .select(explode_outer("pieces").alias("tuple_text"), "foreign")
        .filter((text != header) & ~text.startswith("--"))
        .select(text, when(is_well_formed, literals).alias("literals"))
        .withColumns(
            {
                field.name: parse_as(raw_values[field.name], field.type)
                for field in table.fields
            }
        )
        .select(
            *table.columns,
            text,
            (col("literals").isNotNull() & ~parse_failed).alias("readable"),
        )
    )


def _insert_header(table: Table) -> str:
    return f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES"


def _literal_pattern(field: Field) -> str:
    return (
        _NUMBER_PATTERN
        if isinstance(field.type, NumericType)
        else _QUOTED_STRING_PATTERN
    )


def _to_sql_literal(field: Field) -> Column:
    text = col(field.name).cast("string")
    if not isinstance(field.type, NumericType):
        text = concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
    return coalesce(text, lit("NULL"))


def _unquote(literal: Column) -> Column:
    inner = substring(literal, 2, char_length(literal) - 2)
    unescaped = replace(inner, lit("''"), lit("'"))
    return when(literal.startswith("'"), unescaped).when(literal != "NULL", literal)
