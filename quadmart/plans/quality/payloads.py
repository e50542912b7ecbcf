"""Dry-run reports that show application teams how their write requests are parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, when

from quadmart.market import Market
from quadmart.operators.conform import parse_payloads, payload_has_field
from quadmart.operators.frames import union_all
from quadmart.plans.writes.inserts import INSERTS
from quadmart.plans.writes.links import LINK_FIELDS
from quadmart.plans.writes.sanctions import APPLY_SANCTION, SANCTION_FIELDS
from quadmart.plans.writes.updates import LOAN_CHANGE_FIELDS, UPDATE_LOAN
from quadmart.sources.tables import Source, open_market

_FIELDS_BY_KIND = {
    **{insert.kind: insert.fields for insert in INSERTS},
    **{kind: [field] for kind, field in LINK_FIELDS.items()},
    APPLY_SANCTION: SANCTION_FIELDS,
    UPDATE_LOAN: LOAN_CHANGE_FIELDS,
}


def unfit_payload_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fields that cause each bad_payload rejection, with the sending application.

    The field is reported as "payload" if the request contains no JSON object.
    """
    market = open_market(spark, source)
    # With a plain explode, Spark would add a filter that reparses each payload once per field.
    invalid_field = explode_outer("unfit").alias("field")
    invalid_dfs = [
        _parse_request_payloads(market, kind).select(
            "request_id", "kind", "actor", invalid_field
        )
        for kind in _FIELDS_BY_KIND
    ]
    return union_all(invalid_dfs).dropna(subset="field").distinct()


def defaulted_payload_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return each field omitted from a well-formed insert, with its default value as a string."""
    market = open_market(spark, source)

    def find_defaulted_fields(kind: str) -> DataFrame:
        field_names = [
            field.name for field in _FIELDS_BY_KIND[kind] if field.default is not None
        ]
        applied_defaults = {
            name: when(
                col("conforms") & ~payload_has_field(name), col(name).cast("string")
            )
            for name in field_names
        }
        defaults_df = _parse_request_payloads(market, kind).withColumns(
            applied_defaults
        )
        return defaults_df.unpivot(
            ["request_id", "kind"], field_names, "field", "value"
        )

    return (
        union_all(find_defaulted_fields(insert.kind) for insert in INSERTS)
        .dropna()
        .distinct()
    )


def _parse_request_payloads(market: Market, kind: str) -> DataFrame:
    requests_df = market["write_requests"].filter(col("kind") == kind)
    return parse_payloads(
        requests_df, _FIELDS_BY_KIND[kind], new_row=kind != UPDATE_LOAN
    )
