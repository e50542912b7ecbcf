"""Opening a published database for Spark SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import PUBLISHED_TABLES
from quadmart.operators import scoring
from quadmart.plans.loading.publish import register_views
from quadmart.sources.tables import Source, open_market

# Spark rewrites each call into a join, so a score is computed once rather than once per row.
_SQL_FUNCTIONS = (
    """
    mean_or_zero(total DECIMAL(20, 2), items BIGINT) RETURNS DECIMAL(3, 1)
    RETURN coalesce(round(try_divide(total, items), 1), 0)
    """,
    """
    seller_reliability(seller BIGINT) RETURNS DECIMAL(10, 4)
    RETURN get(coalesce(
        (SELECT first(array(score)) FROM seller_scores WHERE seller_id = seller),
        (SELECT array(score) FROM prior_score)), 0)
    """,
    """
    product_sale_score(product BIGINT) RETURNS DECIMAL(12, 6)
    RETURN get(coalesce(
        (SELECT first(array(score)) FROM product_scores WHERE product_id = product),
        (SELECT array(score) FROM prior_score)), 0)
    """,
)


def register_database(
    spark: SparkSession, source: Source, *, as_of: datetime = PERIOD_CLOSE
) -> None:
    """Register a database's eighteen tables, five views and three functions in the session.

    The functions are ``mean_or_zero(total, items)``, ``seller_reliability(id)`` and
    ``product_sale_score(id)``. Scores for unknown ids default to the mean rating of all sellers.
    """
    market = open_market(spark, source)
    if not all(name in market for name in PUBLISHED_TABLES):
        raise ValueError(f"{source} is not a published database")
    score_views = {
        "seller_scores": scoring.seller_scores(market),
        "product_scores": scoring.product_scores(market),
        "prior_score": spark.range(1).select(
            scoring.prior_rating(market["seller"]).alias("score")
        ),
    }
    for name, df in (
        {name: market[name] for name in PUBLISHED_TABLES} | score_views
    ).items():
        df.createOrReplaceTempView(name)
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    register_views(spark, market, as_of=as_of)


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str,
    *,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Answer a Spark SQL query from the published database in ``source``."""
    register_database(spark, source, as_of=as_of)
    return spark.sql(statement)
