"""Load-test data for existing records: overlapping user roles and sanctions for delayed loans."""

from datetime import datetime, timedelta
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quadmart.functions.draws import DeterministicRandom
from quadmart.functions.times import timestamp_ntz_literal
from quadmart.model import codes
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import FEE, RATING
from quadmart.operators.appends import append_validated
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import with_running_aggregates, rank
from quadmart.plans.generation.volume import DEFAULT_SEED
from quadmart.sources.copies import open_working_copy
from quadmart.sources.tables import Source, open_market

_ROLE_SHARES = {"is_seller": Fraction(1, 2), "is_buyer": Fraction(5, 6)}
_MAX_SANCTION_AGE = timedelta(days=20)
_SANCTION_DURATION = timedelta(days=30)
_DELAY_MOTIVE = "Préstamo demorado"


def gen_sampled_roles(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly half of the users as sellers and, independently, five-sixths as buyers.

    Each role is sampled by taking the first N users ordered by a role-specific random hash.
    About two-thirds of sellers get an extreme rating to exercise the reliability score.
    """
    users = open_market(spark, source)["accounts"].select("user_id")
    num_users = users.count()
    rng = DeterministicRandom(seed, "role", row_id="user_id")
    roles = users
    for flag, fraction in _ROLE_SHARES.items():
        ranked_df = with_running_aggregates(
            roles, [rng.bits(flag), "user_id"], sample_from=users, place=rank()
        )
        roles = ranked_df.withColumn(
            flag, col("place") <= floor(fraction * num_users)
        ).drop("place")

    extreme_ratings = [lit(value).cast(RATING) for value in (0, 10)]
    rating = rng.choice(
        "kind_of_rating", [*extreme_ratings, rng.decimal("rating", 3.5, 5, RATING)]
    )
    sales = rng.integer("completed_sales", 0, 50).cast("int")
    is_seller = col("is_seller")
    return roles.withColumns(
        {"rating": when(is_seller, rating), "completed_sales": when(is_seller, sales)}
    )


def gen_delay_sanctions(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Generate an active sanction for each delayed loan's borrower, issued by a random admin."""
    market = open_market(spark, source)
    admins = market.holders("admin")
    rng = DeterministicRandom(seed, "delay_sanction", row_id="loan_id")
    seconds_ago = rng.integer(
        "started_at", 0, int(_MAX_SANCTION_AGE.total_seconds()) - 1
    )
    started_at = timestamp_ntz_literal(as_of) - seconds_ago * lit(timedelta(seconds=1))
    sanctions = (
        market.rows("loans", "buyer_id", "status")
        .filter((col("status") == codes.LOAN_DELAYED) & col("buyer_id").isNotNull())
        .withColumn("admin_number", rng.integer("admin", 1, admins.count()))
    )
    numbered_admins = with_running_aggregates(admins, ["admin_id"], admin_number=rank())
    return skew_join(sanctions, numbered_admins, "admin_number", "left").select(
        "loan_id",
        col("buyer_id").alias("user_id"),
        lit(codes.SANCTION_ACTIVE).alias("status"),
        "admin_id",
        rng.decimal("fine", 15_000, 50_000, FEE).alias("fine"),
        started_at.alias("started_at"),
        (started_at + lit(_SANCTION_DURATION)).alias("ended_at"),
    )


def seed_delay_sanctions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Insert a generated sanction for each delayed loan without one, enforcing all constraints.

    Returns each such loan with its new sanction ID or the rejection reason.
    """
    store = open_working_copy(spark, source, target)
    market = open_market(spark, store.uri)
    batch = (
        gen_delay_sanctions(spark, market, seed=seed, as_of=as_of)
        .join(market["sanctions"].select("loan_id").distinct(), "loan_id", "left_anti")
        .withColumn("motive", lit(_DELAY_MOTIVE))
    )
    append_result = append_validated(
        market, "sanctions", batch, "loan_id", as_of=as_of, strict=False
    )
    store.commit(append=append_result.added)
    return append_result.outcomes
