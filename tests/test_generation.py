import hashlib
from datetime import timedelta
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, regexp_replace, struct

from quadmart import Market, Store, open_market
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import PUBLISHED_TABLES
from quadmart.operators.constraints import count_violations
from quadmart.plans.generation import samples, tables, volume
from quadmart.plans.generation.seeding import seed_market
from quadmart.plans.generation.volume import MarketDataGenerator
from quadmart.plans.insights.oversight import audit_reconciliation
from quadmart.runtime.session import get_shuffle_partitions
from tests.support import assert_same_rows, at, create_df, row, values

USER_COUNT = 20_000


def days_ago_range(max_days: int, min_days: int) -> tuple:
    return tuple(
        at("2026-08-31") - timedelta(days=days) for days in (max_days, min_days)
    )


# Expected (min, max) of randomly generated columns. USER_COUNT is large enough to hit every bound.
EXPECTED_RANGES = {
    "subjects": {"credits": (1, 5)},
    "accounts": {
        "university_id": (1, 200),
        "registered_at": days_ago_range(729, 0),
        "rating": (0, 10),
        "completed_sales": (0, 199),
    },
    "catalog": {
        "moderator_id": (1, 1000),
        "seller_id": (1001, 9000),
        "stock": (1, 100),
    },
    "offers": {"buyer_id": (9001, USER_COUNT), "offered_at": days_ago_range(299, 0)},
    "loans": {
        "requested_at": days_ago_range(99, 40),
        "started_at": days_ago_range(38, 20),
        "due_at": days_ago_range(18, 10),
        "returned_at": days_ago_range(8, 0),
    },
    "sanctions": {
        "started_at": days_ago_range(89, 60),
        "ended_at": days_ago_range(49, 0),
    },
}


# All expected values of each generated string column, pipe-separated, with # in place of a number.
EXPECTED_TEXT_PATTERNS = {
    tables.gen_dimensions: {
        "row_name": "Universidad #|Categoría #|Materia #",
        "email_domain": "@univ#.edu.co",
        "country": "Colombia|México|Argentina|Chile|Perú",
    },
    tables.gen_accounts: {
        "full_name": "Usuario #",
        "email": "usr#_#@univ#.edu.co",
        "permission_level": "SuperAdmin|Moderador|Soporte",
        "support_area": "Técnica|Usuarios|Finanzas|General",
        "search_preferences": "Tecnología|Libros|Servicios|Tutorías",
    },
    tables.gen_catalog: {
        "title": "Publicación Comercial #",
        "description": "Descripción autogenerada",
        "status": "Activa|Pausada|Bloqueada|Finalizada",
        "item_condition": "NUEVO|USADO",
        "modality": "Presencial|Virtual",
        "availability": "Lunes a Viernes|Fines de Semana|Nocturno|Flexible",
    },
    tables.gen_transactions: {"payment_method": "Tarjeta|PSE|Efectivo|Cripto"},
    tables.gen_sanctions_and_admin_events: {
        "code": "Vigente|Pagada|Expirada|BLOQUEO_USUARIO|APROBACION_DISPUTA|REVISION_CATALOGO",
        "note": "Violación de términos y condiciones del portal"
        "|Acción administrativa ejecutada en sistema.",
        "actor": "Admin_Sistema",
    },
}


@pytest.mark.parametrize("job", EXPECTED_TEXT_PATTERNS)
def test_generated_strings_match_expected_patterns(spark, medium_data, job):
    pattern_aggs = [
        collect_set(regexp_replace(name, r"\d+", "#"))
        for name in EXPECTED_TEXT_PATTERNS[job]
    ]

    actual = job(spark, medium_data).agg(*pattern_aggs).first()

    assert list(map(set, actual)) == [
        set(patterns.split("|")) for patterns in EXPECTED_TEXT_PATTERNS[job].values()
    ]


@pytest.mark.parametrize("part", EXPECTED_RANGES)
def test_random_values_span_expected_ranges(spark, part):
    df = getattr(MarketDataGenerator(spark, USER_COUNT), part)()

    bounds = df.agg(
        *[struct(F.min(name), F.max(name)) for name in EXPECTED_RANGES[part]]
    ).first()

    assert list(map(tuple, bounds)) == list(EXPECTED_RANGES[part].values())


@pytest.mark.parametrize(
    ("part", "column", "low", "high"),
    [
        ("catalog", "price", 10, 1000),
        ("catalog", "hourly_rate", 15, 165),
        ("offers", "amount", 5, 505),
        ("purchases", "amount", 10, 2010),
        ("sanctions", "fine", 0, 500),
    ],
)
def test_monetary_values_approach_range_bounds(spark, part, column, low, high):
    min_value, max_value = (
        getattr(MarketDataGenerator(spark, USER_COUNT), part)()
        .agg(F.min(column), F.max(column))
        .first()
    )

    assert low <= min_value < low + 1 and high - 1 < max_value <= high


def test_random_values_are_uniform_and_independent(spark):
    generator = MarketDataGenerator(spark, USER_COUNT)
    offers_df = generator.offers().selectExpr(
        "offer_id AS purchase_id", "buyer_id AS bidder"
    )
    joined_df = generator.purchases().join(offers_df, "purchase_id")
    binary_splits = [
        col("amount") < 1010,
        col("buyer_id") % 2,
        col("bidder") % 2,
        col("purchase_id") % 2,
    ]

    counts = [
        cell["count"]
        for cell in joined_df.groupBy("payment_method", *binary_splits)
        .count()
        .collect()
    ]

    expected = sum(counts) / 64
    chi_squared = sum((count - expected) ** 2 / expected for count in counts)
    assert len(counts) == 64 and chi_squared < 63 + 4 * sqrt(2 * 63)


def test_seed_determines_rows_regardless_of_partitioning(spark, monkeypatch):
    baseline_df = MarketDataGenerator(spark, 500).catalog()
    monkeypatch.setattr(volume, "_ROWS_PER_TASK", 70)

    assert_same_rows(MarketDataGenerator(spark, 500).catalog(), baseline_df)
    assert (
        MarketDataGenerator(spark, 500, seed=1)
        .catalog()
        .intersect(baseline_df)
        .isEmpty()
    )


def test_row_counts_round_up(spark, market_of):
    source = market_of(accounts=map(row, range(201)))

    def count_by(df, column="kind") -> dict:
        return dict(values(df.groupBy(column).count()))

    accounts_df = tables.gen_accounts(spark, source)
    assert count_by(accounts_df, "user_role") == {
        "admin": 11,
        "seller": 81,
        "buyer": 109,
    }
    assert (
        values(accounts_df, "password_hash")[6] == hashlib.sha256(b"pass7").hexdigest()
    )
    assert count_by(tables.gen_dimensions(spark, source)) == {
        "university": 3,
        "category": 2,
        "subject": 11,
    }
    expected_counts = {"offer": 603, "purchase": 503, "loan": 302, "barter": 201}
    assert count_by(tables.gen_transactions(spark, source)) == expected_counts
    assert set(
        count_by(tables.gen_sanctions_and_admin_events(spark, source)).values()
    ) == {101}


def test_bridge_tables_contain_distinct_pairs(spark, medium_data, target):
    product_count = tables.gen_bridges(spark, medium_data, target).count()

    for name, pairs_per_product in (
        ("category_product", 1.9),
        ("subject_product", 0.6),
    ):
        pairs = values(Store(spark, target).read(name))
        assert (
            len(set(pairs))
            == len(pairs)
            == pytest.approx(
                pairs_per_product * product_count, abs=3 * sqrt(product_count)
            )
        )


def test_role_samples_are_exact_in_size_and_independent(spark):
    users_df = spark.range(1, 6002).selectExpr("id * 7 AS user_id")

    roles = samples.gen_sampled_roles(spark, Market({"accounts": users_df})).toPandas()
    repartitioned_roles = samples.gen_sampled_roles(
        spark, Market({"accounts": users_df.repartition(3)})
    ).toPandas()

    assert (roles.is_seller.sum(), roles.is_buyer.sum()) == (3000, 5000)
    assert (roles.is_seller & roles.is_buyer).sum() == pytest.approx(
        2500, abs=sqrt(6001)
    )
    assert roles.is_seller[roles.user_id < 21_000].sum() == pytest.approx(
        1500, abs=sqrt(6001)
    )
    assert roles.rating.notna().equals(roles.is_seller)
    boundary_counts = [(roles.rating == bound).sum() for bound in (0, 10)]
    assert boundary_counts == pytest.approx([1000] * 2, abs=90)
    assert (
        roles.set_index("user_id")
        .sort_index()
        .equals(repartitioned_roles.set_index("user_id").sort_index())
    )


@pytest.mark.parametrize("admins", [{3, 2**40}, set()])
def test_every_delayed_loan_gets_one_sanction(spark, market_of, admins):
    delayed_loans = [row(n, status="Demorado", buyer_id=n) for n in range(60)]
    source = market_of(
        accounts=[row(1), *[row(n, is_admin=True) for n in admins]],
        loans=[
            *delayed_loans,
            *delayed_loans,
            row(70),
            row(71, status="Demorado", buyer_id=None),
        ],
    )

    sanctions = samples.gen_delay_sanctions(spark, source).collect()

    assert sorted(sanction.user_id for sanction in sanctions) == list(range(60))
    assert {sanction.admin_id for sanction in sanctions} == (admins or {None})
    for sanction in sanctions:
        assert 15_000 <= sanction.fine <= 50_000
        assert timedelta() <= PERIOD_CLOSE - sanction.started_at < timedelta(days=20)
        assert sanction.ended_at - sanction.started_at == timedelta(days=30)


def test_seed_delay_sanctions_is_idempotent(spark, market_of, target):
    source = market_of(
        accounts=[row(1, is_admin=True)], loans=[row(7, status="Demorado")]
    )

    run_results = [
        values(samples.seed_delay_sanctions(spark, source, target)) for _ in range(2)
    ]

    assert run_results == [[(7, None, 1)], []]


def test_seeded_market_is_complete_valid_and_audited(spark, target):
    report = {
        entry.table_name: entry for entry in seed_market(spark, 401, target).collect()
    }

    assert report.keys() == PUBLISHED_TABLES.keys()
    assert {entry.violation_count for entry in report.values()} == {0}
    row_counts = {
        name: report[name].row_count
        for name in ("buyer", "purchase", "audit", "subject_product")
    }
    assert row_counts == {
        "buyer": 219,
        "purchase": 1003,
        "audit": 1003 + 602 + 401 + 201,
        "subject_product": None,
    }
    assert (
        audit_reconciliation(spark, target)
        .where("logged_once < transaction_count")
        .isEmpty()
    )
    statistics_df = Store(spark, target).read("table_statistics")
    assert set(values(statistics_df, "table_name")) == PUBLISHED_TABLES.keys()
    market = open_market(spark, target)
    assert all(
        market[name].schema == table.schema for name, table in PUBLISHED_TABLES.items()
    )


def test_validation_counts_all_violation_types(spark):
    # Synthetic data: one valid account, then a duplicate ID, a duplicate email, and so on.
    records = [
        (1, 1, "a@x"),
        (1, 1, "b@x"),
        (2, 1, "Á@x"),
        (3, 9, "c@x"),
        (4, 1, "d"),
        (5, 1, None),
    ]
    accounts_df = create_df(
        spark,
        [
            (user_id, university_id, "Ana", email, "not-a-real-hash", PERIOD_CLOSE)
            for user_id, university_id, email in records
        ],
        PUBLISHED_TABLES["account"].schema.toDDL(),
    )
    market = Market(
        {
            "account": accounts_df,
            "university": create_df(spark, [(1,)], "university_id long"),
        }
    )

    counts_df = count_violations(
        market, PUBLISHED_TABLES["account"], accounts_df, also=lit(False)
    )

    assert values(counts_df) == [("account", 6, 5)]


def test_seeding_requires_at_least_three_users(spark, target):
    with pytest.raises(ValueError, match="three users"):
        seed_market(spark, 2, target)


def test_seeding_scales_task_count_instead_of_task_size(spark, task_sizes):
    report_df = seed_market(spark, 400)

    ((num_tasks, max_partition_bytes),) = set(task_sizes)
    assert num_tasks > get_shuffle_partitions(spark) and max_partition_bytes == "16000"
    assert values(report_df, "violation_count") == [0] * len(PUBLISHED_TABLES)
