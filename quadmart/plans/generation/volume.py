"""Synthetic marketplace data that satisfies all declared constraints, scaled by user count."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    nullif,
    sha2,
    shiftright,
    when,
)

from quadmart.functions.draws import DeterministicRandom
from quadmart.functions.text import fill_template
from quadmart.model import codes
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import FEE, MONEY, RATING

DEFAULT_SEED = 42

# Rows per user; totals are rounded up. Users who are neither admins nor sellers are buyers.
ROWS_PER_USER = {
    "university": Fraction(1, 100),
    "category": Fraction(1, 200),
    "subject": Fraction(1, 20),
    "account": 1,
    "admin": Fraction(1, 20),
    "seller": Fraction(2, 5),
    "listing": 2,
    "product": 1,
    "offer": 3,
    "loan": Fraction(3, 2),
    "purchase": Fraction(5, 2),
    "barter": 1,
    "sanction": Fraction(1, 2),
    "admin_event": Fraction(1, 2),
}

# String values used to populate load-test rows.
COUNTRIES = ("Colombia", "México", "Argentina", "Chile", "Perú")
SUPPORT_AREAS = ("Técnica", "Usuarios", "Finanzas", "General")
PREFERENCES = ("Tecnología", "Libros", "Servicios", "Tutorías")
OPENING_HOURS = ("Lunes a Viernes", "Fines de Semana", "Nocturno", "Flexible")
PAYMENT_METHODS = ("Tarjeta", "PSE", "Efectivo", "Cripto")
ADMIN_EVENT_TYPES = ("BLOQUEO_USUARIO", "APROBACION_DISPUTA", "REVISION_CATALOGO")
DESCRIPTION = "Descripción autogenerada"
SANCTION_MOTIVE = "Violación de términos y condiciones del portal"
ADMIN_EVENT_DETAIL = "Acción administrativa ejecutada en sistema."
ADMIN_ACTOR = "Admin_Sistema"

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MarketDataGenerator:
    """Generate data for ``users`` users, with timestamps offset back from ``today`` by whole days.

    Foreign keys are sampled from known ID ranges, so referential integrity needs no join or shuffle.
    """

    spark: SparkSession
    users: int
    seed: int = DEFAULT_SEED
    today: date = PERIOD_CLOSE.date()

    def size(self, name: str) -> int:
        return ceil(ROWS_PER_USER[name] * self.users)

    @property
    def last_seller(self) -> int:
        """The highest seller ID. User IDs are assigned to admins, then sellers, then buyers."""
        return self.size("admin") + self.size("seller")

    def universities(self) -> DataFrame:
        return self._rows(
            "university",
            "university_id",
            university_name=_format_with_id("Universidad {id}"),
            country=self._draws("university").choice("country", COUNTRIES),
            email_domain=_format_with_id("@univ{id}.edu.co"),
        )

    def categories(self) -> DataFrame:
        return self._rows(
            "category", "category_id", category_name=_format_with_id("Categoría {id}")
        )

    def subjects(self) -> DataFrame:
        rng = self._draws("subject")
        return self._rows(
            "subject",
            "subject_id",
            subject_name=_format_with_id("Materia {id}"),
            university_id=self._any_id(rng, "university"),
            credits=rng.integer("credits", 1, 5).cast("int"),
        )

    def accounts(self) -> DataFrame:
        """Generate user accounts, each with one ``user_role`` and its role-specific columns."""
        rng = self._draws("account")
        role = (
            when(col("id") <= self.size("admin"), "admin")
            .when(col("id") <= self.last_seller, "seller")
            .otherwise("buyer")
        )
        return self._rows(
            "account",
            "user_id",
            full_name=_format_with_id("Usuario {id}"),
            password_hash=sha2(_format_with_id("pass{id}"), 256),
            user_role=role,
            university_id=self._any_id(rng, "university"),
            email=_format_with_id(
                "usr{id}_{suffix}@univ{host}.edu.co",
                suffix=rng.integer("suffix", 0, 998),
                host=rng.integer("host", 1, self.size("university")),
            ),
            registered_at=rng.days_before("registered_at", self.today, 0, 729),
            **_null_unless(
                role == "admin",
                permission_level=rng.choice(
                    "permission_level", codes.PERMISSION_LEVELS
                ),
                assigned_at=rng.days_before("assigned_at", self.today, 0, 364),
                support_area=rng.choice("support_area", SUPPORT_AREAS),
            ),
            **_null_unless(
                role == "seller",
                rating=rng.decimal("rating", 0, 10, RATING),
                completed_sales=rng.integer("completed_sales", 0, 199).cast("int"),
            ),
            search_preferences=when(
                role == "buyer", rng.choice("preferences", PREFERENCES)
            ),
        )

    def catalog(self) -> DataFrame:
        """Generate listings, each with a product or service that is available for purchase."""
        rng = self._draws("listing")
        is_product = col("id") % 2 == 0
        return self._rows(
            "listing",
            "listing_id",
            title=_format_with_id("Publicación Comercial {id}"),
            description=lit(DESCRIPTION),
            item_type=when(is_product, codes.PRODUCT).otherwise(codes.SERVICE),
            detail_id=shiftright(col("id") + 1, 1),
            seller_id=rng.integer("seller", self.size("admin") + 1, self.last_seller),
            moderator_id=self._any_id(rng, "admin"),
            listed_at=rng.days_before("listed_at", self.today, 0, 364),
            status=rng.choice("status", codes.LISTING_STATUSES),
            rating=rng.decimal("rating", 0, 10, RATING),
            **_null_unless(
                is_product,
                price=rng.decimal("price", 10, 1000, MONEY),
                item_condition=rng.choice("item_condition", codes.ITEM_CONDITIONS),
                stock=rng.integer("stock", 1, 100).cast("int"),
            ),
            **_null_unless(
                ~is_product,
                hourly_rate=rng.decimal("hourly_rate", 15, 165, FEE),
                modality=rng.choice("modality", codes.MODALITIES),
                availability=rng.choice("availability", OPENING_HOURS),
            ),
        )

    def product_links(self) -> DataFrame:
        """Assign each product one or two distinct categories and, with 60% probability, a subject."""
        rng = self._draws("product")
        first_category, second_category = (
            rng.integer(name, 1, self.size("category")) for name in ("first", "second")
        )
        return self._rows(
            "product",
            "product_id",
            first_category_id=first_category,
            second_category_id=nullif(second_category, first_category),
            subject_id=when(
                rng.chance("has_subject", 0.6), self._any_id(rng, "subject")
            ),
        )

    def link_tables(self) -> dict[str, DataFrame]:
        """Split ``product_links`` into two link tables of distinct ID pairs."""
        links = self.product_links()
        category_id = explode(array("first_category_id", "second_category_id"))
        categories = links.select(category_id.alias("category_id"), "product_id")
        return {
            "category_product": categories.dropna(),
            "subject_product": links.select("subject_id", "product_id").dropna(),
        }

    def offers(self) -> DataFrame:
        rng = self._draws("offer")
        return self._trade(
            "offer",
            listing_id=self._any_id(rng, "listing"),
            amount=rng.decimal("amount", 5, 505, MONEY),
            offered_at=rng.days_before("offered_at", self.today, 0, 299),
            status=rng.choice("status", codes.OFFER_STATUSES),
        )

    def purchases(self) -> DataFrame:
        rng = self._draws("purchase")
        return self._trade(
            "purchase",
            listing_id=self._any_id(rng, "listing"),
            amount=rng.decimal("amount", 10, 2010, MONEY),
            purchased_at=rng.days_before("purchased_at", self.today, 0, 364),
            payment_method=rng.choice("payment_method", PAYMENT_METHODS),
        )

    def loans(self) -> DataFrame:
        """Generate loans, using non-overlapping ranges to keep the four dates chronological."""
        rng = self._draws("loan")
        return self._trade(
            "loan",
            listing_id=self._any_id(rng, "listing"),
            requested_at=rng.days_before("requested_at", self.today, 40, 99),
            started_at=rng.days_before("started_at", self.today, 20, 38),
            due_at=rng.days_before("due_at", self.today, 10, 18),
            returned_at=rng.days_before("returned_at", self.today, 0, 8),
            status=rng.choice("status", codes.LOAN_STATUSES),
        )

    def barters(self) -> DataFrame:
        """Generate barters, using disjoint ID ranges so wanted and offered listings always differ."""
        rng = self._draws("barter")
        return self._trade(
            "barter",
            wanted_listing_id=rng.integer("wanted", 1, self.users),
            offered_listing_id=rng.integer(
                "offered", self.users + 1, self.size("listing")
            ),
            proposed_at=rng.days_before("proposed_at", self.today, 0, 364),
            status=rng.choice("status", codes.BARTER_STATUSES),
        )

    def sanctions(self) -> DataFrame:
        rng = self._draws("sanction")
        return self._rows(
            "sanction",
            "sanction_id",
            user_id=self._any_id(rng, "account"),
            loan_id=when(rng.chance("has_loan", 0.5), self._any_id(rng, "loan")),
            admin_id=self._any_id(rng, "admin"),
            motive=lit(SANCTION_MOTIVE),
            fine=rng.decimal("fine", 0, 500, FEE),
            started_at=rng.days_before("started_at", self.today, 60, 89),
            ended_at=rng.days_before("ended_at", self.today, 0, 49),
            status=rng.choice("status", codes.SANCTION_STATUSES),
        )

    def admin_events(self) -> DataFrame:
        rng = self._draws("admin_event")
        return self._rows(
            "admin_event",
            "event_id",
            admin_id=self._any_id(rng, "admin"),
            event_type=rng.choice("event_type", ADMIN_EVENT_TYPES),
            detail=lit(ADMIN_EVENT_DETAIL),
            logged_at=rng.days_before("logged_at", self.today, 0, 364),
            actor=lit(ADMIN_ACTOR),
        )

    def _draws(self, name: str) -> DeterministicRandom:
        return DeterministicRandom(self.seed, name)

    def _any_id(self, rng: DeterministicRandom, parent: str) -> Column:
        return rng.integer(parent, 1, self.size(parent))

    def _trade(self, name: str, **columns: Column) -> DataFrame:
        buyer_id = self._draws(name).integer("buyer", self.last_seller + 1, self.users)
        return self._rows(name, f"{name}_id", buyer_id=buyer_id, **columns)

    def _rows(self, name: str, key: str, **columns: Column) -> DataFrame:
        num_rows = self.size(name)
        ids = self.spark.range(
            1, num_rows + 1, numPartitions=num_rows // _ROWS_PER_TASK + 1
        )
        return ids.select(
            col("id").alias(key), *[c.alias(n) for n, c in columns.items()]
        )


def _format_with_id(template: str, **substitutions: Column) -> Column:
    return fill_template(template, {"id": col("id"), **substitutions})


def _null_unless(condition: Column, **columns: Column) -> dict[str, Column]:
    return {name: when(condition, column) for name, column in columns.items()}
