"""Marketplace table definitions, including types, defaults, checks and foreign keys.

There are two layouts. ``SOURCE_TABLES`` is how data is delivered and how jobs read it: eleven
tables, with roles as flags and links as arrays. ``PUBLISHED_TABLES`` is the normalised database of
eighteen tables exposed to SQL users. Its constraints are derived from the source to prevent drift.
"""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from quadmart.model import codes
from quadmart.model.rules import TimeDefault, Field, OnDelete, Parent, Table, role_flag

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
RATING = DecimalType(3, 1)
FEE = DecimalType(10, 2)
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)

ROLES = ("admin", "seller", "buyer")


def _enum_field(
    name: str, length: int, values: tuple[str, ...], default: str | None = None
) -> Field:
    allowed = ", ".join(f"'{value}'" for value in values)
    return Field(
        name, TEXT, length=length, check=f"{name} IN ({allowed})", default=default
    )


def _set_null_foreign_key(name: str, table: str, role: str | None = None) -> Field:
    return Field(
        name, ID, required=False, parent=Parent(table, role, OnDelete.SET_NULL)
    )


_BUYER = Field("buyer_id", ID, parent=Parent("accounts", "buyer"))
_UNIVERSITY = Field("university_id", ID, parent=Parent("universities"))
_TRADED_LISTING = Field("listing_id", ID, parent=Parent("listings"))
_OWNING_LISTING = Field(
    "listing_id", ID, parent=Parent("listings", on_delete=OnDelete.CASCADE)
)
_AMOUNT = Field("amount", MONEY, check="amount > 0")
_ITEM_RATING = Field("rating", RATING, required=False, check="rating BETWEEN 0 AND 10")

SUBJECT_ENTRY = Table(
    "subjects",
    "subject",
    (
        Field("subject_id", ID),
        Field("subject_name", TEXT, length=50),
        Field("credits", COUNT, check="credits > 0"),
    ),
)

UNIVERSITIES = Table(
    "universities",
    "university",
    (
        Field("university_id", ID),
        Field("university_name", TEXT, length=50),
        Field("country", TEXT, length=50),
        Field(
            "email_domain",
            TEXT,
            length=50,
            unique=True,
            check="email_domain LIKE '%@%.%'",
        ),
        Field("subjects", ArrayType(SUBJECT_ENTRY.schema), required=False),
    ),
)

ACCOUNTS = Table(
    "accounts",
    "account",
    (
        Field("user_id", ID),
        _UNIVERSITY,
        Field("full_name", TEXT, length=50),
        Field("email", TEXT, length=50, unique=True, check="email LIKE '%@%'"),
        Field("password_hash", TEXT, length=255),
        Field("registered_at", TIME, default=TimeDefault.NOW),
        Field("is_admin", FLAG, default=False),
        replace(
            _enum_field("permission_level", 20, codes.PERMISSION_LEVELS), role="admin"
        ),
        Field("assigned_at", TIME, default=TimeDefault.NOW, role="admin"),
        Field("support_area", TEXT, length=50, role="admin"),
        Field("is_seller", FLAG, default=False),
        Field("rating", RATING, check="rating BETWEEN 0 AND 10", role="seller"),
        Field(
            "completed_sales",
            COUNT,
            check="completed_sales >= 0",
            default=0,
            role="seller",
        ),
        Field("is_buyer", FLAG, default=False),
        Field("search_preferences", TEXT, required=False, length=255, role="buyer"),
    ),
)

LISTINGS = Table(
    "listings",
    "listing",
    (
        Field("listing_id", ID),
        Field("seller_id", ID, parent=Parent("accounts", "seller")),
        _set_null_foreign_key("moderator_id", "accounts", "admin"),
        _enum_field("item_type", 20, codes.ITEM_TYPES),
        Field("title", TEXT, length=150),
        Field("description", TEXT, required=False),
        Field("listed_at", TIME, default=TimeDefault.NOW),
        _enum_field("status", 20, codes.LISTING_STATUSES, default=codes.LISTING_ACTIVE),
    ),
)

PRODUCTS = Table(
    "products",
    "product",
    (
        Field("product_id", ID),
        _OWNING_LISTING,
        Field("price", MONEY, check="price > 0"),
        _ITEM_RATING,
        _enum_field("item_condition", 10, codes.ITEM_CONDITIONS),
        Field("stock", COUNT, check="stock >= 0"),
        Field("category_names", ArrayType(TEXT), required=False),
        Field("subject_ids", ArrayType(ID), required=False),
    ),
)

SERVICES = Table(
    "services",
    "service",
    (
        Field("service_id", ID),
        _OWNING_LISTING,
        _enum_field("modality", 20, codes.MODALITIES),
        Field("hourly_rate", FEE, check="hourly_rate > 0"),
        Field("availability", TEXT, length=255),
        _ITEM_RATING,
    ),
)

OFFERS = Table(
    "offers",
    "offer",
    (
        Field("offer_id", ID),
        _BUYER,
        _TRADED_LISTING,
        _AMOUNT,
        Field("offered_at", TIME, default=TimeDefault.NOW),
        _enum_field("status", 15, codes.OFFER_STATUSES, default=codes.OFFER_PENDING),
    ),
    feed=True,
)

LOANS = Table(
    "loans",
    "loan",
    (
        Field("loan_id", ID),
        _BUYER,
        _TRADED_LISTING,
        Field("requested_at", TIME, default=TimeDefault.NOW),
        Field("started_at", TIME, required=False, check="started_at > requested_at"),
        Field("due_at", TIME, check="due_at >= started_at"),
        Field("returned_at", TIME, required=False, check="returned_at >= started_at"),
        _enum_field("status", 15, codes.LOAN_STATUSES, default=codes.LOAN_REQUESTED),
    ),
    feed=True,
)

PURCHASES = Table(
    "purchases",
    "purchase",
    (
        Field("purchase_id", ID),
        _BUYER,
        _TRADED_LISTING,
        _AMOUNT,
        Field("purchased_at", TIME, default=TimeDefault.NOW),
        Field("payment_method", TEXT, length=50),
    ),
    feed=True,
)

BARTERS = Table(
    "barters",
    "barter",
    (
        Field("barter_id", ID),
        _BUYER,
        replace(_TRADED_LISTING, name="wanted_listing_id"),
        replace(
            _TRADED_LISTING,
            name="offered_listing_id",
            check="offered_listing_id != wanted_listing_id",
        ),
        Field("proposed_at", TIME, default=TimeDefault.NOW),
        _enum_field("status", 15, codes.BARTER_STATUSES, default=codes.BARTER_PENDING),
    ),
    feed=True,
)

SANCTIONS = Table(
    "sanctions",
    "sanction",
    (
        Field("sanction_id", ID),
        Field("user_id", ID, parent=Parent("accounts")),
        Field("loan_id", ID, required=False, parent=Parent("loans")),
        Field("admin_id", ID, parent=Parent("accounts", "admin")),
        Field("motive", TEXT, length=255),
        Field("fine", FEE, required=False, check="fine >= 0"),
        Field("started_at", TIME, default=TimeDefault.NOW),
        Field("ended_at", TIME, required=False, check="ended_at >= started_at"),
        _enum_field(
            "status", 20, codes.SANCTION_STATUSES, default=codes.SANCTION_ACTIVE
        ),
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    "audit",
    (
        Field("audit_id", ID),
        _set_null_foreign_key("purchase_id", "purchases"),
        _set_null_foreign_key("barter_id", "barters"),
        _set_null_foreign_key("loan_id", "loans"),
        _set_null_foreign_key("admin_id", "accounts", "admin"),
        Field("event_type", TEXT, length=50),
        Field("detail", TEXT),
        Field("logged_at", TIME, default=TimeDefault.NOW),
        Field("actor", TEXT, length=100),
    ),
)

WRITE_REQUESTS = Table(
    "write_requests",
    "request",
    (
        Field("request_id", ID),
        Field("batch_id", ID),
        Field("received_at", TIME),
        Field("actor", TEXT),
        Field("kind", TEXT),
        Field("user_id", ID, required=False),
        Field("university_id", ID, required=False),
        Field("listing_id", ID, required=False),
        Field("offered_listing_id", ID, required=False),
        Field("product_id", ID, required=False),
        Field("loan_id", ID, required=False),
        Field("payload", TEXT, required=False),
    ),
    feed=True,
)

# Requests that can also reference a row by the id of the request that created it.
FOLLOWUP_REQUESTS = Table(
    "followup_requests",
    "followup",
    (
        *WRITE_REQUESTS.fields[:5],
        *[
            Field(f"{name}_id", ID, required=False)
            for name in ("user", "listing", "product", "loan", "purchase", "barter")
        ],
        *[
            Field(f"{name}_request_id", ID, required=False)
            for name in ("user", "listing", "loan")
        ],
        WRITE_REQUESTS["payload"],
    ),
    feed=True,
)

# Links added on top of a product's source arrays, stored one per row to keep the arrays bounded.
ADDED_LINKS = Table(
    "added_links",
    "link",
    (
        Field("product_id", ID, parent=Parent("products", on_delete=OnDelete.CASCADE)),
        Field("subject_id", ID, required=False),
        Field("category_name", TEXT, required=False),
    ),
    key_width=3,
)

# In dependency order: parent tables come before their children.
SOURCE_TABLES = {
    table.name: table
    for table in (
        UNIVERSITIES,
        ACCOUNTS,
        LISTINGS,
        PRODUCTS,
        SERVICES,
        OFFERS,
        LOANS,
        PURCHASES,
        BARTERS,
        SANCTIONS,
        AUDIT_LOG,
    )
}

INPUT_TABLES = SOURCE_TABLES | {
    table.name: table for table in (WRITE_REQUESTS, FOLLOWUP_REQUESTS)
}

CATEGORY_NAME = Field("category_name", TEXT, length=50, unique=True)


def _published_field(field: Field) -> Field:
    if field.parent is None:
        return replace(field, role=None)
    parent_table = field.parent.role or SOURCE_TABLES[field.parent.table].noun
    return replace(field, parent=Parent(parent_table, on_delete=field.parent.on_delete))


def _flat_table(table: Table) -> Table:
    role_flags = {role_flag(role) for role in ROLES}
    base_fields = [
        f for f in table.fields if not (f.role or f.is_list or f.name in role_flags)
    ]
    return Table(table.noun, table.noun, tuple(map(_published_field, base_fields)))


def _cascade_foreign_key(name: str, table: str) -> Field:
    return Field(name, ID, parent=Parent(table, on_delete=OnDelete.CASCADE))


def _role_table(role: str) -> Table:
    role_fields = [
        _published_field(field) for field in ACCOUNTS.fields if field.role == role
    ]
    return Table(
        role, role, (_cascade_foreign_key(f"{role}_id", "account"), *role_fields)
    )


def _link_table(entity: str) -> Table:
    foreign_keys = (
        _cascade_foreign_key(f"{entity}_id", entity),
        _cascade_foreign_key("product_id", "product"),
    )
    return Table(f"{entity}_product", "link", foreign_keys, key_width=2)


PUBLISHED_TABLES = {
    table.name: table
    for table in (
        *map(_flat_table, SOURCE_TABLES.values()),
        *map(_role_table, ROLES),
        Table(
            "subject", "subject", (*SUBJECT_ENTRY.fields, _published_field(_UNIVERSITY))
        ),
        Table("category", "category", (Field("category_id", ID), CATEGORY_NAME)),
        _link_table("category"),
        _link_table("subject"),
    )
}

TABLES = {**INPUT_TABLES, **PUBLISHED_TABLES, ADDED_LINKS.name: ADDED_LINKS}


def get_referencing_keys(
    table_name: str, on_delete: OnDelete
) -> list[tuple[Table, Field]]:
    """Return the foreign keys that reference ``table_name`` with the given delete action."""
    return [
        (table, field)
        for table in TABLES.values()
        for field in table.foreign_keys
        if field.parent.table == table_name and field.parent.on_delete is on_delete
    ]
