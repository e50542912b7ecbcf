"""Generate a small synthetic marketplace with the data quality issues source data may contain.

IDs exceed 32 bits and have low cardinality, so key collisions are frequent. Foreign keys are
skewed: a third of the rows in every child table reference one parent. Timestamps include ties,
report boundaries and values in a daylight saving time gap. Requests also reference IDs that will
be assigned when earlier requests are processed.
"""

import json
import random
from datetime import timedelta

from quadmart.model import codes
from tests.support import at, row

FIRST_ID = 2**33

_TIMES = [
    "2024-12-31 23:59:59",
    "2025-12-10 08:00:00",
    "2026-02-28 09:59:59",
    "2026-02-28 10:00:00",
    "2026-03-08 01:30:00",
    "2026-03-08 02:30:00",
    "2026-03-08 02:30:01",
    "2026-03-08 03:30:00",
    "2026-06-01 00:00:00",
    "2026-08-30 12:00:20",
    "2026-08-31 00:00:00",
    "2026-08-31 10:00:00",
    "2026-09-02 08:00:00",
]
_AMOUNTS = [
    "0.01",
    "9000",
    "20000",
    "25000",
    "80000.00",
    "80000.01",
    "9999999999999.99",
]
_CATEGORIES = [
    "Libros y Textos",
    "LIBROS Y TÉXTOS",
    "Libros y Téxtos",
    "Libros y Textos ",
    "Año",
]
_TEXTS = [
    "plain",
    "",
    "NULL",
    "it's 'so'",
    "a\\",
    "one\r\ntwo'),\n(1, 'x');\n",
    " ¡ñ 🙂 ",
    "-- no",
]


def generate_dirty_tables(seed: int, requests: int = 700) -> dict[str, list[dict]]:
    """Return rows for all thirteen source tables, keyed by table name."""
    return _DirtyDataGenerator(seed).tables(requests)


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.sizes = {
            "user": 60,
            "listing": 90,
            "product": 70,
            "loan": 60,
            "purchase": 150,
        }
        self.sizes |= {"barter": 50, "university": 4, "subject": 5}

    def tables(self, requests: int) -> dict[str, list[dict]]:
        table_specs = {
            "accounts": (self.account, self.sizes["user"]),
            "listings": (self.listing, self.sizes["listing"]),
            "products": (self.product, self.sizes["product"]),
            "services": (self.service, 40),
            "sanctions": (self.sanction, 25),
            "audit_log": (self.event, 200),
        }
        feed_specs = {
            "purchases": (self.purchase, self.sizes["purchase"]),
            "offers": (self.offer, 80),
            "loans": (self.loan, self.sizes["loan"]),
            "barters": (self.barter, self.sizes["barter"]),
            "write_requests": (self.request, requests),
        }
        tables = {
            name: [
                row(FIRST_ID + index, **make_fields(index))
                for index in range(row_count)
            ]
            for name, (make_fields, row_count) in (table_specs | feed_specs).items()
        }
        for name in feed_specs:
            tables[name] += self.random.choices(tables[name], k=len(tables[name]) // 5)
            self.random.shuffle(tables[name])
        subjects = [
            {"subject_id": n, "subject_name": f"Course {n % 3}", "credits": n - 1}
            for n in range(1, 6)
        ]
        tables["universities"] = [
            row(FIRST_ID, subjects=subjects[:3], email_domain="@año.test"),
            row(FIRST_ID + 1, subjects=subjects[3:], country="Perú"),
            row(FIRST_ID + 2, subjects=[], email_domain="@ANO.test"),
            row(FIRST_ID + 3, email_domain="nowhere"),
        ]
        start_id = FIRST_ID + requests - 5
        followups = [
            row(start_id + index, **self.followup(requests))
            for index in range(requests)
        ]
        return tables | {"followup_requests": followups + followups[::7]}

    def pick(self, choices, *edge_cases, chance: float = 0.1):
        """Sample from any ``edge_cases`` with probability ``chance``, else from ``choices``."""
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < chance
            else list(choices)
        )

    def parent(self, entity: str, *edge_cases, share: float = 0.4):
        """Return the hot key, an ID from the first ``share`` of the table, or an unmatched key."""
        if self.random.random() < 1 / 3:
            return FIRST_ID
        valid_ids = range(FIRST_ID, FIRST_ID + max(2, int(self.sizes[entity] * share)))
        return self.pick(valid_ids, -1, FIRST_ID + self.sizes[entity] + 1, *edge_cases)

    def account(self, index: int) -> dict:
        if index == 0:
            return {"university_id": FIRST_ID, "is_admin": True, "completed_sales": 30}
        return {
            "university_id": self.parent("university", share=0.8),
            "full_name": self.pick(["Ana", "Luis", f"User {index}"], "n" * 51),
            "email": self.pick(
                [f"u{index}@x.test"], "NIÑO@x.test", "nino@x.test", "no-at"
            ),
            "is_admin": self.random.random() < 0.4,
            "permission_level": self.pick(
                codes.PERMISSION_LEVELS, None, "soporte", chance=0.05
            ),
            "support_area": self.pick(["General", "Pagos"], None, chance=0.05),
            "is_seller": self.random.random() < 0.8,
            "rating": self.pick(["0.0", "4.5", "8.0", "10.0"], None, "-1.5", "55.0"),
            "completed_sales": self.pick(
                [0, 9, 10, 10, 30], None, -10, -9, -15, 2**31 - 1
            ),
            "is_buyer": self.random.random() < 0.8,
            "search_preferences": self.pick(["libros", "clases", None]),
        }

    def listing(self, index: int) -> dict:
        if index == 0:
            return {"seller_id": FIRST_ID + 1}
        return {
            "seller_id": self.parent("user", share=0.8),
            "moderator_id": self.pick([self.parent("user", share=1), None]),
            "item_type": self.pick(codes.ITEM_TYPES, "producto"),
            "title": self.pick(_TEXTS, "é" * 150, "é" * 151),
            "description": self.pick([*_TEXTS, None], "'' x\n" * 20_000),
            "listed_at": self.pick(_TIMES[:2], *_TIMES),
            "status": self.pick(
                [*codes.LISTING_STATUSES, "Activa", "Activa"], "activa", "Activa "
            ),
        }

    def product(self, index: int) -> dict:
        def random_array(choices: list) -> list | None:
            return self.pick(
                [self.random.choices(choices, k=self.random.randrange(4))], None
            )

        return {
            "listing_id": self.parent("listing", share=1),
            "price": self.pick(_AMOUNTS, "0", "-5"),
            "rating": self.pick(["4.0", "4.5", "10.0", None], "-3.5", "99.9"),
            "item_condition": self.pick(codes.ITEM_CONDITIONS, "usado", ""),
            "stock": self.pick([0, 1, 2], -1, 2**31 - 1),
            "category_names": random_array([*_CATEGORIES, None]),
            "subject_ids": random_array([1, 1, 2, 3, 4, 5, 99, None]),
        }

    def service(self, index: int) -> dict:
        return {
            "listing_id": self.parent("listing", share=0.6),
            "modality": self.pick(codes.MODALITIES, "virtual"),
            "hourly_rate": self.pick(["10", "10.50", "99"], "0"),
            "availability": self.pick(["evenings", "\t", " ", "", "  "], "h" * 256),
            "rating": self.pick(["5.0", None], "10.1"),
        }

    def sanction(self, index: int) -> dict:
        return {
            "user_id": self.parent("user"),
            "loan_id": self.parent("loan", None),
            "admin_id": self.parent("user"),
            "fine": self.pick(["0", "12.50", None], "-1"),
            "started_at": self.pick(_TIMES[:9]),
            "ended_at": self.pick([*_TIMES[3:], None]),
            "status": self.pick(codes.SANCTION_STATUSES, "vigente"),
        }

    def event(self, index: int) -> dict:
        entities = self.random.sample(
            ["purchase", "purchase", "loan", "barter", "user"], self.pick([1], 2)
        )
        foreign_keys = {
            f"{entity.replace('user', 'admin')}_id": self.parent(entity, share=1)
            for entity in entities
        }
        return {**foreign_keys, "logged_at": self.pick(_TIMES[2:8], *_TIMES)}

    def trade(self, timestamp_col: str, statuses=()) -> dict:
        fields = {
            "buyer_id": self.parent("user", None),
            timestamp_col: self.pick(_TIMES, None),
        }
        return fields | (
            {"status": self.pick(statuses, None, "otro")} if statuses else {}
        )

    def purchase(self, index: int) -> dict:
        return self.trade("purchased_at") | {
            "listing_id": self.parent("listing", None),
            "amount": self.pick(_AMOUNTS, None, "0", "-20000"),
            "payment_method": self.pick(
                ["Giro", "giro", "Código QR"], None, "", "m" * 51
            ),
        }

    def offer(self, index: int) -> dict:
        return self.trade("offered_at", codes.OFFER_STATUSES) | {
            "listing_id": self.parent("listing", None),
            "amount": self.pick(_AMOUNTS, None, "0", "-1"),
        }

    def loan(self, index: int) -> dict:
        timestamps = sorted(self.random.sample(_TIMES, 4))
        columns = ("requested_at", "started_at", "due_at", "returned_at")
        dates = {
            col: self.pick([ts], None, None, _TIMES[4])
            for col, ts in zip(columns, timestamps)
        }
        fields = self.trade("requested_at", [*codes.LOAN_STATUSES, "Activo"]) | dates
        buyer_override = {"buyer_id": self.parent("user", None, share=0.9)}
        return (
            fields
            | buyer_override
            | {"listing_id": self.parent("listing", None, share=0.9)}
        )

    def barter(self, index: int) -> dict:
        return self.trade(
            "proposed_at", [*codes.BARTER_STATUSES, *["Pendiente"] * 6]
        ) | {
            "wanted_listing_id": self.parent("listing", None, share=0.08),
            "offered_listing_id": self.parent("listing", None, share=0.08),
        }

    def request(self, index: int) -> dict:
        def random_foreign_key(entity: str) -> int | None:
            next_id = FIRST_ID + self.sizes[entity]
            id_pools = [
                [FIRST_ID],
                range(next_id, next_id + 6),
                *[range(FIRST_ID, next_id)] * 4,
            ]
            return self.pick(self.random.choice(id_pools), None, chance=0.03)

        payloads = self.payloads()
        batch_id = index // 2
        kind = random.Random(batch_id).choice(list(payloads))
        return {
            "batch_id": batch_id,
            "received_at": at("2026-08-30 12:00:00")
            + timedelta(seconds=self.pick([index // 16], 5)),
            "kind": kind,
            **{
                f"{name}_id": random_foreign_key(name)
                for name in ("user", "university", "listing", "product", "loan")
            },
            "offered_listing_id": random_foreign_key("listing"),
            "payload": self.as_json(payloads[kind]),
        }

    def followup(self, requests: int) -> dict:
        def random_number(*choices: str | None):
            return self.pick(
                choices, None, "-1", "5.", ".5", "1e1", "11", 7, True, {"value": "7"}
            )

        def random_text(*choices: str | None):
            return self.pick(choices, None, "", "t" * 256, 7, ["x"])

        payloads = {
            "grant_admin": {
                "permission_level": random_text(*codes.PERMISSION_LEVELS),
                "support_area": random_text("Pagos"),
                "assigned_at": random_text(*_TIMES),
            },
            "grant_seller": {
                "rating": random_number("0", "7.5"),
                "completed_sales": random_number("0", "12"),
            },
            "grant_buyer": {"search_preferences": random_text(None, *_TEXTS)},
            "new_product": {
                "price": random_number(*_AMOUNTS),
                "rating": random_number("10.0", None),
                "item_condition": random_text(*codes.ITEM_CONDITIONS),
                "stock": random_number("0", "3"),
            },
            "new_service": {
                "modality": random_text(*codes.MODALITIES),
                "hourly_rate": random_number(*_AMOUNTS),
                "availability": random_text("evenings", " ", "\t"),
                "rating": random_number("10.0", None),
            },
            "delete_category": {
                "category_name": random_text(*_CATEGORIES[:3], "ANO", "Nueva")
            },
            "delete_subject": {"subject_id": random_number("1", "03", "99")},
            **dict.fromkeys(
                ["delete_product", "delete_purchase", "delete_barter", "new_loan"], {}
            ),
        }
        kind = self.pick(payloads)
        request_ids = range(FIRST_ID, FIRST_ID + requests)
        entities = ("user", "listing", "product", "purchase", "barter")
        return {
            "kind": kind,
            **{f"{name}_id": self.parent(name, None, share=1) for name in entities},
            **{
                f"{name}_request_id": self.pick([None], *request_ids, chance=0.4)
                for name in entities[:2]
            },
            "payload": self.as_json(payloads[kind]),
        }

    def payloads(self) -> dict[str, dict]:
        def random_timestamp(choices=_TIMES):
            invalid_timestamps = [
                "2026-02-30 10:00:00",
                "2026-01-01 24:00:00",
                "2026-01-01",
                " 2026-01-01 10:00:00",
            ]
            return self.pick(choices, None, "", *invalid_timestamps, chance=0.06)

        def random_code(choices):
            return self.pick(choices, None, choices[0].lower(), "c" * 21, chance=0.06)

        edge_case_amounts = [
            None,
            "0",
            "-4.50",
            "1.234",
            "1e3",
            " 5",
            "5\n",
            "NaN",
            "+5",
            "1" * 14,
        ]
        amount = self.pick(["12", "1234.5", "0.01"], *edge_case_amounts)
        timestamps = sorted(self.random.sample(_TIMES, 4))
        email = f"{self.pick(['u', 'U', 'ú'])}{self.random.randrange(45, 70)}@x.test"
        return {
            "new_account": {
                "full_name": self.pick(["🙂" * 50, ""], "🙂" * 51),
                "email": self.pick([email], "no-at"),
                "password_hash": "not-a-real-hash",
                "registered_at": random_timestamp(),
            },
            "new_listing": {
                "item_type": random_code(codes.ITEM_TYPES),
                "title": self.pick(_TEXTS, None),
                "description": self.pick([*_TEXTS, None]),
                "status": random_code(codes.LISTING_STATUSES),
            },
            "new_offer": {
                "amount": amount,
                "offered_at": random_timestamp(),
                "status": random_code(codes.OFFER_STATUSES),
            },
            "new_purchase": {
                "amount": amount,
                "payment_method": "Giro",
                "purchased_at": random_timestamp(),
            },
            "new_barter": {
                "proposed_at": random_timestamp(),
                "status": random_code(codes.BARTER_STATUSES),
            },
            "new_loan": {
                "requested_at": random_timestamp(timestamps[:1]),
                "started_at": random_timestamp(timestamps[1:2]),
                "due_at": random_timestamp(timestamps[1:]),
                "returned_at": random_timestamp(timestamps),
            },
            "link_subject": {
                "subject_id": self.pick(["1", "2", "05"], "99", "1.0", "9" * 20)
            },
            "link_category": {
                "category_name": self.pick([*_CATEGORIES, "ano", "Nueva"], "c" * 51)
            },
            "apply_sanction": {"motive": self.pick(["late"], None), "fine": amount},
            "update_loan": dict(
                self.random.sample(
                    [
                        ("status", random_code(codes.LOAN_STATUSES)),
                        ("due_at", random_timestamp()),
                        ("returned_at", random_timestamp()),
                    ],
                    self.random.randrange(4),
                )
            ),
            **dict.fromkeys(
                ["rate_seller", "delete_account", "delete_listing", "delete_loan"], {}
            ),
        }

    def as_json(self, fields: dict) -> str | None:
        """Serialize most of ``fields`` as JSON, occasionally injecting an invalid payload."""
        sampled = {
            name: value for name, value in fields.items() if self.random.random() > 0.07
        }
        text = json.dumps(
            {"extra": "1", **sampled}, ensure_ascii=self.random.random() < 0.5
        )
        invalid = [
            None,
            "",
            "[]",
            f"[{text}]",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            "null",
        ]
        return self.pick(
            [text, f" {text}\n"], *invalid, text.replace('"', "'"), chance=0.06
        )
