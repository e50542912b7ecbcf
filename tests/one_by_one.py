"""Reference implementation that applies write requests sequentially to in-memory tables."""

import json
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from quadmart.model import codes
from quadmart.model.rules import TimeDefault, OnDelete
from quadmart.model.tables import (
    CATEGORY_NAME,
    ID,
    SOURCE_TABLES,
    SUBJECT_ENTRY,
    TEXT,
    TIME,
    get_referencing_keys,
)
from quadmart.operators.audit import AUDIT_TEMPLATES
from quadmart.plans.writes.inserts import INSERTS
from tests.support import fill_row_defaults


class RequestRejectedError(Exception):
    pass


def fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


class ReferenceDatabase:
    def __init__(self, source_rows: dict[str, list[dict]]):
        self.tables = {
            name: {
                row["id"]: fill_row_defaults(name, row)
                for row in source_rows.get(name, ())
            }
            for name in SOURCE_TABLES
        }
        # This implementation appends links directly to the product's arrays.
        self.tables["added_links"] = {}
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.outcomes: dict[int, tuple] = {}

    def apply(self, incoming_requests: list[dict]) -> None:
        """Apply the incoming requests, skipping any that were already processed."""
        requests_by_id = {
            r["id"]: fill_row_defaults("write_requests", r) for r in incoming_requests
        }
        requests = [
            request
            for key, request in requests_by_id.items()
            if key not in self.outcomes
        ]

        def get_statement_key(request: dict) -> tuple:
            batch_start = min(
                r["received_at"]
                for r in requests
                if r["batch_id"] == request["batch_id"]
            )
            return batch_start, request["batch_id"], request["kind"]

        sorted_requests = sorted(
            requests,
            key=lambda request: (get_statement_key(request), request["request_id"]),
        )
        for (_, _, kind), rows in groupby(sorted_requests, get_statement_key):
            results = {
                request["request_id"]: self._attempt(request) for request in rows
            }
            needs_rollback = kind == "new_offer" and any(
                reason for reason, _ in results.values()
            )
            for request_id, (reason, new_id) in results.items():
                if needs_rollback and not reason:
                    del self.tables["offers"][new_id]
                    self.last_ids["offers"] -= 1
                    reason, new_id = "batch_refused", None
                self.outcomes[request_id] = (request_id, kind, reason, new_id)

    def _attempt(self, request: dict) -> tuple:
        handler = getattr(self, f"_{request['kind'].partition('_')[0]}", None)
        try:
            _require(handler, "unknown_kind")
            return None, handler(request)
        except RequestRejectedError as error:
            return str(error), None

    def _new(self, request: dict) -> int:
        (insert,) = [insert for insert in INSERTS if insert.kind == request["kind"]]
        table_name = insert.table.name
        row = _parse_request(request, insert.fields)
        for column, request_column in insert.ids.items():
            parent = insert.table[column].parent
            row[column] = request[request_column]
            self._find(parent.table, request[request_column], parent.role)
        if table_name == "purchases":
            self._test_supply(row["listing_id"])
        _require(_satisfies_constraints(table_name, row), "failed_check")
        if table_name == "accounts":
            existing_emails = {
                fold(account["email"]) for account in self.tables[table_name].values()
            }
            _require(fold(row["email"]) not in existing_emails, "duplicate_email")
            row |= {"is_admin": False, "is_seller": False, "is_buyer": False}
        new_id = self._add(table_name, row)
        if table_name in AUDIT_TEMPLATES:
            overrides = (
                {"due_at": f"{row['due_at']:%Y-%m-%d %H:%M}"}
                if table_name == "loans"
                else {}
            )
            event = {
                "event_type": AUDIT_TEMPLATES[table_name].event_type,
                "logged_at": request["received_at"],
            }
            event |= {
                "detail": AUDIT_TEMPLATES[table_name].sentence.format(
                    **row | overrides
                ),
                "actor": request["actor"],
            }
            self._add("audit_log", {insert.table.id: new_id, **event})
        return new_id

    def _apply(self, request: dict) -> int:
        self._find("accounts", request["user_id"], "admin")
        loan = self._find("loans", request["loan_id"])
        _require(
            loan["due_at"] is None or request["received_at"] > loan["due_at"],
            "not_yet_due",
        )
        row = _parse_request(
            request,
            [SOURCE_TABLES["sanctions"]["motive"], SOURCE_TABLES["sanctions"]["fine"]],
        )
        _require(loan["buyer_id"] in self.tables["accounts"], "unknown_borrower")
        _require((row["fine"] or 0) >= 0, "failed_check")
        loan["status"] = "Demorado"
        row |= {
            "user_id": loan["buyer_id"],
            "loan_id": loan["loan_id"],
            "status": "Vigente",
        }
        row |= {"admin_id": request["user_id"], "started_at": request["received_at"]}
        return self._add("sanctions", row)

    def _update(self, request: dict) -> None:
        fields = [
            SOURCE_TABLES["loans"][name] for name in ("status", "due_at", "returned_at")
        ]
        updates = _parse_request(request, fields, new_row=False)
        loan = self._find("loans", request["loan_id"])
        _require(_satisfies_constraints("loans", loan | updates), "failed_check")
        loan.update(updates)

    def _rate(self, request: dict) -> None:
        seller = self._find("accounts", request["user_id"], "seller")
        ratings = [
            product["rating"]
            for listing in self._where("listings", "seller_id", request["user_id"])
            for product in self._where("products", "listing_id", listing["listing_id"])
            if product["rating"] is not None
        ]
        mean = (Decimal(sum(ratings)) / max(len(ratings), 1)).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        _require(0 <= mean <= 10, "failed_check")
        seller["rating"] = mean

    def _link(self, request: dict) -> None:
        is_subject = request["kind"] == "link_subject"
        field = SUBJECT_ENTRY["subject_id"] if is_subject else CATEGORY_NAME
        value = _parse_request(request, [field])[field.name]
        product = self._find("products", request["product_id"])
        known_subject_ids = [
            s["subject_id"]
            for u in self.tables["universities"].values()
            for s in u["subjects"] or ()
        ]
        _require(not is_subject or value in known_subject_ids, "unknown_subject")
        links = product[f"{field.name}s"] or []
        if fold(str(value)) not in [
            fold(str(link)) for link in links if link is not None
        ]:
            product[f"{field.name}s"] = [*links, value]

    def _delete(self, request: dict) -> None:
        table_name = request["kind"].removeprefix("delete_") + "s"
        key = request[SOURCE_TABLES[table_name].id]
        _require(key in self.tables[table_name], "unknown")
        for child, field in get_referencing_keys(table_name, OnDelete.RESTRICT):
            _require(not self._where(child.name, field.name, key), "blocked")
        del self.tables[table_name][key]
        for child, field in get_referencing_keys(table_name, OnDelete.CASCADE):
            for child_row in self._where(child.name, field.name, key):
                del self.tables[child.name][child_row[child.id]]
        for child, field in get_referencing_keys(table_name, OnDelete.SET_NULL):
            for referencing_row in self._where(child.name, field.name, key):
                referencing_row[field.name] = None

    def _test_supply(self, listing_id: int) -> None:
        item_type = self.tables["listings"][listing_id]["item_type"]
        if item_type == "Producto":
            products = self._where("products", "listing_id", listing_id)
            _require(len(products) <= 1, "ambiguous_detail")
            _require(products and products[0]["stock"] > 0, "out_of_stock")
        if item_type == "Servicio":
            services = self._where("services", "listing_id", listing_id)
            _require(len(services) <= 1, "ambiguous_detail")
            _require(
                services and services[0]["availability"].strip(" "), "no_availability"
            )

    def _find(self, table_name: str, key: int | None, role: str | None = None) -> dict:
        row = self.tables[table_name].get(key)
        _require(
            row and (not role or row[f"is_{role}"]),
            f"unknown_{role or SOURCE_TABLES[table_name].noun}",
        )
        return row

    def _where(self, table_name: str, column: str, value: int) -> list[dict]:
        return [row for row in self.tables[table_name].values() if row[column] == value]

    def _add(self, table_name: str, values: dict) -> int:
        new_id = self.last_ids[table_name] = self.last_ids[table_name] + 1
        table = SOURCE_TABLES[table_name]
        self.tables[table_name][new_id] = (
            dict.fromkeys(table.columns) | values | {table.id: new_id}
        )
        return new_id


def _require(condition, reason: str) -> None:
    if not condition:
        raise RequestRejectedError(reason)


def _parse_request(request: dict, fields, new_row: bool = True) -> dict:
    try:
        payload = json.loads(request["payload"] or "")
        _require(isinstance(payload, dict), "bad_payload")
        row = {
            field.name: _parse_field(payload[field.name], field)
            for field in fields
            if field.name in payload
        }
    except ValueError:
        raise RequestRejectedError("bad_payload") from None
    for field in fields:
        if new_row and field.name not in row:
            defaults_to_now = field.default is TimeDefault.NOW
            row[field.name] = (
                request["received_at"] if defaults_to_now else field.default
            )
        _require(
            not field.required or row.get(field.name, "absent") is not None,
            "bad_payload",
        )
    return row


def _parse_field(text: str | None, field):
    if text is None or field.type == TEXT:
        _require(
            not text or not field.length or len(text) <= field.length, "bad_payload"
        )
        return text
    if field.type == TIME:
        _require(len(text) == 19, "bad_payload")
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if field.type == ID:
        _require(re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**63, "bad_payload")
        return int(text)
    _require(
        re.fullmatch(rf"-?\d{{1,{field.type.precision - 2}}}(\.\d\d?)?", text),
        "bad_payload",
    )
    return Decimal(text).quantize(Decimal("0.01"))


def _satisfies_constraints(table_name: str, row: dict) -> bool:
    allowed_statuses = {
        "listings": codes.LISTING_STATUSES,
        "offers": codes.OFFER_STATUSES,
        "loans": codes.LOAN_STATUSES,
        "barters": codes.BARTER_STATUSES,
    }
    started_at = row.get("started_at")
    return all(
        [
            row.get("status") in (None, *allowed_statuses.get(table_name, ())),
            row.get("item_type") in (None, *codes.ITEM_TYPES),
            row.get("amount", 1) > 0,
            "@" in row.get("email", "@"),
            row.get("wanted_listing_id", 0) != row.get("offered_listing_id"),
            not started_at
            or not row["requested_at"]
            or started_at > row["requested_at"],
            not started_at
            or min(row["due_at"] or started_at, row["returned_at"] or started_at)
            >= started_at,
        ]
    )
