"""Small synthetic source tables with a high proportion of edge cases.

Low-cardinality keys and timestamps produce many ties, duplicates, updates and late-arriving records. Timestamps
cluster around midnight, month boundaries, the pipeline run dates and a daylight-saving gap.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tiffin.schemas import DELIVERY_RECORD_SCHEMA

EDGE_CASE_DATES = [
    datetime(2024, 9, 30),
    datetime(2024, 10, 1),
    datetime(2024, 10, 6, 2, 30),
    datetime(2024, 11, 1),
    datetime(2024, 11, 20, 12),
    datetime(2024, 12, 1),
    datetime(2024, 12, 10),
    datetime(2024, 12, 11),
    datetime(2025, 1, 1),
    datetime(2025, 1, 15),
]
TIME_OFFSETS = [
    timedelta(microseconds=n)
    for n in (-1, 0, 0, 1, 500_000, 999_999, 1_000_000, 14_400_000_000, 14_400_000_001)
]

USERS = ["u1", "U1", "u2", "u3", "u4", "u5", "", "ü", "😀", "￮"]
RESTAURANTS = ["r", "r1", "r 2", "ресторан"]
PRODUCTS = ["1p", "p", "P", "p,2", "42", "", "пирог"]
COURIERS = ["c1", "c2", "C2", "c3", "c4"]
ORDERS = [f"o{i}" for i in range(150)]
NAMES = [None, "", "Anna", "anna", "Anna ", 'Дом "№1"\n', "🍜"]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "-20.01",
        "99.99",
        "1874.99",
        "1875",
        "2187.49",
        "2187.50",
        "3000",
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    orders = _random_order_docs(rng)
    accounts = list(enumerate([*USERS, "u1", None, "nobody"], start=1))
    deliveries = [_random_delivery(rng, f"d{i}") for i in range(330)]
    return {
        "bonus_ranks": [
            (3, "low", Decimal("3"), Decimal("0.01")),
            (2, "same", None, Decimal("0.01")),
            (1, None, Decimal("5"), Decimal("60000")),
            (4, "unreachable", Decimal("9"), None),
        ],
        "bonus_users": accounts,
        "bonus_users_later": [
            (1, "u2"),
            (2, None),
            *accounts[3:-2],
            (12, "u3"),
            (99, "u2"),
        ],
        "bonus_outbox": _random_outbox_events(rng, orders, accounts),
        "user_docs": rng.versions(
            USERS, 3, lambda key, ts: (key, rng.choice(NAMES), _random_login(rng), ts)
        ),
        "restaurant_docs": rng.versions(
            RESTAURANTS,
            14,
            lambda key, ts: (key, rng.choice(NAMES[:4]), ts, _random_menu(rng)),
        ),
        "order_docs": orders,
        "couriers": [
            (
                rng.choice(COURIERS[: 2 + poll // 2]),
                rng.choice(NAMES),
                EDGE_CASE_DATES[poll],
            )
            for poll in [*range(9)] * 3
        ],
        "deliveries": deliveries + rng.sample(deliveries, 30),
        "doc_exports": [
            *[
                (i, rng.choice(["orders", "orders", "a/b"]), _random_dump_line(rng))
                for i in range(90)
            ],
            *_random_parent_dump_lines(_RandomDataGenerator(seed), first_id=90),
        ],
        "api_pages": [_random_response(rng, i) for i in range(70)],
        "load_cursors": [
            (
                "outbox_last_id",
                "stg",
                rng.choice(['{"last_id": 40}', '{"last_id": "40"}']),
            ),
            ("orders_last_date", "stg", '{"last_date": "2024-12-01T00:00:00.5Z"}'),
            ("users_last_date", "stg", '{"last_date": "2024-02-30 00:00:00"}'),
            ("restaurants_last_date", "stg", '{"last_date": "2030-01-01 00:00:00"}'),
            (
                "deliveries_last_date",
                "stg",
                '{"last_ts": "2024-12-10 00:00:00.000001"}',
            ),
            ("dm_users_last_ts", "dds", None),
            ("dm_orders_last_ts", "dds", '{"last_ts": "2024-12-10 00:00:00"}'),
            ("dm_products_last_ts", "dds", '{"last_ts": "None"}'),
            (
                "dm_settlement_report_last_ts",
                "cdm",
                '{"last_ts": "2024-11-01 00:00:00"}',
            ),
        ],
    }


class _RandomDataGenerator(random.Random):
    def instant(self) -> datetime:
        return self.choice(EDGE_CASE_DATES) + self.choice(TIME_OFFSETS)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def versions(self, keys, max_versions, make_row) -> list[tuple]:
        timestamps_by_key = {
            key: sorted({self.instant() for _ in range(self.randint(1, max_versions))})
            for key in keys
        }
        rows = [make_row(key, ts) for key in keys for ts in timestamps_by_key[key]]
        rows += self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _random_login(rng: _RandomDataGenerator) -> str | None:
    return rng.choice([None, " ", "ÖZ", " öz", "Elm St", *"abcdefghijklmnop"])


def _random_menu(rng: _RandomDataGenerator) -> list | None:
    def make_menu_item() -> dict:
        price = rng.mostly(Decimal("99.99"), None, Decimal("5"))
        return {
            "_id": rng.mostly(rng.choice(PRODUCTS), None),
            "name": rng.mostly("soup", *NAMES),
            "price": price,
        }

    return rng.mostly(
        [rng.mostly(make_menu_item(), None) for _ in range(rng.randint(1, 9))], None, []
    )


def _random_order_docs(rng: _RandomDataGenerator) -> list[tuple]:
    order_defaults = {
        key: (rng.instant(), rng.choice(USERS), rng.choice(RESTAURANTS))
        for key in ORDERS
    }

    def make_version(key: str, ts: datetime) -> tuple:
        order_ts, user, restaurant = order_defaults[key]
        return (
            key,
            rng.mostly(order_ts, None, rng.instant()),
            ts,
            rng.mostly(
                rng.choice(["CLOSED"] * 5 + ["CANCELLED", "OPEN"]),
                None,
                "closed",
                "CLOSED ",
            ),
            rng.mostly(
                {"id": user}, None, {"id": None}, {"id": "nobody"}, {"id": "u2"}
            ),
            rng.mostly(
                {"id": restaurant}, None, {"id": None}, {"id": "nowhere"}, {"id": "r"}
            ),
        )

    return rng.versions(ORDERS, 4, make_version)


def _random_outbox_events(
    rng: _RandomDataGenerator, orders: list[tuple], accounts: list[tuple]
) -> list[tuple]:
    def make_payment() -> dict:
        amounts = {
            "price": rng.mostly(99.99, 5, 1.005),
            "product_cost": float(rng.choice(AMOUNTS)),
        }
        bonus = {
            "bonus_payment": rng.choice([0, 0, 30]),
            "bonus_grant": rng.choice([0, 12.345, -0.005]),
        }
        product_id = rng.mostly(rng.choice(PRODUCTS), "unlisted")
        return {
            "product_id": product_id,
            "quantity": rng.randint(1, 2),
            **amounts,
            **bonus,
        }

    def make_payload() -> str | None:
        order = rng.choice(orders)
        account_ids = [
            account_id for account_id, user in accounts if {"id": user} == order[4]
        ]
        payments = [make_payment() for _ in range(rng.randint(1, 4))]
        malformed_payments = [
            {
                **make_payment(),
                rng.choice(list(make_payment())): rng.choice([None, "1", 1.5, 10**13]),
            }
        ]
        user_id = rng.mostly(rng.choice(account_ids or [1]), 2, 99, "1")
        text = json.dumps(
            {
                "user_id": user_id,
                "order_id": order[0],
                "product_payments": rng.mostly(
                    payments, [], malformed_payments, [None]
                ),
            },
            ensure_ascii=rng.random() < 0.5,
        )
        return rng.mostly(
            text, text[:-9], None, "{}", "[]", '{"a.b": null, "": [1], "A": true}'
        )

    payloads = [make_payload() for _ in range(300)]
    payloads += rng.sample(payloads, 30)
    rng.shuffle(payloads)
    timestamps = sorted(rng.instant() for _ in payloads)
    events = []
    for i, (ts, text) in enumerate(zip(timestamps, payloads)):
        event_ts = rng.mostly(ts, ts - timedelta(days=9))
        events.append(
            (
                3 * i - 4,
                event_ts,
                rng.mostly("bonus_transaction", "Bonus_Transaction"),
                text,
            )
        )
    return events


def _random_delivery(rng: _RandomDataGenerator, delivery_id: str) -> tuple:
    order_ts = rng.instant()
    return (
        rng.mostly(rng.choice(ORDERS), None, "no order"),
        order_ts,
        delivery_id,
        rng.mostly(rng.choice(COURIERS), None, "stranger"),
        rng.mostly(
            delivery_id, None, "", "  ", *[f"Elm St {number}" for number in range(150)]
        ),
        rng.mostly(order_ts + rng.choice(TIME_OFFSETS), None, rng.instant()),
        rng.mostly(rng.choice([4, 5, 5]), None, 0),
        rng.mostly(rng.choice(AMOUNTS), None),
        rng.mostly(Decimal("10.01"), None),
    )


def _random_dump_line(rng: _RandomDataGenerator) -> str | None:
    def make_object_id(value: str):
        return rng.mostly(
            rng.choice([value, {"$oid": value}]),
            None,
            7,
            {"$oid": 7},
            {"$oid": value, "more": 1},
        )

    def make_timestamp():
        ts = rng.choice(EDGE_CASE_DATES[:2]) + rng.choice(TIME_OFFSETS[:3])
        valid_ts = rng.choice([str(ts), {"$date": f"{ts.isoformat()}Z"}])
        return rng.mostly(valid_ts, None, "2023-02-29 00:00:00", "2024-10-01")

    document = {
        "_id": make_object_id(rng.choice(ORDERS[:12])),
        "update_ts": make_timestamp(),
        "date": make_timestamp(),
        "final_status": rng.mostly("CLOSED", 1, None),
        "user": rng.mostly({"id": make_object_id("ü")}, None, "u1"),
        "restaurant": {"id": make_object_id("r")},
        "Extra": [{"at": make_timestamp(), "note": '{"$oid":"not a wrapper"}'}],
    }
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    return rng.mostly(
        text, None, " \t", text[:30], f"[{text}]", json.dumps(document, indent=1)
    )


def _random_parent_dump_lines(rng: _RandomDataGenerator, first_id: int) -> list[tuple]:
    def make_product() -> dict:
        return {
            "_id": {"$oid": rng.choice(PRODUCTS)},
            "name": "soup",
            "price": rng.choice([99.99, 1.005, "5", None]),
        }

    def make_json_line(keys: list[str], **fields) -> str:
        document = {
            "_id": {"$oid": rng.choice(keys)},
            "update_ts": str(rng.instant()),
            **fields,
        }
        return json.dumps(
            {
                **document,
                "name": rng.mostly(rng.choice(NAMES), 5),
                **rng.choice([{}, {"tags": [1]}]),
            }
        )

    lines = [
        ("users", make_json_line([*USERS, "nobody"], login="a")) for _ in range(15)
    ]
    for _ in range(15):
        menu = rng.mostly(
            [rng.mostly(make_product(), None, "text") for _ in range(4)], {}, None
        )
        lines.append(
            ("restaurants", make_json_line([*RESTAURANTS, "nowhere"], menu=menu))
        )
    return [(line_id, *entry) for line_id, entry in enumerate(lines, first_id)]


def _random_response(rng: _RandomDataGenerator, response_id: int) -> tuple:
    def make_delivery() -> dict:
        fields = DELIVERY_RECORD_SCHEMA.names
        record = dict(zip(fields, _random_delivery(rng, f"d{rng.randint(320, 350)}")))
        invalid_values = [None, "12", 2.675, 10**13, "2021-12-31 23:59:59"]
        return {**record, rng.choice([*fields, "vehicle"]): rng.choice(invalid_values)}

    def make_courier() -> dict:
        courier_id = rng.mostly(rng.choice([*COURIERS, "new"]), None, 5)
        return {"_id": courier_id, "name": rng.mostly(rng.choice(NAMES), 5)}

    feed, make_record = rng.choice(
        [("couriers", make_courier), ("deliveries", make_delivery)]
    )
    page = [
        rng.mostly(make_record(), None, "text", [])
        for _ in range(rng.choice([0, 3, 4, 6]))
    ]
    body = json.dumps(
        page,
        default=lambda value: (
            float(value) if isinstance(value, Decimal) else str(value)
        ),
    )
    offset = rng.mostly(rng.choice([0, 50, 100]), 25, 200)
    poll_id = rng.randint(1, 5)
    status = rng.mostly(200, 503, None)
    return (
        response_id,
        poll_id,
        feed,
        offset,
        status,
        rng.mostly(body, body[:-1], None, "{}"),
    )
