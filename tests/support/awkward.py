"""Generate a small edge-case dataset with key collisions, ties and overflows.

IDs have low cardinality, timestamps fall on or near the jobs' time boundaries, and any field may be
null, empty, too long or NaN. All data, including the deliberately corrupted messages, is synthetic
test data.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from tests.support import shop

_REPORT_DAYS = [
    *(
        "2024-12-19",
        "2024-12-20",
        "2024-12-30",
        "2025-01-02",
        "2025-01-25",
        "2025-02-17",
    ),
    *(
        "2025-02-18",
        "2025-02-28",
        "2025-03-01",
        "2025-03-06",
        "2025-03-07",
        "2025-03-13",
    ),
    *(
        "2025-03-14",
        "2025-03-14",
        "2025-03-15",
        "2025-03-18",
        "2025-03-20",
        "2025-04-01",
    ),
]
_LIVE_DAYS = ["2025-03-14", "2025-03-21", "2025-03-21", "2025-03-21"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "2025-03-14",
    "2025-03-14 10:00:00",
    "2025-02-30T10:00:00Z",
    "2025-03-14T24:00:00Z",
    "2025-03-14T10:00:00Z\n",
    "2025-03-14T10:00:00.1234567Z",
]
_AMOUNTS = [
    0.0,
    0.01,
    1.005,
    2.675,
    -7.125,
    18.0,
    18.01,
    20.0,
    49.99,
    50.0,
    200.0,
    500.0,
    1e10,
]
_REFERRERS = [
    *(None, None, "", "email_campaign", "Google"),
    *("https://plumbing.example", "youtube?via=google", "https://instagram.example"),
]
_PRODUCTS = [
    *(f"P{number}" for number in range(14)),
    "P1",
    "P1",
    "p1",
    "",
    "P" * 21,
    "ｚ",
    "😀",
]
_CATEGORIES = [
    "Tea",
    "tea",
    "Tea ",
    "Toys/Games",
    "007",
    "7",
    "a=b%20'${x}",
    "Thé [*]",
    "",
]
_WRONG_TYPE_VALUES = ["text", "", 2.5, [1], {"a": 1}, True, 2**40]


class EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self, size: int = 400) -> dict[str, list[dict]]:
        def generate_records(factory, count: int, *args) -> list:
            return [factory(*args) for _ in range(count)]

        outbox_payloads = generate_records(
            lambda: self._text(self._any_event()), size // 2
        )
        return {
            "user_activity": self._landed(
                generate_records(self._activity, 3 * size, _REPORT_DAYS)
            ),
            "purchases": self._landed(
                generate_records(self._purchase, size, _REPORT_DAYS)
            ),
            "activity_topic": self._topic(
                generate_records(self._activity, size, _LIVE_DAYS)
            ),
            "purchase_topic": self._topic(
                generate_records(self._purchase, size, _LIVE_DAYS)
            ),
            "dead_letter_topic": self._topic(generate_records(self._letter, size // 2)),
            "event_outbox": [
                {"outbox_id": 3 * index, "queued_at": shop.NOON, "payload": payload}
                for index, payload in enumerate(outbox_payloads)
            ],
            "export_files": [
                {"file_name": f"orders-{number}.json", "file_text": self._document()}
                for number in range(40)
            ],
            "user_accounts": [
                {"user_id": f"u{number}", "user_segment": "new", "country_code": "XYZ"}
                for number in range(20, 40)
            ],
            "product_catalog": [
                shop.line(
                    f"P{number}", base_price=Decimal("10.00"), created_at=shop.NOON
                )
                for number in range(4, 18)
            ],
        }

    def _pick(self, *values):
        """Return a randomly chosen value, or occasionally None."""
        return None if self._random.random() < 0.06 else self._random.choice(values)

    def _id(self, prefix: str, cardinality: int) -> str | None:
        is_invalid = self._random.random() < 0.04
        return (
            self._pick("", "x" * 101)
            if is_invalid
            else self._pick(f"{prefix}{self._skewed(cardinality)}")
        )

    def _skewed(self, upper_bound: int) -> int:
        return int(upper_bound * self._random.random() ** 2)

    def _time(self, days: list[str]) -> str | None:
        if self._random.random() < 0.06:
            return self._random.choice(_INVALID_TIMESTAMPS)
        midnight = dt.datetime.fromisoformat(self._random.choice(days)).replace(
            tzinfo=dt.UTC
        )
        timestamp = midnight + dt.timedelta(
            minutes=5 * self._random.randint(-18, 18),
            microseconds=self._random.choice([0, 0, 0, 1, -1]),
        )
        utc_offset = self._random.choice([0, 330, -720, 840, None])
        if utc_offset is None:
            return timestamp.replace(tzinfo=None).isoformat()
        return timestamp.astimezone(
            dt.timezone(dt.timedelta(minutes=utc_offset))
        ).isoformat()

    def _amount(self, days: list[str]) -> float | None:
        non_finite_values = (
            [float("nan"), float("inf"), float("-inf")] if days is _REPORT_DAYS else []
        )  # Not valid in JSON.
        return self._pick(*_AMOUNTS, *_AMOUNTS, *non_finite_values)

    def _shared_fields(self, days: list[str]) -> dict:
        location = {
            "country_code": self._pick("XA", "XB", "X", "XAB"),
            "city": self._pick("A", "a "),
        }
        return {
            "event_id": self._id("e", 2000),
            "timestamp": self._time(days),
            "user_id": self._id("u", 30),
            "session_id": self._id("s", 25),
            "device": self._pick(
                shop.DEVICE | {"device_type": self._pick("mobile", "tv")}
            ),
            "geo": self._pick(shop.GEO | location),
        }

    def _activity(self, days: list[str]) -> dict:
        return shop.activity(
            **self._shared_fields(days),
            event_type=self._pick(*shop.schemas.ACTIVITY_TYPES, "Page_View"),
            anonymous=self._pick(True, False),
            user_segment=self._pick("new", "new", "vip", "VIP", "v" * 51),
            referrer=self._pick(*_REFERRERS, "bing" + "." * 500),
            search_query=self._pick(
                " Tea \t\r\nPOT ", "tea pot", "\t", "THÉ", "tea\u00a0pot"
            ),
            product_id=self._pick(*_PRODUCTS),
            session_duration_sec=self._pick(-30, 0, 300, 301, 2**31 - 1),
            page_views_in_session=self._pick(5, 6),
            is_bounce=self._pick(True, False),
            ab_test_variant=self._pick(
                *[None] * 30, "control", "control", "variant_a", "Control"
            ),
        )

    def _line(self, days: list[str]) -> dict | None:
        return self._pick(
            shop.line(
                self._pick(*_PRODUCTS),
                product_name=self._pick("Teapot", "Teapot", "Kettle", "n" * 201),
                category=self._pick(*_CATEGORIES),
                price=self._pick(10.0, self._amount(days)),
                quantity=self._pick(0, 2, 2, 7),
                discount_pct=self._pick(0.0, 0.1, 0.1, 0.12345, 0.5, 0.51, 25.0),
                final_price=self._amount(days),
            )
        )

    def _purchase(self, days: list[str]) -> dict:
        payment = shop.PAYMENT | {
            "method": self._pick("upi", "paypal", "cash"),
            "currency": self._pick("USD", "USD", "EURO"),
            "status": self._pick(*["success"] * 5, "failed", "pending", "SUCCESS"),
        }
        amount_fields = (
            "subtotal",
            "tax",
            "discount_amount",
            "order_total",
            "customer_total_spend",
        )
        return shop.purchase(
            **self._shared_fields(days),
            **{name: self._amount(days) for name in amount_fields},
            order_id=self._id("o", 300),
            items=self._pick([self._line(days) for _ in range(self._skewed(7))]),
            item_count=self._pick(2, 2, 4, 2**31 - 1),
            coupon_code=self._pick(None, "", "SAVE", "save", "c" * 51),
            is_gift=self._pick(True, False),
            payment=self._pick(payment),
        )

    def _any_event(self) -> dict:
        return self._random.choice([self._activity, self._purchase])(_LIVE_DAYS)

    def _letter(self) -> dict:
        return {
            "original_event": self._pick(self._any_event()),
            "error": self._pick("timeout"),
        }

    def _text(self, event: dict) -> str | None:
        if self._random.random() < 0.1:
            field = self._random.choice(
                ["items", "geo", "is_bounce", "item_count", "order_total"]
            )
            event = event | {field: self._random.choice(_WRONG_TYPE_VALUES)}
        text = json.dumps(
            event, indent=self._pick(None, 1), ensure_ascii=self._pick(True, False)
        )
        if self._random.random() < 0.9:
            return text
        truncated = text[: self._random.randrange(len(text))]
        return self._pick(
            "", "{}", "null", f"[{text}]", f"{text} x", f"{text},{text}", truncated
        )

    def _document(self) -> str:
        payloads = [
            self._text(self._any_event()) or "7" for _ in range(self._skewed(5))
        ]
        content = self._random.choice([f"[{','.join(payloads)}]"] * 3 + payloads[:1])
        return self._pick(content, content, f"\r\n{content}\r\n", content[:-1]) or ""

    def _positions(
        self, count: int, start_time: dt.datetime, interval: dt.timedelta
    ) -> list[dict]:
        offsets = [*range(count // 2), *range(99_990, 100_010), 10**12]
        positions = [
            (offset, partition) for offset in offsets for partition in range(3)
        ]
        return [
            {
                "kafka_offset": o,
                "kafka_partition": p,
                "kafka_timestamp": start_time + i * interval,
            }
            for i, (o, p) in enumerate(self._random.sample(positions, count))
        ]

    def _landed(self, events: list[dict]) -> list[dict]:
        positions = self._positions(
            len(events), dt.datetime(2025, 2, 20), dt.timedelta(hours=1)
        )
        rows = [position | event for position, event in zip(positions, events)]
        return rows + self._random.sample(rows, len(rows) // 20)

    def _topic(self, events: list[dict]) -> list[dict]:
        start_time = dt.datetime(2025, 3, 20, 22)
        interval = dt.timedelta(seconds=25)
        positions = self._positions(len(events), start_time, interval)
        payloads = map(self._text, events)
        return [
            position | {"message_value": payload}
            for position, payload in zip(positions, payloads)
        ]
