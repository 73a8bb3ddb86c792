"""Tests for JSON message decoding. All corrupt messages are synthetic."""

import json

from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions import json_text
from retailflow.operators import enrich
from retailflow.operators.decode import decode_json, decode_records
from tests.support import shop
from tests.support.compare import collect_rows


def decode(spark, *payloads: str | None) -> list[dict]:
    df = shop.create_df(spark, [(payload,) for payload in payloads], "text string")
    return collect_rows(decode_json(df, "text", schemas.PURCHASE_EVENT).drop("text"))


def apply_column_function(spark, column_fn, payloads: list[str]) -> list:
    df = shop.create_df(spark, [(payload,) for payload in payloads], "text string")
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("text")).alias("result")))
    ]


def test_decode_ignores_formatting_key_order_and_unknown_fields(spark):
    event = shop.purchase(coupon_code='é "😀"\t\\', items=[shop.line(), None])
    reordered = dict(reversed(event.items())) | {"unknown": {"event_id": "other"}}
    payloads = [
        json.dumps(event),
        f" {json.dumps(reordered, indent=2, ensure_ascii=False)}\r\n",
    ]
    assert decode(spark, *payloads) == [event | {"decode_error": None}] * 2


def test_payload_that_is_not_a_single_json_object_decodes_to_nulls(spark):
    valid_json = json.dumps(shop.purchase())
    payloads = [
        *(valid_json[:length] for length in range(len(valid_json))),
        *(
            None,
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{valid_json}]",
            "{'event_id': 'e'}",
        ),
        *(
            f"{valid_json} x",
            f"{valid_json}}}",
            f"{valid_json}{valid_json}",
            f"{valid_json},{valid_json}",
            f"{valid_json}]}}",
        ),
        *(
            f'{valid_json}],"other":[{{}}',
            '{"event_id": "e",}',
            '{"event_id": "e", "tax": NaN}',
        ),
        *('{"event_id": "a\tb"}', '{"event_id": "e", "geo": {"city": "c",}, "tax": 1}'),
    ]
    malformed_row = dict.fromkeys(schemas.PURCHASE_EVENT.names) | {
        "decode_error": "malformed"
    }
    assert decode(spark, *payloads) == [malformed_row] * len(payloads)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    event = shop.purchase()
    cases = [
        ({"order_total": "20.0"}, {"order_total": None}),
        ({"item_count": 2.5}, {"item_count": None}),
        ({"item_count": 2**31}, {"item_count": None}),
        ({"is_gift": 1}, {"is_gift": None}),
        ({"tax": {"event_id": "inner"}}, {"tax": None}),
        ({"device": "hidden", "items": "none"}, {"device": None, "items": None}),
        (
            {"geo": shop.GEO | {"latitude": "north"}},
            {"geo": shop.GEO | {"latitude": None}},
        ),
        (
            {"items": [json.dumps(shop.line()), shop.line()]},
            {"items": [None, shop.line()]},
        ),
        (
            {"items": [shop.line(quantity="two"), 5, None, shop.line()]},
            {"items": [shop.line(quantity=None), None, None, shop.line()]},
        ),
    ]
    decoded = decode(spark, *(json.dumps(event | overrides) for overrides, _ in cases))
    assert decoded == [
        event | expected | {"decode_error": "wrong_type"} for _, expected in cases
    ]


def test_string_field_accepts_any_json_type(spark):
    (row,) = decode(spark, '{"event_id": 17, "user_id": true, "coupon_code": ["a"]}')
    assert (row["event_id"], row["user_id"], row["coupon_code"]) == (
        "17",
        "true",
        '["a"]',
    )
    assert row["decode_error"] is None


def test_split_objects_requires_an_object_or_array_of_objects(spark):
    valid_cases = {
        "{}": ["{}"],
        " [ ]\r\n": [],
        '[{"a": [1]},\n{}]': ['{"a":[1]}', "{}"],
    }
    invalid_payloads = [
        "",
        "[",
        "[{},]",
        "[,]",
        "[{}, null]",
        "[{}, 1]",
        '["{}"]',
        "[[{}]]",
    ]
    invalid_payloads += ["[{}] [{}]", "{},{}"]
    results = apply_column_function(
        spark, json_text.split_objects, [*valid_cases, *invalid_payloads]
    )
    assert results == [*valid_cases.values()] + [None] * len(invalid_payloads)


def test_field_types_uses_last_value_for_duplicate_keys(spark):
    payload = r'{"a": 1, "a": "1", "": null, "q\"": "\\", "o": {"x": 1, "x": 2}, "l": [], "b": false}'
    (fields,) = apply_column_function(spark, json_text.field_types, [payload])
    assert [tuple(field.values()) for field in fields] == [
        *(("a", "string"), ("", "null"), ('q"', "string")),
        *(("o", "object"), ("l", "array"), ("b", "boolean")),
    ]


def test_field_names_preserve_quotes_spaces_and_backslashes(spark):
    names = [" a", "a", 'say " hi', '"', "ends\\", '\\" ']
    (fields,) = apply_column_function(
        spark, json_text.field_types, [json.dumps(dict.fromkeys(names, "\\"))]
    )
    assert [tuple(field.values()) for field in fields] == [
        (name, "string") for name in names
    ]


def test_field_types_handles_long_escaped_strings(spark):
    (fields,) = apply_column_function(
        spark, json_text.field_types, [json.dumps({"a": 'é"x' * 100_000, "n": -1})]
    )
    assert [field["json_type"] for field in fields] == ["string", "number"]


def test_processed_records_match_declared_schemas(spark):
    line_items = [shop.line("P1"), None, shop.line("P2", final_price=91.98)]
    event = shop.purchase(
        timestamp="2024-03-16T00:31:55+10:00", order_total=232.69, items=line_items
    )
    records_df = shop.create_df(
        spark, shop.make_topic_records([event]), schemas.TOPIC_RECORD
    )
    purchases_df = enrich.process_purchases(
        decode_records(records_df, schemas.PURCHASE_EVENT)
    )
    activity_df = enrich.process_activity(
        decode_records(records_df, schemas.ACTIVITY_EVENT)
    )
    items_df = enrich.order_lines(purchases_df)

    assert activity_df.schema.toNullable() == schemas.PROCESSED_ACTIVITY
    assert purchases_df.schema.toNullable() == schemas.PROCESSED_PURCHASE
    assert items_df.schema.toNullable() == schemas.PROCESSED_LINE
    columns = ("line_index", "product_id", "item_revenue", "day", "hour", "order_size")
    assert [tuple(row) for row in items_df.select(*columns).collect()] == [
        (0, "P1", 18.0, 15, 14, "large"),
        (1, None, None, 15, 14, "large"),
        (2, "P2", 91.98, 15, 14, "large"),
    ]
