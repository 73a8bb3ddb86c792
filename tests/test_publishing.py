import json
from collections import defaultdict

from retailflow import schemas
from retailflow.config import Config
from retailflow.deployment import Deployment
from retailflow.operators.decode import decode_json
from retailflow.plans import queries
from retailflow.sources import topics
from retailflow.sources.dataset import Dataset
from retailflow.sources.topics import PARTITION_COUNTS, KafkaTopics, TopicFolder
from tests.support import shop
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples

MESSAGE_SCHEMA = "sequence long, message_key string, message_value string"


def test_published_messages_preserve_payload_partition_and_order(
    spark, awkward_dir, awkward_tables
):
    payloads = {
        row["outbox_id"]: row["payload"] for row in awkward_tables["event_outbox"]
    }
    by_key = defaultdict(list)
    for message in collect_rows(
        queries.publish_events(spark, awkward_dir).orderBy("outbox_id")
    ):
        by_key[message["topic"], message["message_key"]].append(message)
        payload = message["message_value"]
        if message["topic"] == schemas.DEAD_LETTER_TOPIC:
            assert json.loads(payload).keys() == {
                "original_event",
                "error",
                "dlq_timestamp",
            }
            payload = json.loads(payload)["original_event"]
        assert payload == payloads[message["outbox_id"]]
    for (topic, _), messages in by_key.items():
        (partition,) = {message["kafka_partition"] for message in messages}
        assert 0 <= partition < PARTITION_COUNTS[topic]
        offsets = [message["kafka_offset"] for message in messages]
        assert offsets == sorted(set(offsets))


def test_topic_folder_send_appends_only_missing_messages(spark, tmp_path):
    folder = TopicFolder(spark, str(tmp_path))
    messages = [(number, "key", f"value {number}") for number in range(4)]
    for batch in (messages[1:3], messages, [], messages):
        folder.send(
            schemas.PURCHASE_TOPIC, shop.create_df(spark, batch, MESSAGE_SCHEMA)
        )
    log = folder.read(schemas.PURCHASE_TOPIC)
    assert (
        collect_sorted_tuples(log, "kafka_offset", "message_key", "message_value")
        == messages
    )


def test_republished_messages_decode_to_the_landed_records(spark, shop_dir):
    messages = queries.republish_landed_events(spark, shop_dir).withColumnsRenamed(
        {"source_partition": "kafka_partition", "source_offset": "kafka_offset"}
    )
    for topic, landed in Dataset(spark, shop_dir).landed().items():
        schema, sent = schemas.EVENT_SCHEMAS[topic], messages.filter(
            messages.topic == topic
        )
        columns = [*schemas.KAFKA_POSITION.names, *schema.names]
        assert_same_rows(
            collect_rows(decode_json(sent, "message_value", schema).select(columns)),
            collect_rows(landed.dropna(subset="event_id").select(columns).distinct()),
        )
        assert all(
            list(json.loads(row["message_value"])) == schema.names
            for row in collect_rows(sent)
        )


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    delivered = shop.purchase()
    lost = shop.purchase(user_id=None)
    later = shop.activity()
    dead_letters = [
        {"original_event": event, "error": "timeout"}
        for event in (delivered, lost, lost)
    ]
    data = shop.write_dataset(
        tmp_path / "data",
        purchase_topic=shop.make_topic_records([delivered]),
        dead_letter_topic=shop.make_topic_records(
            [*dead_letters, "made-up broken letter"]
        ),
    )
    result = queries.dead_letter_replay(spark, data, str(tmp_path)).orderBy(
        "kafka_offset"
    )
    outcomes = [row.outcome for row in result.collect()]
    assert outcomes == ["delivered", "replayed", "repeat", "unusable"]

    new_records = shop.make_topic_records(
        [{"original_event": later}, {"original_event": lost}]
    )
    shop.append_to_dataset(
        data, dead_letter_topic=[new_records[0], new_records[1] | {"kafka_offset": 0}]
    )
    queries.dead_letter_replay(spark, data, str(tmp_path))

    def read_replayed(topic: str) -> list[tuple]:
        log = TopicFolder(spark, f"{tmp_path}/replayed").read(topic)
        return [
            (row.message_key, json.loads(row.message_value)) for row in log.collect()
        ]

    assert read_replayed(schemas.PURCHASE_TOPIC) == [("unknown", lost)]
    assert read_replayed(schemas.ACTIVITY_TOPIC) == [("ann", later)]
    unusable = spark.read.parquet(f"{tmp_path}/unusable_letters")
    assert collect_sorted_tuples(unusable, "message_value") == [
        ("made-up broken letter",)
    ]


def test_kafka_stream_starts_at_latest_limits_batches_and_tolerates_data_loss(spark):
    expected = {
        "subscribe": "purchases",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50000",
        "failOnDataLoss": "false",
    }
    options = KafkaTopics(spark, "kafka.example:9092").stream_options("purchases")
    assert options.items() >= expected.items()


def test_converts_to_and_from_kafka_rows(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    received = shop.create_df(spark, [(b"ann", "é".encode(), 2, 7, shop.NOON)], schema)
    records = topics.from_kafka_rows(received)
    assert records.schema == schemas.TOPIC_RECORD
    assert collect_sorted_tuples(records) == [(7, 2, shop.NOON, "ann", "é")]

    messages = [(n * 7 % 20, "ann", f"{n * 7 % 20:02}") for n in range(20)]
    shuffled = shop.create_df(spark, messages, MESSAGE_SCHEMA)
    sent = [
        row.value for row in topics.to_kafka_rows(shuffled, in_order=True).collect()
    ]
    assert sent == sorted(sent)


def test_preserves_per_key_order_across_kafka_writes(spark, tmp_path, monkeypatch):
    outbox = [
        {
            "outbox_id": number,
            "payload": json.dumps(shop.activity(event_id=f"{number:02}")),
        }
        for number in range(30)
    ]
    data = shop.write_dataset(tmp_path / "data")
    for start in (2, 0, 1):
        shop.append_to_dataset(data, event_outbox=outbox[start::3])
    config = Config(
        **dict.fromkeys(
            ["lake_root", "warehouse_root", "checkpoint_root"], str(tmp_path)
        ),
        bootstrap_servers="kafka.example:9092",
        outbox=f"{data}/event_outbox.parquet",
        files_per_trigger=1,
        publish_bytes_per_send=5_000,
    )
    batches = []
    monkeypatch.setattr(
        KafkaTopics, "_write", lambda _, topic, df: batches.append(df.collect())
    )
    Deployment(spark, config).publish(once=True)
    assert [row.value for batch in batches for row in batch] == [
        row["payload"] for row in outbox
    ]
    assert max(map(len, batches)) <= 8


def test_republish_is_idempotent_for_any_partition_and_nulls_non_finite_numbers(
    spark, tmp_path
):
    event = shop.purchase(
        tax=float("nan"), items=[shop.line(price=float("inf")), None], geo=None
    )
    positions = [
        {"kafka_partition": p, "kafka_offset": o} for p, o in [(1500, 2**62), (476, 1)]
    ]
    rows = shop.landed(event | position for position in positions)
    data = shop.write_dataset(tmp_path / "data", purchases=rows[:1])
    queries.republish_landed_events(spark, data, str(tmp_path))
    sent = queries.republish_landed_events(
        spark, shop.append_to_dataset(data, purchases=rows), str(tmp_path)
    )
    assert collect_sorted_tuples(sent, "source_partition", "source_offset") == [
        (476, 1),
        (1500, 2**62),
    ]
    expected = event | {"tax": None, "items": [shop.line(price=None), None]}
    assert json.loads(sent.first().message_value) == expected
    log = TopicFolder(spark, f"{tmp_path}/republished").read(schemas.PURCHASE_TOPIC)
    assert len(set(collect_sorted_tuples(log, "kafka_offset"))) == 2


def test_rejected_records_within_size_limit_are_replayed_verbatim(spark, tmp_path):
    def make_payload(event_id: str | None, size: int) -> str:
        return json.dumps({"event_id": event_id, "user_id": "100%s"}, indent=1).ljust(
            size
        )

    cases = [
        (make_payload("a", 1500), "sent"),
        (make_payload("a", 1501), "delivered"),
        (make_payload(None, 2000), "unusable"),
        (make_payload("b", 4097), "too_large"),
        (make_payload("b", 4096), "replayed"),
        (make_payload("b", 2000), "repeat"),
        ("made-up broken payload " * 99, "malformed"),
    ]
    outbox = [{"outbox_id": n, "payload": text} for n, (text, _) in enumerate(cases)]
    data = shop.write_dataset(tmp_path / "data", event_outbox=outbox)
    for _ in range(2):
        rows = collect_rows(
            queries.refused_send_recovery(spark, data, str(tmp_path)).sort("outbox_id")
        )
        assert [row["outcome"] for row in rows] == [outcome for _, outcome in cases]
    dead_letter = json.loads(rows[4]["dead_letter"])
    assert dead_letter.keys() == {"original_event", "error", "dlq_timestamp"}
    assert dead_letter["original_event"] == json.loads(cases[4][0])
    replayed = TopicFolder(spark, f"{tmp_path}/replayed").read(schemas.ACTIVITY_TOPIC)
    assert collect_sorted_tuples(replayed, "message_key", "message_value") == [
        ("100%s", cases[4][0])
    ]
