import datetime as dt
import logging
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from retailflow import schemas
from retailflow.period import ALL_DAYS
from retailflow.session import run_concurrently
from retailflow.sources.dataset import Dataset
from retailflow.sources.lake import Lake
from retailflow.sql_specs import load_library_specs
from retailflow.streaming import ingest, queries, screening, visits, windows
from retailflow.streaming.runtime import running
from tests.support import shop
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.shop import activity, at, purchase

SPECS = load_library_specs()
TOPIC_TABLES = ("activity_topic", "purchase_topic", "dead_letter_topic")


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after the sink write."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
        )
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            file.unlink()


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that a job fails if it reads them."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


class RestartingStreamJob:
    """A streaming query that restarts for each batch of input records."""

    def __init__(self, spark, folder: Path, query, **tables):
        self.data = shop.write_dataset(folder / "data", **tables)
        self.output = folder / "output"
        self.lake = Lake(spark, f"{self.output}/lake")
        self._run = partial(query, spark, self.data, str(self.output))

    def receive(self, **tables):
        shop.append_to_dataset(self.data, **tables)
        return self._run()

    def after(self, *events: dict):
        purchase_events = [
            event for event in events if event["event_type"] == "purchase"
        ]
        activity_events = [event for event in events if event not in purchase_events]
        return self.receive(
            activity_topic=shop.make_topic_records(activity_events),
            purchase_topic=shop.make_topic_records(purchase_events),
        )


def test_streams_handle_extreme_timestamps(spark, tmp_path):
    def make_events() -> list[dict]:
        factories = (partial(activity, event_type="checkout_start"), purchase)
        return [
            factory(timestamp=ts)
            for factory in factories
            for ts in shop.SENTINEL_TIMESTAMPS
        ]

    def check_query(name: str) -> None:
        job = RestartingStreamJob(spark, tmp_path / name, getattr(queries, name))
        job.after(*make_events())
        assert_matches_sql(job.after(*make_events()), job.data, SPECS[name])

    query_names = (
        "stream_user_visits",
        "stream_checkout_outcomes",
        "stream_sales_windows",
    )
    run_concurrently(spark, *(partial(check_query, name) for name in query_names))


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, queries.stream_user_visits)
    early_event = activity(690)
    checkout_event = activity(750, "checkout_start", session_id="s2")
    assert collect_sorted_tuples(
        job.after(early_event, checkout_event, activity(780.01)), "visit_start"
    ) == [
        (at(690),),
        (at(750),),
        (at(780.01),),
    ]
    assert collect_sorted_tuples(job.after(activity(720), early_event)) == [
        ("ann", at(690), at(750), 3, 2, True),
        ("ann", at(780.01), at(780.01), 1, 1, False),
    ]


def test_payment_matches_previous_day_checkout_in_any_arrival_order(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, queries.stream_checkout_outcomes)
    unpaid_df = job.after(
        activity(710, "checkout_start"), purchase(725, session_id="s2")
    )
    assert collect_sorted_tuples(unpaid_df) == [("s1", at(710), 0, None, True)]
    paid_df = job.after(purchase(740), purchase(740.01))
    assert collect_sorted_tuples(paid_df) == [("s1", at(710), 1, at(740), False)]
    final_df = job.after(activity(700, "checkout_start", session_id="s2"))
    assert collect_sorted_tuples(final_df)[1] == ("s2", at(700), 1, at(725), False)


def test_closed_windows_are_final_and_evicted_from_state(spark, tmp_path, caplog):
    state_row_counts = []

    def run_closed_windows(spark, data_dir, output_dir):
        purchases_df = ingest.purchase_stream(Dataset(spark, data_dir).topics)
        with running(f"{output_dir}/checkpoints") as streams:
            table = windows.append_closed_sales(
                streams, purchases_df, Lake(spark, output_dir)
            )
        operators = streams.queries[0].lastProgress.stateOperators
        state_row_counts.append(sum(operator.numRowsTotal for operator in operators))
        return table.read().select("window_start", "order_count", "unique_buyers")

    job = RestartingStreamJob(spark, tmp_path, run_closed_windows)
    first_df = job.after(
        purchase(1), purchase(12, user_id=None), purchase(60, status="failed")
    )
    assert collect_sorted_tuples(first_df) == [(at(0), 1, 1)]
    assert "dropped late events" not in caplog.text

    # Minute 6 is behind the watermark (minute 7), but its window is still open.
    second_df = job.after(
        purchase(2, user_id="bob"), purchase(6), purchase(8), purchase(20)
    )
    assert collect_sorted_tuples(second_df) == [
        (at(0), 1, 1),
        (at(5), 2, 1),
        (at(10), 1, 0),
    ]
    assert "dropped late events" in caplog.text
    assert state_row_counts == [1, 1]


def test_window_length_is_configurable(spark, tmp_path):
    job = RestartingStreamJob(
        spark, tmp_path, partial(queries.stream_sales_windows, length="1 hour")
    )
    result_df = job.after(purchase(1), purchase(59), purchase(60))
    assert collect_sorted_tuples(result_df, "window_end", "order_count") == [
        (at(60), 2),
        (at(120), 1),
    ]


def test_every_record_is_either_valid_or_quarantined(spark, tmp_path, awkward_dir):
    quarantine_df = queries.stream_quarantine(spark, awkward_dir, str(tmp_path))
    for topic in schemas.EVENT_SCHEMAS:
        valid_df = screening.valid_records_table(
            Lake(spark, f"{tmp_path}/lake"), topic
        ).read()
        invalid_df = quarantine_df.filter(quarantine_df.topic == topic)
        combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
        source_df = Dataset(spark, awkward_dir).topics.read(topic)
        assert collect_sorted_tuples(
            combined_df, *schemas.KAFKA_POSITION.names
        ) == collect_sorted_tuples(source_df, *schemas.KAFKA_POSITION.names)


def test_purchases_without_event_id_are_quarantined_once(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, queries.stream_dedupe_purchases)
    job.after(purchase(event_id=None, order_id="lost"), purchase())
    delete_last_commits(job.output)
    assert job.after().count() == 1
    assert collect_sorted_tuples(
        screening.unidentified_purchases(job.lake).read(), "order_id"
    ) == [("lost",)]


def test_activity_is_deduplicated_across_bursts_and_replays(spark, tmp_path):
    duplicate_event = activity()
    old_event = activity(-99_999)
    null_id_event = activity(event_id=None)
    job = RestartingStreamJob(spark, tmp_path, queries.stream_dedupe_activity)
    job.after(*[duplicate_event] * 1_000, null_id_event, activity(event_id=""))
    delete_last_commits(job.output)
    deduped_df = job.after(
        duplicate_event | {"user_id": "bob"}, old_event, old_event, null_id_event
    )
    ids = sorted(["", duplicate_event["event_id"], old_event["event_id"]])
    assert collect_sorted_tuples(deduped_df, "event_id", "user_id") == [
        (id_, "ann") for id_ in [None, None, *ids]
    ]


def test_kafka_timestamp_horizon_bounds_dedupe_state_regardless_of_batching(
    spark, tmp_path
):
    def run_dedupe(spark, data_dir, output_dir):
        decoded_df = ingest.decoded_stream(
            Dataset(spark, data_dir).topics, schemas.ACTIVITY_TOPIC
        )
        with running(f"{output_dir}/checkpoints") as streams:
            table = screening.pass_new_activity(
                streams, decoded_df, Lake(spark, output_dir), "1 day"
            )
        (state,) = streams.queries[0].lastProgress.stateOperators
        return (
            collect_sorted_tuples(table.read(), "event_id", "kafka_timestamp"),
            state.numRowsTotal,
        )

    def make_record(event_id: str, hours: int) -> dict:
        return shop.make_topic_records([activity(event_id=event_id)])[0] | {
            "kafka_timestamp": at(60 * hours)
        }

    batches = [
        [make_record("a", 0), make_record("b", 1)],
        [make_record("a", 23)],
        [make_record("a", 200)],
        [make_record("late", 2)],
    ]
    expected = [("a", at(0)), ("a", at(12_000)), ("b", at(60)), ("late", at(120))]
    incremental_job = RestartingStreamJob(spark, tmp_path / "live", run_dedupe)
    assert [incremental_job.receive(activity_topic=batch) for batch in batches][-1] == (
        expected,
        2,
    )
    single_batch_rows, _ = RestartingStreamJob(
        spark, tmp_path / "all", run_dedupe
    ).receive(activity_topic=sum(batches, []))
    assert single_batch_rows == expected


def test_windows_before_unix_epoch_close_normally(spark, tmp_path):
    def run_closed_windows(spark, data_dir, output_dir):
        purchases_df = ingest.purchase_stream(Dataset(spark, data_dir).topics)
        with running(f"{output_dir}/checkpoints") as streams:
            table = windows.append_closed_sales(
                streams, purchases_df, Lake(spark, output_dir)
            )
        return collect_sorted_tuples(table.read(), "window_start", "total_revenue")

    timestamps = [
        "0001-01-01T00:00:00",
        "1970-01-01T00:07:00+01:00",
        "2025-03-20T12:00:00",
    ]
    closed_windows = RestartingStreamJob(spark, tmp_path, run_closed_windows).after(
        *(purchase(timestamp=ts) for ts in timestamps)
    )
    assert closed_windows == [
        (dt.datetime(1, 1, 1), 20.0),
        (dt.datetime(1969, 12, 31, 23, 5), 20.0),
    ]


def test_restored_windows_match_streaming_output_and_accept_late_events(
    spark, tmp_path
):
    job = RestartingStreamJob(spark, tmp_path, queries.stream_lake_ingest)
    job.after(purchase(1), purchase(2, user_id="bob"), purchase(-24 * 60))
    streamed_df = spark.read.parquet(f"{job.lake.root}/aggregated/sales").drop("date")
    expected = collect_sorted_tuples(streamed_df)
    duplicated_df = job.lake.purchases().union(job.lake.purchases())
    restored_job = RestartingStreamJob(
        spark, tmp_path / "other", queries.stream_sales_windows
    )
    restored_job.after(purchase(500))
    assert (
        collect_sorted_tuples(
            windows.SALES.restore(duplicated_df, restored_job.lake, ALL_DAYS).read()
        )
        == expected
    )
    assert collect_sorted_tuples(
        restored_job.after(purchase(3)), "order_count", "unique_buyers"
    ) == [(1, 1), (3, 2)]


def test_late_event_merges_into_long_visit_after_compaction(spark, tmp_path):
    def run_visit_tracking(spark, data_dir, output_dir):
        events_df = ingest.activity_stream(Dataset(spark, data_dir).topics)
        with running(f"{output_dir}/checkpoints") as streams:
            table = visits.track_visits(
                streams, events_df, Lake(spark, output_dir, fold_every=1)
            )
        return collect_sorted_tuples(
            table.read(), "user_id", "visit_start", "visit_end", "events"
        )

    job = RestartingStreamJob(spark, tmp_path, run_visit_tracking)
    job.after(*(activity(25 * n) for n in range(40)))
    job.after(activity(user_id="bob"))
    assert job.after(activity(30)) == [
        ("ann", at(0), at(975), 41),
        ("bob", at(0), at(0), 1),
    ]


def test_continuously_active_user_does_not_rescan_earlier_hours(spark, tmp_path):
    def make_visit_events(*minutes: int):
        rows = [("kiosk", at(minute), f"e{minute % 500}") for minute in minutes]
        return shop.create_df(spark, rows, visits.VISIT_EVENT)

    table = visits.Visits(Lake(spark, str(tmp_path)))
    table.add(make_visit_events(*range(0, 500, 25)), 0)
    with unreadable(tmp_path.glob("state/*/*/*.parquet")):
        table.add(make_visit_events(500, 510), 1)
    assert collect_sorted_tuples(table.read()) == [
        ("kiosk", at(0), at(510), 21, 0, False)
    ]


def test_windows_read_each_record_once_and_preaggregate_hot_keys(
    spark, tmp_path, capsys
):
    data_dir = shop.write_dataset(
        tmp_path, activity_topic=shop.make_topic_records(activity() for _ in range(500))
    )
    events_df = ingest.activity_stream(Dataset(spark, data_dir).topics)
    with running(f"{tmp_path}/checkpoints") as streams:
        table = windows.FUNNEL.track(
            streams, events_df, Lake(spark, f"{tmp_path}/lake")
        )
    assert collect_sorted_tuples(table.read(), "event_count", "unique_users") == [
        (500, 1)
    ]
    (progress,) = streams.queries[0].recentProgress
    assert (progress.numInputRows, progress.stateOperators) == (500, [])

    windows.FUNNEL.compute(Dataset(spark, data_dir).activity()).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert all(
        "HashAggregate" in child
        for node, child in pairwise(plan_lines)
        if "Exchange" in node
    )


def test_lateness_threshold_closes_windows_but_keeps_late_events_in_lake(
    spark, tmp_path
):
    def ingest_with_lateness(spark, data_dir, output_dir):
        topics = Dataset(spark, data_dir).topics
        lake = Lake(spark, f"{output_dir}/lake")
        with running(f"{output_dir}/checkpoints") as streams:
            *_, sales_table, _ = ingest.ingest_lake(
                streams, topics, lake, lateness="1 hour"
            )
        return sales_table.read().select("window_start", "order_count", "unique_buyers")

    job = RestartingStreamJob(spark, tmp_path, ingest_with_lateness)
    job.after(purchase(0), purchase(100), purchase(120))
    sales_df = job.after(
        purchase(1, user_id="bob"), purchase(101, user_id="bob"), purchase(102)
    )
    assert collect_sorted_tuples(sales_df) == [
        (at(0), 1, 1),
        (at(100), 3, 2),
        (at(120), 1, 1),
    ]
    assert job.lake.purchases().count() == 6


def test_processed_ingestion_previews_purchases_and_preserves_any_category(
    spark, tmp_path, capsys
):
    categories = ["", "007", "__HIVE_DEFAULT_PARTITION__", "a/b", "nul\0", "é" * 300]
    categories = sorted(
        [*categories, "x" * 246, "x" * 247, "/" * 82, "/" * 83, "*" * 83]
    )
    long_id = "order-" + "9" * 60
    events = [
        purchase(order_id=long_id, items=[shop.line(category=name)])
        for name in categories
    ]
    job = RestartingStreamJob(spark, tmp_path, queries.stream_processed_ingest)
    job.after(*events)
    assert capsys.readouterr().out.count(long_id) == ingest.PREVIEW_ROWS
    assert collect_sorted_tuples(job.lake.order_items(), "category") == list(
        zip(categories)
    )
    partition_dir = job.output / "lake/processed/order_items/date=2025-03-20"
    assert all(
        (partition_dir / f"category={name}").is_dir() for name in ("007", "x" * 246)
    )


def test_large_hour_partition_is_written_by_multiple_tasks(spark, tmp_path):
    data_dir = shop.write_dataset(tmp_path / "data")
    for _ in range(4):
        shop.append_to_dataset(
            data_dir,
            activity_topic=shop.make_topic_records(activity() for _ in range(500)),
        )
    small_partition_spark = spark.newSession()
    small_partition_spark.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k"
    )
    small_partition_spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert (
        queries.land_raw_activity(
            small_partition_spark, data_dir, str(tmp_path)
        ).count()
        == 2_000
    )
    assert len(list(tmp_path.glob("lake/raw/user_activity/*/hour=12/*.parquet"))) == 4


def test_continuous_ingestion_consumes_initially_empty_topics(spark, tmp_path):
    data_dir = shop.write_dataset(tmp_path / "data")
    lake = Lake(spark, f"{tmp_path}/lake")
    with pytest.raises(InterruptedError), running(
        f"{tmp_path}/checkpoints", "1 second"
    ) as streams:
        ingest.ingest_lake(streams, Dataset(spark, data_dir).topics, lake)
        streams.queries[1].processAllAvailable()
        shop.append_to_dataset(
            data_dir,
            purchase_topic=shop.make_topic_records([purchase(order_id="live")]),
        )
        deadline = time.monotonic() + 120
        while lake.order_items().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
        assert [query.exception() for query in streams.queries] == [None] * 4
        raise InterruptedError
    assert collect_sorted_tuples(lake.order_items(), "order_id", "hour") == [
        ("live", 12)
    ]
    assert not any(query.isActive for query in streams.queries)


def test_failing_sink_stops_all_queries(spark, tmp_path, shop_dir):
    records_df = Dataset(spark, shop_dir).topics.stream(schemas.PURCHASE_TOPIC)
    with pytest.raises(StreamingQueryException), running(
        str(tmp_path), "1 second"
    ) as streams:
        streams.each_batch("sound", records_df, lambda batch_df: batch_df.count())
        streams.each_batch("failing", records_df, lambda batch_df: 1 / 0)
    assert not any(query.isActive for query in streams.queries)


def test_counters_are_logged_while_the_stream_runs(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, logger="retailflow")
    job = RestartingStreamJob(spark, tmp_path, queries.topic_counters)
    job.receive(
        activity_topic=shop.make_topic_records([None, "{}"]),
        dead_letter_topic=shop.make_topic_records([""]),
    )
    assert str({"activity": 2, "purchases": 0, "errors": 1}) in caplog.text
