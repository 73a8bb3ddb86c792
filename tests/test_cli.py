"""End-to-end CLI tests against a deployment on the local filesystem."""

import datetime as dt
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from retailflow import cli, schemas
from retailflow.config import Config
from retailflow.deployment import Deployment
from retailflow.plans import curation
from retailflow.registry import (
    ANALYSES,
    AUDITS,
    LIVE_TABLES,
    MERGED_ON_READ,
    MODELS,
    REPORTS,
)
from retailflow.session import run_concurrently
from retailflow.sources.topics import LOG_TABLES, TopicFolder
from retailflow.sql_specs import load_library_specs
from retailflow.warehouse import model
from tests.support import shop
from tests.support.compare import assert_matches_sql, collect_sorted_tuples

SPECS = load_library_specs()


def write_config(folder: Path, **settings: str) -> str:
    settings |= {
        f"{name}_root": f"{folder}/{name}"
        for name in ("lake", "checkpoint", "warehouse")
    }
    for name in ("processed", "curated", "warehouse"):
        settings[f"{name}_database"] = f"{folder.name}_{name}"
    config_path = folder / "config.toml"
    config_path.write_text(
        "".join(f'{name} = "{value}"\n' for name, value in settings.items())
    )
    return str(config_path)


@pytest.fixture(scope="module")
def config_file(spark, tmp_path_factory, shop_dir) -> str:
    """Ingest and curate the shop's topics, load the warehouse and return the config path."""
    config_path = write_config(tmp_path_factory.mktemp("shop"), topic_folder=shop_dir)
    for command in ("ingest --once", "crawl processed", "backfill", "load-warehouse"):
        cli.main(["--config", config_path, *command.split()])
    return config_path


@pytest.fixture(scope="module")
def deployment(spark, config_file) -> Deployment:
    return Deployment(spark, Config.load(config_file))


@pytest.fixture(scope="module")
def landed_dir(deployment, tmp_path_factory) -> str:
    """Export the deployment's topics, raw tables and dimensions to a dataset directory."""
    folder = shop.write_dataset(tmp_path_factory.mktemp("landed"))
    tables = deployment.lake.landed() | {
        "user_accounts": deployment.warehouse.read(model.DIM_USER),
        "product_catalog": deployment.warehouse.read(model.DIM_PRODUCT),
        **{name: deployment.topics.read(topic) for topic, name in LOG_TABLES.items()},
    }
    for name, df in tables.items():
        df.write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_lake_and_warehouse_reports_match_sql_on_raw_events(
    spark, deployment, landed_dir
):
    def check_report(name: str) -> None:
        report_df = deployment.report(name, today=dt.date(2025, 3, 20))
        assert not report_df.isEmpty()
        assert_matches_sql(report_df, landed_dir, SPECS[name], ordered=True)

    run_concurrently(spark, *(partial(check_report, name) for name in REPORTS))


def test_lake_analyses_and_audits_match_sql_on_raw_events(
    spark, deployment, landed_dir
):
    def check_query(run_query, name: str) -> None:
        if name in SPECS:
            assert_matches_sql(run_query(name), landed_dir, SPECS[name])
        else:
            assert not run_query(name).isEmpty()

    checks = [partial(check_query, deployment.analyze, name) for name in ANALYSES]
    checks += [partial(check_query, deployment.audit, name) for name in AUDITS]
    run_concurrently(spark, *checks)


def test_deployment_query_names_are_registered_as_dataset_queries():
    assert {*REPORTS, *ANALYSES, *AUDITS, *MODELS} <= cli.dataset_queries().keys()


def test_every_model_trains_on_the_lake(spark, deployment):
    def train_and_check_empty(name: str) -> bool:
        return deployment.train(name, dt.date(2025, 3, 21)).isEmpty()

    assert not any(
        run_concurrently(
            spark, *(partial(train_and_check_empty, name) for name in MODELS)
        )
    )
    assert len(list(Path(deployment.lake.root, "models").iterdir())) == len(MODELS)


def test_save_option_writes_full_result(spark, config_file, landed_dir, tmp_path):
    cli.main(["--config", config_file, "--save", f"{tmp_path}/counts", "validate"])
    saved_df = (
        spark.read.parquet(f"{tmp_path}/counts")
        .filter("topic = 'purchases'")
        .drop("topic")
    )
    count_sql = (
        f"SELECT field, problem, count(*) AS count FROM ({SPECS['validate_purchases']})"
    )
    assert_matches_sql(saved_df, landed_dir, f"{count_sql} GROUP BY ALL")


def test_daily_job_prints_metrics_and_all_layers_are_queryable(
    config_file, deployment, capsys
):
    cli.main(["--config", config_file, "curate", "2025-03-20"])
    assert "category_performance" in capsys.readouterr().out
    config = deployment.config
    curated_orders, warehouse_orders, item_count = deployment.sql(
        f"""SELECT (SELECT sum(orders) FROM {config.curated_database}.daily_sales),
            (SELECT sum(orders) FROM {config.warehouse_database}.daily_sales),
            (SELECT count(*) FROM {config.processed_database}.order_items)"""
    ).first()
    assert 0 < curated_orders == warehouse_orders < item_count


def test_every_live_table_can_be_tracked(spark, deployment):
    run_concurrently(
        spark, *(partial(deployment.track, table, once=True) for table in LIVE_TABLES)
    )
    lake_root = Path(deployment.lake.root)
    for table in LIVE_TABLES:
        assert any(lake_root.glob(f"**/{table}/**/*.parquet")), table
    assert not any(deployment.current(table).isEmpty() for table in MERGED_ON_READ)


def test_republish_and_replay_require_separate_output_directory(
    spark, config_file, tmp_path
):
    for command in ("republish", "replay-dead-letters"):
        with pytest.raises(ValueError, match="single sender"):
            cli.main(["--config", config_file, command])
        cli.main(
            ["--config", config_file, command, "--folder", f"{tmp_path}/{command}"]
        )
        published_df = TopicFolder(spark, f"{tmp_path}/{command}").read(
            schemas.ACTIVITY_TOPIC
        )
        assert not published_df.isEmpty()


def test_maintenance_commands_update_catalog_tables_in_place(spark, tmp_path, capsys):
    data_dir = shop.write_dataset(tmp_path / "data", user_accounts=[{"user_id": "bob"}])
    config_path = write_config(tmp_path, topic_folder=data_dir)
    deployment = Deployment(spark, Config.load(config_path))

    def run_and_count_rows_per_file(*commands: str) -> list[tuple]:
        for command in commands:
            cli.main(["--config", config_path, *command.split()])
        items_df = spark.table(f"{deployment.config.processed_database}.order_items")
        return collect_sorted_tuples(
            items_df.groupBy("_metadata.file_path").count(), "count"
        )

    for user_id in ("ann", "bob"):
        shop.append_to_dataset(
            data_dir,
            purchase_topic=shop.make_topic_records([shop.purchase(user_id=user_id)]),
        )
        rows_per_file = run_and_count_rows_per_file("ingest --once", "curate-arrivals")
    assert rows_per_file == [(1,), (1,)]
    original_items = collect_sorted_tuples(deployment.lake.order_items())
    assert (
        run_and_count_rows_per_file("compact order_items")
        == run_and_count_rows_per_file("reprocess", "restore-windows")
        == [(2,)]
    )
    assert collect_sorted_tuples(deployment.lake.order_items()) == original_items

    run_and_count_rows_per_file(
        "update-warehouse 2025-03-20", "colocate --parts 2", "look-up fact_orders bob"
    )
    assert "bob" in capsys.readouterr().out
    assert run_and_count_rows_per_file(
        f"erase {data_dir}/user_accounts.parquet", "look-up fact_orders bob"
    ) == [(1,)]
    assert "bob" not in capsys.readouterr().out
    run_and_count_rows_per_file("export 2025-03-20")
    assert "DELETE FROM" in capsys.readouterr().out


def test_pipeline_resumes_after_failure_and_ingests_new_outbox_rows(
    spark, tmp_path, awkward_tables, monkeypatch
):
    outbox = awkward_tables["event_outbox"]
    data_dir = shop.write_dataset(tmp_path / "data", event_outbox=outbox[:120])
    config_path = write_config(
        tmp_path,
        topic_folder=f"{tmp_path}/topics",
        outbox=f"{data_dir}/event_outbox.parquet",
    )
    expected_failure = pytest.raises(StreamingQueryException, match="ZeroDivisionError")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(curation, "curate", lambda *_: 1 / 0)
        cli.main(["--config", config_path, "run"])

    shop.append_to_dataset(data_dir, event_outbox=outbox[120:])
    cli.main(["--config", config_path, "run"])
    sales_df = (
        curation.SALES.table(Config.load(config_path).lake(spark))
        .read()
        .drop("processing_date")
    )
    assert_matches_sql(sales_df, data_dir, SPECS["outbox_to_warehouse_run"])


def test_incremental_curation_rewrites_only_partitions_with_new_events(spark, tmp_path):
    data_dir = shop.write_dataset(tmp_path / "data")
    deployment = Deployment(
        spark, Config.load(write_config(tmp_path, topic_folder=data_dir))
    )

    def ingest_and_get_daily_orders(*events: dict) -> list[tuple]:
        shop.append_to_dataset(data_dir, purchase_topic=shop.make_topic_records(events))
        deployment.ingest_processed(once=True)
        deployment.curate_arrivals()
        return collect_sorted_tuples(
            deployment.warehouse.read(model.DAILY_SALES), "date", "orders"
        )

    def list_todays_files() -> set[Path]:
        return set(tmp_path.rglob(f"daily_sales/date={today}/*.parquet"))

    today = dt.date(2025, 3, 20)
    week_ago = dt.date(2025, 3, 13)
    minutes_per_week = 7 * 24 * 60
    assert ingest_and_get_daily_orders(
        shop.purchase(), shop.purchase(-minutes_per_week)
    ) == [(week_ago, 1), (today, 1)]
    original_files = list_todays_files()
    assert ingest_and_get_daily_orders(shop.purchase(-minutes_per_week)) == [
        (week_ago, 2),
        (today, 1),
    ]
    assert len(original_files) == 2 and list_todays_files() == original_files


def test_dataset_queries_do_not_require_config(spark, shop_dir, capsys):
    cli.main(["list"])
    assert "top_products: " in capsys.readouterr().out
    cli.main(["query", "month_to_date_revenue", shop_dir, "--today", "1999-01-01"])
    assert capsys.readouterr().out.count("NULL") == 4
    unsupported_date_args = ["query", "dim_date", shop_dir, "--today", "1999-01-01"]
    for invalid_args in (["curate", "2025-03-20"], unsupported_date_args):
        with pytest.raises(SystemExit):
            cli.main(invalid_args)


def test_config_requires_exactly_one_topic_source(tmp_path):
    example_config = Config.load(Path(__file__).parents[1] / "config.example.toml")
    assert (
        example_config.bootstrap_servers
        and example_config.records_per_trigger == 50_000
    )
    with pytest.raises(ValueError, match="exactly one"):
        Config.load(write_config(tmp_path))


def test_kafka_options_apply_to_both_source_and_sink(spark):
    broker = Config.load(Path(__file__).parents[1] / "config.example.toml").topics(
        spark
    )
    source_options = broker.stream_options("dlq")
    sink_options = broker.sink_options("dlq")
    assert source_options["subscribe"] == sink_options["topic"] == "failed_sends"
    assert (
        source_options["kafka.security.protocol"]
        == sink_options["kafka.security.protocol"]
        == "SSL"
    )
    assert sink_options["kafka.acks"] == "all"
    assert broker.sink_options("purchases")["topic"] == "purchases"
