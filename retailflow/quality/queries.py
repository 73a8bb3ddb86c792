"""Quality checks that run on a dataset directory and write to `output_dir` or a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions.clock import parse_timestamp
from retailflow.operators import summaries
from retailflow.quality import audits, constraints, duplicates, orders, validation
from retailflow.session import run_concurrently
from retailflow.sources.dataset import Dataset
from retailflow.sources.scratch import output_folder
from retailflow.sources.tables import store
from retailflow.warehouse.model import DAILY_SALES


def validate_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate landed activity records, and return each missing or invalid field."""
    landed = Dataset(spark, data_dir).landed_activity()
    root = output_folder(spark, output_dir)
    return validation.validate(
        landed, validation.ACTIVITY_RULES, f"{root}/validated_activity"
    )


def validate_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate landed purchases, including line items and payments, and return the violations."""
    landed = Dataset(spark, data_dir).landed_purchases()
    root = output_folder(spark, output_dir)
    return validation.validate(
        landed, validation.PURCHASE_RULES, f"{root}/validated_purchases"
    )


def event_id_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null event IDs and duplicates per processed table and day."""
    return audits.event_ids(Dataset(spark, data_dir))


def dedupe_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return deduplicated activity events, quarantining rows with a null event ID."""
    landed = Dataset(spark, data_dir).landed_activity()
    root = output_folder(spark, output_dir)
    deduplicated_df = duplicates.deduplicate_events(landed, schemas.ACTIVITY_EVENT)
    stored_df, _ = run_concurrently(
        spark,
        lambda: store(deduplicated_df, f"{root}/unique_activity"),
        lambda: store(
            landed.filter(F.isnull("event_id")), f"{root}/unidentified_activity"
        ),
    )
    return stored_df.select(
        "event_id",
        *schemas.KAFKA_POSITION.names,
        "event_type",
        "user_id",
        "session_id",
        "session_duration_sec",
        parse_timestamp("timestamp").alias("event_ts"),
        "copies",
        "conflicting",
    )


def dedupe_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line items by purchase event and product across the full history."""
    return duplicates.deduplicate_order_lines(
        Dataset(spark, data_dir).landed_purchases()
    )


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate IDs that would violate fact table primary keys, with the cause."""
    return audits.fact_keys(Dataset(spark, data_dir).landed())


def warehouse_constraint_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count warehouse NOT NULL violations and sales summary primary key violations per day."""
    dataset = Dataset(spark, data_dir)
    root = output_folder(spark, output_dir)
    daily_sales = DAILY_SALES.fit(summaries.daily_sales(dataset.purchases()))
    return constraints.report(dataset, daily_sales, f"{root}/constraint_violations")


def order_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices, counts and totals that differ from their recomputed values by over a cent."""
    return orders.arithmetic_errors(Dataset(spark, data_dir).landed_purchases())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue per currency across the lake, curated layer and order fact table."""
    return orders.revenue_by_layer(Dataset(spark, data_dir).purchases())


def dimension_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and signed-in user IDs in events that have no matching dimension row."""
    dataset = Dataset(spark, data_dir)
    return audits.unknown_ids(dataset, dataset.products(), dataset.accounts())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Kafka offset gaps in the landed tables."""
    return audits.lost_offsets(Dataset(spark, data_dir).landed())


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per day to show how many records a lateness cutoff would drop."""
    return audits.send_delays(Dataset(spark, data_dir).landed())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in both event topics, including fields not in the schema."""
    return audits.payload_fields(Dataset(spark, data_dir).topics)
