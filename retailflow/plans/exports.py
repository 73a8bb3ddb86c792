"""Load JSON export files, each holding one event or a list of events, into typed tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions import json_text
from retailflow.functions.columns import evaluate_once
from retailflow.operators.decode import decode_json
from retailflow.session import run_concurrently
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table

# The two event schemas agree on the fields they share, so one pass can decode either kind.
_ANY_EVENT = schemas.build_schema(
    schemas.ACTIVITY_EVENT,
    schemas.drop_fields(schemas.PURCHASE_EVENT, *schemas.ACTIVITY_EVENT.names),
)
_SOURCE_COLUMNS = ("file_name", "event_index")


@dataclass(frozen=True)
class LoadedExports:
    """The three output tables across all loads. Events include `file_name` and `event_index`."""

    activity: DataFrame
    purchases: DataFrame
    broken: DataFrame


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one (`file_name`, `file_text`) row for each JSON file in `folder`."""
    scan_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    # The scan skips zero-byte files, but they are malformed exports and must be reported.
    file_names_df = _input_file_names(scan_df)
    empty_files_df = file_names_df.join(
        scan_df.select(file_name), "file_name", "anti"
    ).withColumn("file_text", F.lit(""))
    return scan_df.select(
        file_name, F.col("content").cast("string").alias("file_text")
    ).union(empty_files_df)


def load_exports(files_df: DataFrame, output_folder: str) -> LoadedExports:
    """Upsert exports into the activity and purchase tables, quarantining malformed files in full.

    Each file replaces all rows previously loaded from a file with the same name. Tables are
    partitioned by load, so only loads that contained such a file are rewritten.
    """
    # A malformed file is kept as a single row with its raw text and a null event index.
    exploded_df = (
        files_df.withColumn(
            "events", evaluate_once(json_text.split_objects(F.col("file_text")))
        )
        .withColumn("file_text", F.when(F.isnull("events"), F.col("file_text")))
        .select(
            "file_name",
            "file_text",
            F.posexplode_outer("events").alias("event_index", "json"),
        )
    )
    decoded_df = materialize(
        decode_json(exploded_df, "json", _ANY_EVENT).drop("json"), "exports"
    )
    events_df = decoded_df.filter(F.isnotnull("event_index"))
    is_purchase = F.col("event_type").eqNullSafe(schemas.PURCHASE_TYPE)
    activity_df = events_df.filter(~is_purchase).select(
        *_SOURCE_COLUMNS, *schemas.ACTIVITY_EVENT.names
    )
    purchases_df = events_df.filter(is_purchase).select(
        *_SOURCE_COLUMNS, *schemas.PURCHASE_EVENT.names
    )
    malformed_df = decoded_df.filter(F.isnotnull("file_text")).select(
        schemas.EXPORT_FILE.names
    )
    load_id = uuid.uuid4().hex

    def upsert_into(table_name: str, df: DataFrame) -> DataFrame:
        df = df.withColumn("load", F.lit(load_id))
        table = Table(
            df.sparkSession, f"{output_folder}/{table_name}", df.schema, ["load"]
        )
        table.recover()
        superseded_df = table.read().join(
            decoded_df.select("file_name").distinct(), "file_name", "semi"
        )
        table.upsert(df, ["file_name"], replaces=superseded_df)
        return table.read().drop("load")

    table_dfs = run_concurrently(
        files_df.sparkSession,
        lambda: upsert_into("exported_activity", activity_df),
        lambda: upsert_into("exported_purchases", purchases_df),
        lambda: upsert_into("broken_exports", malformed_df),
    )
    return LoadedExports(*table_dfs)


def _input_file_names(scan_df: DataFrame) -> DataFrame:
    """Return the `file_name` of each input file of a scan, keeping the listing inside the JVM."""
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    encoded_name = F.replace(
        F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return paths_df.select(F.url_decode(encoded_name).alias("file_name"))
