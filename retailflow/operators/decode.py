"""Parse JSON messages into typed columns, in batch or streaming, without failing on bad input."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.functions import json_text
from retailflow.functions.columns import evaluate_once
from retailflow.schemas import KAFKA_METADATA

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"


def decode_json(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a JSON string column, adding the schema's fields and a `decode_error` column.

    Input that is not exactly one JSON object is flagged `malformed` and all fields are null. A
    type mismatch is flagged `wrong_type` and only that field is null. Missing fields are null and
    unknown fields are ignored. Valid messages are parsed once; only invalid ones are reparsed.
    """
    parsed, decoded = _decoding_steps(column, schema)
    # JSON parsing uses codegen in a projection, but is interpreted inside a generator.
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("_decoded", decoded)
        .withColumn("_decoded", evaluate_once(F.col("_decoded")))
        .select(*df.columns, "_decoded.event.*", "_decoded.decode_error")
    )


def decode_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Decode Kafka records into landed rows of metadata and event fields, dropping no records."""
    return decode_json(records, "message_value", schema).selectExpr(
        *KAFKA_METADATA.names, *schema.names
    )


@cache
def _decoding_steps(column: str, schema: StructType) -> tuple[Column, Column]:
    """Build the strict parse expression and the event/error struct that reads it as `_parsed`."""
    text, parsed = F.col(column), F.col("_parsed")

    def build_result(event: Column, error: str | None) -> Column:
        return F.struct(
            event.alias("event"), F.lit(error).cast("string").alias("decode_error")
        )

    lenient_event = json_text.parse_leniently(text, schema)
    decoded = (
        F.when(
            json_text.is_valid_parse(parsed),
            build_result(json_text.unwrap_value(parsed), None),
        )
        .when(json_text.is_object(text), build_result(lenient_event, WRONG_TYPE))
        .otherwise(build_result(F.lit(None), MALFORMED))
    )
    return json_text.parse_wrapped(text, schema), decoded
