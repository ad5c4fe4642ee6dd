"""Health checks on a topic's messages, read as a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.messages import DECLARED_FIELDS, with_parsed_body
from delaylake.functions.times import SECOND, elapsed
from delaylake.operators.running import with_running_aggregates

OFFSETS_PER_BLOCK = 2**16

# Maps the first character of a JSON value to its type; any other character starts a number.
_JSON_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, the late message count and the maximum lateness per partition.

    A message is late if a lower offset has a later send time. Offsets are compared in blocks, so a
    skewed partition is spread across many tasks.
    """
    offset = F.col("msg_offset")
    block_id = F.expr(f"msg_offset div {OFFSETS_PER_BLOCK}")
    offsets = messages.select("msg_partition", "msg_offset", "msg_ts")
    with_running_max = with_running_aggregates(
        offsets,
        ["msg_partition"],
        block_id,
        ["msg_offset"],
        ["msg_offset", "msg_ts"],
        F.max,
    )
    lateness = F.greatest(elapsed("msg_ts", "msg_ts_before", SECOND), F.lit(0.0))
    return with_running_max.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if(offset - F.col("msg_offset_before") > 1).alias("gap_count"),
        F.count_if(lateness > 0).alias("late_messages"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift: each observed top-level key and JSON type, and if it is declared."""
    fields = with_parsed_body(messages, "map<string, variant>").select(
        "msg_ts", F.explode("body").alias("field_name", "value")
    )
    first_character = F.coalesce(F.left(F.to_json("value"), F.lit(1)), F.lit("n"))
    json_type = F.coalesce(
        F.try_element_at(_as_map(_JSON_TYPES), first_character), F.lit("number")
    )
    observed_fields = fields.groupBy("field_name", json_type.alias("json_type")).agg(
        F.count("*").alias("message_count"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    declared_type = F.try_element_at(_as_map(DECLARED_FIELDS), "field_name")
    is_declared = declared_type.isNotNull() & F.col("json_type").isin(
        declared_type, "null"
    )
    return observed_fields.withColumn("is_declared", is_declared)


def _as_map(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
