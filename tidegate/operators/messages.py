"""Behaviour events as JSON messages: encoding, strict decoding and quarantine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json

from tidegate.functions.json_objects import (
    INTEGER,
    STRING,
    WELL_FORMED,
    with_json_fields,
)

# The wire format, in serialization order: maps each JSON field to its column name and type.
EVENT_FIELDS = {
    "action": ("action_name", STRING),
    "category": ("category", STRING),
    "clientIp": ("client_ip", STRING),
    "itemId": ("item_id", INTEGER),
    "ts": ("event_ms", INTEGER),
    "userId": ("user_id", INTEGER),
}
EVENT_COLUMNS = (
    "user_id",
    "item_id",
    "category",
    "client_ip",
    "action_name",
    "event_ms",
)

# Columns that sort one topic's decoded messages in arrival order.
LOG_ORDER = ("logged_us", "partition_id", "msg_offset")

_REASON_IF_MISSING = {"user_id": "no_user", "event_ms": "no_time"}


def encode_event_payload() -> Column:
    """Serialize the event columns as compact UTF-8 JSON, omitting null fields."""
    event = struct(
        *[col(column).alias(name) for name, (column, _) in EVENT_FIELDS.items()]
    )
    return to_json(event, {"ignoreNullFields": "true"}).cast("binary")


def decode_messages(
    log: DataFrame, require: Sequence[str] = (), keep_raw: bool = False
) -> DataFrame:
    """Add the event columns, ``logged_ms``, ``logged_us`` and ``reason`` to raw log messages.

    ``reason`` is null for a valid message. Otherwise it is ``empty``, ``malformed``, or
    ``no_user``/``no_time`` when ``user_id``/``event_ms`` is listed in ``require`` but missing.
    Empty and malformed messages have null event columns. Raw bytes are dropped from valid messages
    unless ``keep_raw`` is set. Bad payloads never fail the job. Supports batch and streaming input.
    """
    missing_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{_REASON_IF_MISSING[name]}'" for name in require
    )
    decoded = with_json_fields(log, "payload", EVENT_FIELDS).selectExpr(
        f"* EXCEPT ({WELL_FORMED})",
        "unix_millis(logged_at) AS logged_ms",
        "unix_micros(logged_at) AS logged_us",
        f"""CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                 WHEN NOT {WELL_FORMED} THEN 'malformed' {missing_cases} END AS reason""",
    )
    if keep_raw:
        return decoded
    invalid_payload = expr("if(reason IS NULL, NULL, payload)")
    return decoded.withColumn("payload", invalid_payload).drop("msg_key")


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter("reason IS NULL").drop("reason", "payload")


def quarantined(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their log position, raw payload and rejection reason."""
    return decoded.filter("reason IS NOT NULL").select(
        "topic", "partition_id", "msg_offset", "logged_at", "payload", "reason"
    )
