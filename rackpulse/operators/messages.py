"""Parsing, serialization and validation of JSON messages, one per server, timestamp and metric."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from rackpulse.functions.parsing import (
    concat_date_time,
    parse_decimal,
    epoch_seconds,
    finite_or_null,
    with_columns_evaluated_once,
)
from rackpulse.metrics import METRICS, TOPIC, WIDE_COLUMN, only
from rackpulse.sources.schemas import MESSAGE_SCHEMA, RECORD_KEY

# Later records supersede earlier ones; the record key breaks ties across partitions.
ARRIVAL_ORDER = ("appended_at", *RECORD_KEY)

# Fast path for the standard producer layout: four fields in order, escapes only in the server id.
# Nearly all traffic matches it, and splitting on quotes is several times faster than using a
# JSON parser.
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])\p{XDigit}{4})'
_SERVER_FIELD = (
    rf'"server_id": ?("{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+")'
)
_FAST_PATH_PATTERN = (
    rf'\A\{{"timestamp": ?"{_UNESCAPED_CHARS}", ?{_SERVER_FIELD}, ?"metric": ?"{_UNESCAPED_CHARS}", ?"value": ?'
    r"(?:-?(?:0|[1-9]\d*)(?:\.\d+)?|null|NaN)\}\z"
)

_ENVELOPE_SCHEMA = (
    StructType().add("items", ArrayType(MESSAGE_SCHEMA)).add("error", StringType())
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NONSTANDARD_INFINITY = r"INF|\+Infinity"


def unpivot_metrics(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each row into four: ``id_cols``, ``metric`` and ``value`` (null unless finite)."""
    value_cols = [
        finite_or_null(F.col(WIDE_COLUMN[metric])).alias(metric) for metric in METRICS
    ]
    return wide_df.select(*id_cols, *value_cols).unpivot(
        list(id_cols), list(METRICS), "metric", "value"
    )


def wide_to_messages(wide_df: DataFrame, day: date) -> DataFrame:
    """Convert each row to four messages: ``timestamp``, ``server_id``, ``metric`` and ``value``."""
    timestamped_df = wide_df.withColumn(
        "timestamp", concat_date_time(F.lit(day.isoformat()), F.col("ts"))
    )
    return unpivot_metrics(timestamped_df, ["timestamp", "server_id"])


def encode(messages: DataFrame) -> DataFrame:
    """Add each message's ``topic`` and JSON ``payload``, serializing null fields explicitly."""
    topic = F.coalesce(*(only(metric, F.lit(name)) for metric, name in TOPIC.items()))
    payload = F.to_json(F.struct(*MESSAGE_SCHEMA.names), {"ignoreNullFields": "false"})
    return messages.select(
        topic.alias("topic"), *MESSAGE_SCHEMA.names, payload.alias("payload")
    )


def decode(records: DataFrame) -> DataFrame:
    """Parse topic records, adding a ``decodes`` flag and the four message fields.

    A payload decodes if it is exactly one JSON object; unquoted ``NaN``, ``Infinity`` and
    ``-Infinity`` are allowed. Missing fields are null, as is a ``value`` that is neither a finite
    number nor a string containing one. Non-string values in string fields are converted to their
    canonical text, so the equal numbers ``1.50`` and ``1.5`` identify the same server.
    """
    payload = F.col("payload")
    message = F.col("message")
    fast_path_fields = F.when(
        payload.rlike(_FAST_PATH_PATTERN), _parse_fast_path(payload)
    )
    parsed_df = with_columns_evaluated_once(
        records.withColumn("message", fast_path_fields.otherwise(_parse_json(payload))),
        decodes=message.isNotNull(),
        **{name: message[name] for name in ("timestamp", "server_id", "metric")},
        value=parse_decimal(message["value"]),
    )
    return parsed_df.drop("message").withColumn("value", finite_or_null(F.col("value")))


def validate_records(records: DataFrame) -> DataFrame:
    """Decode records and add ``ts_sec`` and ``reason`` (the first failed check, null if valid)."""
    return with_rejection_reason(decode(records))


def with_rejection_reason(decoded_df: DataFrame) -> DataFrame:
    """Add ``ts_sec`` and the rejection ``reason`` to already decoded records."""
    messages = with_columns_evaluated_once(
        decoded_df, ts_sec=epoch_seconds(F.col("timestamp"))
    )
    reason = (
        F.when(~F.col("decodes"), "undecodable")
        .when(F.col("metric").isNull(), "no_metric")
        .when(~F.col("metric").isin(*METRICS), "unknown_metric")
        .when(F.col("server_id").isNull(), "no_server")
        .when(F.col("ts_sec").isNull(), "bad_time")
        .when(F.col("value").isNull(), "bad_value")
    )
    return messages.withColumn("reason", reason)


def filter_valid_messages(
    records: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return decoded records with a known metric, a server, a valid timestamp and a finite value.

    If ``metrics`` is given, keep only those metrics. Any topic may carry any metric, so the
    pre-filter checks payloads: those with no requested name and no Unicode escape are not decoded.
    """
    predicate = F.col("reason").isNull()
    if metrics:
        substrings = [*(f'"{metric}"' for metric in metrics), "\\u"]
        records = records.filter(
            F.greatest(*map(F.col("payload").contains, substrings))
        )
        predicate &= F.col("metric").isin(*metrics)
    return (
        validate_records(records).filter(predicate).drop("payload", "decodes", "reason")
    )


def delay_seconds() -> Column:
    """Return whole seconds from a valid message's event time to broker append; may be negative."""
    return F.unix_seconds("appended_at") - F.col("ts_sec")


def _parse_fast_path(payload: Column) -> Column:
    """Extract the fields as strings from a payload in the standard layout."""

    def extract_before_quote(quote_number: int) -> Column:
        return F.substring_index(F.substring_index(payload, '"', quote_number), '"', -1)

    unescaped_server_id = F.get_json_object(
        F.regexp_extract(payload, _SERVER_FIELD, 1), "$"
    )
    return F.struct(
        extract_before_quote(4).alias("timestamp"),
        F.when(payload.contains("\\"), unescaped_server_id)
        .otherwise(extract_before_quote(8))
        .alias("server_id"),
        F.substring_index(F.substring_index(payload, '"', -4), '"', 1).alias("metric"),
        F.substring_index(F.substring_index(payload, ":", -1), "}", 1).alias("value"),
    )


def _parse_json(payload: Column) -> Column:
    """Parse any payload into string fields, returning null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    parsed as the first element of an array and accepted only if a sentinel is the second and last.
    The sentinel is the payload's own hash, so the payload cannot contain it.
    """
    sentinel = F.sha2(payload, 256)
    envelope_json = F.concat(
        F.lit('{"items":['), payload, F.lit(',{"value":"'), sentinel, F.lit('"}]}')
    )

    def extract_single_object(envelope: Column) -> Column:
        items = envelope["items"]
        ends_with_sentinel = (F.size(items) == 2) & (
            F.get(items, 1)["value"] == sentinel
        )
        return F.when(envelope["error"].isNull() & ends_with_sentinel, F.get(items, 0))

    # Transforming a one-element array binds the result to a variable, so it is parsed only once.
    parsed = F.transform(
        F.array(F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_single_object,
    )[0]
    return F.when(
        ~F.regexp_replace(payload, _JSON_STRING, "").rlike(_NONSTANDARD_INFINITY),
        parsed,
    )
