"""Message-level operators: de-duplication of redelivered rows and decoding.

A consumer restart delivers a message again as an identical row, so rows
that repeat ``(topic, partition, offset)`` are one message. A producer retry
repeats key and value under a new offset; that is a new message and counts
again.

The decode runs *before* the de-duplication: copies decode identically, and
the shuffle that removes them then carries a few narrow columns instead of
the raw JSON text (which may hold long diagnostic strings). Because copies
are identical rows, the de-duplication is a ``distinct`` over those columns:
a hash aggregate with a map-side partial step, so a burst of copies
collapses before the exchange. A capture too large for that is dealt out
first, so that no task has to hold the keys of more than about
``MESSAGES_PER_TASK`` messages, however large the files are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions import decode as D
from pulsekit.sources.tables import spread_scan

SENSOR_TOPIC = "sensor"
MESSAGE_KEY = ["topic", "partition", "offset"]
#: Messages, about, among which one task looks for copies.
MESSAGES_PER_TASK = 1_000_000


def distinct_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``."""
    df = messages if columns is None else messages.select(*dict.fromkeys([*MESSAGE_KEY, *columns]))
    return df.distinct()


def decoded_fields(df: DataFrame, keep: Sequence[str], fields: list) -> DataFrame:
    """``keep`` columns plus the decoded ``fields``.

    The fields are emitted through a one-element ``inline`` (a Generate
    node). Filters on decoded fields, such as "valid readings only", then
    stay above it; a plain projection would let Catalyst push them below,
    into the scan's task, and evaluate the whole JSON decode twice.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def staged(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse ``value`` once, then pull each field's variant and JSON type
    once, as columns that the typed and lenient field expressions share."""
    keep = list(dict.fromkeys(keep))
    with_value = keep if "value" in keep else [*keep, "value"]
    parsed = df.select(*with_value, D.parse(F.col("value")).alias("_v"))
    pulled = parsed.select(*keep, D.is_object(F.col("value"), F.col("_v")).alias("_obj"),
                           *[D.field_variant(F.col("_v"), n).alias(f"_{n}_v") for n in D.FIELDS])
    fields = {n: F.when(F.col("_obj"), F.col(f"_{n}_v")) for n in D.FIELDS}
    return pulled.select(*keep, "_obj", *[v.alias(f"_{n}_v") for n, v in fields.items()],
                         *[D.json_type(v).alias(f"_{n}_t") for n, v in fields.items()])


def _fv(name: str):
    return F.col(f"_{name}_v"), F.col(f"_{name}_t")


def typed_fields(with_corrupt: bool = False) -> list:
    """Typed decode of a :func:`staged` frame: ``id, hr, time`` (+ ``corrupt``)."""
    id_, hr, time = D.as_string(*_fv("id")), D.as_integer(*_fv("hr")), D.as_time(*_fv("time"))
    out = [id_.alias("id"), hr.alias("hr"), time.alias("time")]
    if with_corrupt:
        checks = {"id": (F.col("_id_t"), id_), "hr": (F.col("_hr_t"), hr), "time": (F.col("_time_t"), time)}
        out.append(D.corrupt(F.col("_obj"), checks).alias("corrupt"))
    return out


def lenient_fields(with_reason: bool = False) -> list:
    """Lenient decode of a :func:`staged` frame: ``id, hr, time`` (+ ``reason``)."""
    id_, hr, time = D.as_string(*_fv("id")), D.as_lenient_hr(*_fv("hr")), D.as_time(*_fv("time"))
    out = [id_.alias("id"), hr.alias("hr"), time.alias("time")]
    if with_reason:
        out.append(D.reject_reason(F.col("_obj"), F.col("_id_t"), F.col("_hr_t"), hr).alias("reason"))
    return out


def decode(df: DataFrame, keep: Sequence[str], fields: list) -> DataFrame:
    """``keep`` columns and decoded ``fields`` for a frame with a ``value`` column."""
    return decoded_fields(staged(df, keep), list(dict.fromkeys(keep)), fields)


def _decoded(messages: DataFrame, fields: list, topic: str | None, keep: Sequence[str]) -> DataFrame:
    src = messages if topic is None else messages.where(F.col("topic") == topic)
    keep_cols = list(dict.fromkeys(["partition", "offset", *keep]))
    src = spread_scan(src.select(*dict.fromkeys([*keep_cols, "value"])), "partition", "offset")
    decoded, tasks = decode(src, keep_cols, fields), messages.count() // MESSAGES_PER_TASK
    if tasks > messages.sparkSession.sparkContext.defaultParallelism:
        decoded = decoded.repartition(tasks, "partition", "offset")
    return decoded.distinct()


def typed_messages(messages: DataFrame, topic: str = SENSOR_TOPIC,
                   keep: Sequence[str] = ("arrival_ts",), with_corrupt: bool = False) -> DataFrame:
    """Distinct messages of ``topic`` with the typed fields ``id, hr, time``."""
    return _decoded(messages, typed_fields(with_corrupt), topic, keep)


def typed_readings(messages: DataFrame, topic: str = SENSOR_TOPIC,
                   keep: Sequence[str] = ("arrival_ts",)) -> DataFrame:
    """Valid typed readings: distinct messages with ``id``, ``hr`` and ``time`` all present."""
    return valid_typed(typed_messages(messages, topic, keep))


def valid_typed(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull() & F.col("hr").isNotNull() & F.col("time").isNotNull())


def lenient_messages(messages: DataFrame, topic: str = SENSOR_TOPIC,
                     keep: Sequence[str] = ("arrival_ts",), with_reason: bool = False) -> DataFrame:
    """Distinct messages of ``topic`` with the coercing decode ``id, hr, time``."""
    return _decoded(messages, lenient_fields(with_reason), topic, keep)


def lenient_readings(messages: DataFrame, topic: str = SENSOR_TOPIC,
                     keep: Sequence[str] = ("arrival_ts",)) -> DataFrame:
    """Readings usable by the arrival-time average: ``id`` and ``hr`` present."""
    df = lenient_messages(messages, topic, keep)
    return df.where(F.col("id").isNotNull() & F.col("hr").isNotNull())


def message_decode(messages: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Every distinct message with its lenient decode and a usable-reading flag."""
    df = lenient_messages(messages, topic, keep=("arrival_ts",))
    return df.select("partition", "offset", "arrival_ts", "id", "hr", "time",
                     (F.col("id").isNotNull() & F.col("hr").isNotNull()).alias("valid"))


def typed_decode(messages: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Every distinct message under the fixed schema, with a corrupt flag."""
    df = typed_messages(messages, topic, keep=(), with_corrupt=True)
    return df.select("partition", "offset", "id", "hr", "time", "corrupt")


def decode_rejects(messages: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Distinct messages the lenient decode cannot use, unchanged, with the reason."""
    keep = ["partition", "offset", "arrival_ts", "value"]
    src = spread_scan(messages.where(F.col("topic") == topic).select(*keep))
    reason = lenient_fields(with_reason=True)[-1]
    return decode(src, keep, [reason]).where(F.col("reason").isNotNull()).distinct()


def message_roundtrip(messages: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Valid typed readings re-encoded as canonical JSON message text."""
    df = typed_readings(messages, topic, keep=())
    return df.select("partition", "offset", "id", "hr", "time",
                     D.encode_reading(F.col("id"), F.col("time"), F.col("hr")).alias("value"))
