"""Column expressions that decode a JSON reading message.

A message value is JSON text such as
``{"id": "user_3_7", "time": "2024-05-06 09:00:00", "hr": 88}``.
The text is parsed once into a ``VARIANT`` with ``try_parse_json`` (null
for anything that is not valid JSON), and each field is then checked by its
JSON type through ``schema_of_variant``. That keeps the whole decode inside
the JVM and distinguishes the JSON integer ``88`` from the string ``"88"``
and from the decimal ``88.9``, which Spark's ``from_json`` would coerce.

Two decodes exist:

* **typed** - the fixed reading schema: ``id`` a JSON string, ``hr`` a JSON
  integer that fits an int, ``time`` text exactly ``yyyy-MM-dd HH:mm:ss``
  read as UTC. Anything else is null, and a present, non-null field of the
  wrong type or form marks the message corrupt.
* **lenient** - ``id`` a JSON string; ``hr`` any JSON number or numeric text,
  truncated toward zero to an int; ``time`` as in the typed decode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact event-time text form of a reading.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Numeric text accepted by the lenient decode (no NaN or Infinity).
NUMERIC_TEXT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_LITERAL_PATTERN = r"^[+-]?[0-9]+$"

NUMBER_TYPES = ("BIGINT", "DOUBLE")


def parse(value: Column) -> Column:
    """JSON text as the first element of a variant array that a mark ends.

    The parser ignores what follows a complete value. Inside an array such text
    breaks the syntax or adds an element, which :func:`is_object` detects. An object
    that repeats a key is not valid JSON here, as its meaning depends on the reader.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))


FIELDS = ("id", "hr", "time")
END_MARK = "~"


def field_variant(v: Column, name: str) -> Column:
    """The field as a variant (SQL null when absent or when ``v`` is not an object)."""
    return F.try_variant_get(v, f"$[0].{name}", "variant")


def json_type(fv: Column) -> Column:
    """JSON type name of a field variant: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID for a JSON null, or null
    when the field is absent."""
    return F.schema_of_variant(fv)


def is_object(value: Column, v: Column) -> Column:
    """Whether the text is exactly one JSON object: it starts with ``{`` and only the end mark follows it."""
    alone = (F.try_variant_get(v, "$[1]", "string") == END_MARK) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.coalesce(alone & value.rlike(r"^\s*\{"), F.lit(False))


def as_string(fv: Column, t: Column) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(t == "STRING", F.try_variant_get(fv, "$", "string"))


def as_integer(fv: Column, t: Column) -> Column:
    """The field when it is a JSON integer within int range, else null."""
    return F.when(t == "BIGINT", F.try_variant_get(fv, "$", "int"))


def as_time(fv: Column, t: Column) -> Column:
    """The field when it is text exactly ``yyyy-MM-dd HH:mm:ss``, as a UTC timestamp."""
    text = as_string(fv, t)
    return F.when(text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def as_lenient_hr(fv: Column, t: Column) -> Column:
    """Heart rate from a JSON number or numeric text, truncated toward zero."""
    number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    numeric_text = (t == "STRING") & F.try_variant_get(fv, "$", "string").rlike(NUMERIC_TEXT_PATTERN)
    return F.when(number | numeric_text, F.try_variant_get(fv, "$", "double")).try_cast("int")


def corrupt(obj: Column, fields: dict[str, tuple[Column, Column]]) -> Column:
    """True when the value is not a JSON object, or a present, non-null
    ``id``, ``hr`` or ``time`` field has the wrong type or form.

    ``fields`` maps each name to ``(json type, typed value)``.
    """
    flag = ~obj
    for t, good in fields.values():
        flag = flag | (t.isNotNull() & (t != "VOID") & good.isNull())
    return flag


def reject_reason(obj: Column, id_t: Column, hr_t: Column, lenient_hr: Column) -> Column:
    """Why the lenient decode yields no usable reading, or null when it does."""
    return (
        F.when(~obj, F.lit("not_json"))
        .when(id_t.isNull() | (id_t != "STRING"), F.lit("no_id"))
        .when(hr_t.isNull() | (hr_t == "VOID"), F.lit("no_hr"))
        .when(lenient_hr.isNull(), F.lit("bad_hr"))
    )


def encode_reading(id_col: Column, time_col: Column, hr_col: Column) -> Column:
    """Canonical JSON message text with exactly the fields id, time and hr."""
    return F.to_json(
        F.struct(id_col.alias("id"), time_col.alias("time"), hr_col.alias("hr")),
        {"timestampFormat": TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"},
    )
