"""Decoding and validating the JSON speed messages of the raw topic.

A message is normally ``{"monitor_id":"0005","speed":"045"}``.  A record is a
valid reading when its text is one JSON object whose ``monitor_id`` member is a
non-empty JSON string (kept exactly as sent) and whose ``speed`` member is
either a string of 1 to 10 ASCII digits or a JSON integer, in both cases with a
value from 0 to 2147483647.  Other members are ignored; when a member appears
twice the last one counts.

The JSON is parsed once per record by Spark's JSON reader (``from_json``), with
the lenient extensions of that reader switched off so that only standard JSON
is accepted.  ``monitor_id`` is parsed as a VARIANT so that its JSON type can
be checked; ``speed`` is parsed as text, which yields a string's content or a
number's literal, enough to decide validity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SPEED = 2_147_483_647

# Reject reasons, in the order in which they are tested.
NOT_JSON = "not_json"
MISSING_MONITOR_ID = "missing_monitor_id"
MISSING_SPEED = "missing_speed"
BAD_SPEED = "bad_speed"
REASONS = (NOT_JSON, MISSING_MONITOR_ID, MISSING_SPEED, BAD_SPEED)

_CORRUPT = "_corrupt_record"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

MESSAGE_SCHEMA = f"monitor_id VARIANT, speed STRING, {_CORRUPT} STRING"
TYPED_SCHEMA = f"monitor_id VARIANT, speed VARIANT, {_CORRUPT} STRING"

# Text after the closing brace of the object may only be JSON white space.
_OBJECT_END = r"\}[ \t\n\r]*\z"
_ONE_BRACE = r"\A[^}]*\}[ \t\n\r]*\z"
_DIGITS = r"\A[0-9]{1,10}\z"
# A number outside strings, and all that stands between it and the number before.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# A message of one ``monitor_id`` and one ``speed``, in either order.  The id has no quotes and no escapes.
_TEXT = r'"monitor_id":"[ !#-\[\]-~]++"'
_INTEGER = r'"speed":(?:"[0-9]{1,9}"|0|[1-9][0-9]{0,8}+)'
_PLAIN = rf"\A\{{(?:{_TEXT},{_INTEGER}|{_INTEGER},{_TEXT})\}}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_one_value(value: Column) -> Column:
    """Whether nothing follows the first JSON value of the text.

    The JSON reader stops after one value.  With a single closing brace, at the
    end, that is all there is.  Other texts must also parse as the only element
    of an array and as the member of an object: what breaks out of one of these
    is an error in the other.
    """
    element = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "ARRAY<VARIANT>", JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"m":'), value, F.lit("}")), f"m VARIANT, {_CORRUPT} STRING", JSON_OPTIONS)
    alone = (F.size(element) == 1) & member[_CORRUPT].isNull() & member["m"].isNotNull()
    return F.when(value.rlike(_ONE_BRACE), F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


def _is_object(value: Column, parsed: Column) -> Column:
    return (
        parsed.isNotNull()
        & parsed[_CORRUPT].isNull()
        & F.coalesce(value.rlike(_OBJECT_END), F.lit(False))
        & _is_one_value(value)
    )


def _string_member(member: Column) -> Column:
    """The content of a VARIANT member when it holds a JSON string, else null."""
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), member.cast("string"))


def parse_json(value: Column | str) -> Column:
    """The JSON parse of a message: ``monitor_id`` (VARIANT), ``speed`` (text)
    and the corrupt-record marker.  Select it as a column of its own so that
    the parse runs once per row, then derive fields with :func:`message_fields`.
    """
    return F.from_json(_col(value), MESSAGE_SCHEMA, JSON_OPTIONS)


def message_fields(parsed: Column, value: Column | str) -> Column:
    """Struct ``(is_object, monitor_id, speed_text)`` used for validation.

    ``speed_text`` is the text of the speed member: a string's content or a
    number's literal (other JSON values give their JSON text, which never
    passes as digits).
    """
    obj = _is_object(_col(value), parsed)
    return F.struct(
        obj.alias("is_object"),
        F.when(obj, _string_member(parsed["monitor_id"])).alias("monitor_id"),
        F.when(obj, parsed["speed"]).alias("speed_text"),
    )


def parse_message(value: Column | str) -> Column:
    """:func:`message_fields` of :func:`parse_json` in one expression."""
    return message_fields(parse_json(value), value)


def decode_fields(parsed: Column, typed: Column, value: Column | str) -> Column:
    """Struct ``(is_object, monitor_id, speed_text)`` for reporting.

    Unlike :func:`message_fields`, ``speed_text`` is null unless the member is
    a JSON string or number; ``typed`` is the message parsed with ``speed`` as
    a VARIANT (``TYPED_SCHEMA``) to learn its JSON type.  Numbers stay as written.
    """
    obj = _is_object(_col(value), parsed)
    speed_type = F.schema_of_variant(typed["speed"])
    scalar = (speed_type == F.lit("STRING")) | speed_type.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return F.struct(
        obj.alias("is_object"),
        F.when(obj, _string_member(parsed["monitor_id"])).alias("monitor_id"),
        F.when(obj & scalar, parse_json(with_quoted_numbers(value))["speed"]).alias("speed_text"),
    )


def with_quoted_numbers(value: Column | str) -> Column:
    """The message with its numbers as JSON strings, so that no parser rewrites them."""
    return F.regexp_replace(_col(value), _NUMBER, '$1"$2"')


def speed_value(speed_text: Column | str) -> Column:
    """The integer speed when the text is 1-10 ASCII digits within range."""
    t = _col(speed_text)
    n = F.when(t.rlike(_DIGITS), t.try_cast("bigint"))
    return F.when(n <= F.lit(MAX_SPEED), n.cast("int"))


def reject_reason(msg: Column) -> Column:
    """The first reason a parsed message is not a valid reading, else null."""
    return (
        F.when(~msg["is_object"], F.lit(NOT_JSON))
        .when(msg["monitor_id"].isNull() | (msg["monitor_id"] == F.lit("")), F.lit(MISSING_MONITOR_ID))
        .when(msg["speed_text"].isNull(), F.lit(MISSING_SPEED))
        .when(speed_value(msg["speed_text"]).isNull(), F.lit(BAD_SPEED))
    )


def is_plain(value: Column | str) -> Column:
    """Whether a message is one ``monitor_id`` and one ``speed`` without more, so a valid reading."""
    return F.coalesce(_col(value).rlike(_PLAIN), F.lit(False))


def plain_fields(value: Column | str) -> tuple[Column, Column]:
    """The texts of ``monitor_id`` and ``speed`` of a plain message; the first is empty for others.

    One pattern tells plain messages, whose texts are then cut out at their quotes.
    """
    value = _col(value)
    after_id = F.substring_index(value, '"monitor_id":"', -1)
    after_speed = F.substring_index(value, '"speed":', -1)
    plain_id = F.when(is_plain(value), F.substring_index(after_id, '"', 1)).otherwise(F.lit(""))
    return plain_id, F.btrim(F.substring_index(after_speed, ",", 1), F.lit('"}'))


def read_message(value: Column | str, plain_id: Column | str, plain_speed: Column | str) -> Column:
    """Struct ``(monitor_id, speed, reason)`` of a message, given its :func:`plain_fields`.

    Only a message that is not plain, but ends like an object, is parsed as JSON.  The
    parse and its fields are lambda variables, so each is computed once.
    """
    value, plain_id, plain_speed = map(_col, (value, plain_id, plain_speed))

    def reading(monitor_id: Column, speed: Column, reason: Column) -> Column:
        return F.struct(monitor_id.alias("monitor_id"), speed.alias("speed"), reason.alias("reason"))

    def once(column: Column, result) -> Column:
        return F.transform(F.array(column), result)[0]

    def of_fields(msg: Column) -> Column:
        return reading(msg["monitor_id"], speed_value(msg["speed_text"]), reject_reason(msg))

    none = F.lit(None).cast("string")
    return (
        F.when(plain_id != "", reading(plain_id, plain_speed.try_cast("int"), none))
        .when(value.rlike(_OBJECT_END), once(parse_json(value), lambda parsed: once(message_fields(parsed, value), of_fields)))
        .otherwise(reading(none, none.cast("int"), F.lit(NOT_JSON)))
    )


def encode_reading(monitor_id: Column | str, speed: Column | str) -> Column:
    """Canonical message text: ``{"monitor_id":"<id>","speed":"<sss>"}``.

    The speed is written in decimal, left-padded with zeros to at least three
    digits.  ``to_json`` escapes the id as JSON requires.
    """
    return F.to_json(
        F.struct(
            _col(monitor_id).alias("monitor_id"),
            F.format_string("%03d", _col(speed)).alias("speed"),
        )
    )
