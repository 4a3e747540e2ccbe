"""JSON message payloads of the metric topics.

A payload is one UTF-8 JSON object holding ``ts``, ``server_id`` and the
topic's measures. Decoding is done once with Spark's JSON reader into VARIANT,
which keeps the JSON type of every value, so each message can be checked in
order:

1. ``not_json``: NULL value, invalid UTF-8, or not exactly one JSON object
   (``NaN`` and ``Infinity`` tokens are accepted);
2. ``missing_field``: ``ts``, ``server_id`` or one of the topic's measures is
   absent;
3. ``bad_type``: ``ts`` or ``server_id`` is neither a string nor null, or a
   measure is neither a number nor null.

Extra keys never fail a message. ``NaN`` and infinite measures decode to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.sources.families import FAMILIES, MEASURES

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_INF = float("inf")


def value_text(value: Column) -> Column:
    """Binary payload as text, invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(value: Column) -> Column:
    """The payload and a closing 0 as an array of VARIANT; anything else if the payload is not one JSON value.

    The JSON reader stops after the first value of a text. As an element of an
    array that something follows, the payload must be one value to its very end.
    """
    return F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit(",0]")), "array<variant>", _PARSE_OPTIONS)


def payload_fields(payload: Column, text: str = "variant", number: str = "variant") -> Column:
    """Both texts and all measures of the payload as a struct of the given types, in one pass; NULL if it is no object.

    A field that is absent or cannot be converted is NULL. As VARIANT, a JSON
    null is kept apart from an absent field.
    """
    fields = [f"{name}: {text}" for name in ("ts", "server_id")] + [f"{name}: {number}" for name in MEASURES]
    return F.try_variant_get(F.get(payload, F.lit(0)), "$", f"struct<{', '.join(fields)}>")


def _is_text_or_null(v: Column) -> Column:
    return F.schema_of_variant(v).isin("STRING", "VOID")


def _is_number_or_null(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.startswith("DECIMAL") | kind.isin("VOID", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _measures_of(topic: Column) -> list[tuple[Column, str]]:
    """(condition, measure) pairs: which measures a topic requires."""
    return [(topic == F.lit(fam.topic), m) for fam in FAMILIES for m in fam.measures]


def reject_reason(topic: Column, value: Column, payload: Column, fields: Column | None = None) -> Column:
    """First failed check for a message on a metric topic, NULL when valid.

    ``fields`` are those of the payload as VARIANT, where a column already holds them.
    """
    fields = payload_fields(payload) if fields is None else fields
    one_object = (F.size(payload) == 2) & fields.isNotNull()
    not_json = value.isNull() | ~F.is_valid_utf8(value.cast("string")) | ~F.coalesce(one_object, F.lit(False))
    missing = fields["ts"].isNull() | fields["server_id"].isNull()
    bad_type = ~_is_text_or_null(fields["ts"]) | ~_is_text_or_null(fields["server_id"])
    for is_topic, m in _measures_of(topic):
        missing = missing | (is_topic & fields[m].isNull())
        bad_type = bad_type | (is_topic & ~_is_number_or_null(fields[m]))
    return (
        F.when(not_json, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
    )


def finite(number: Column) -> Column:
    """A double; NaN and infinities give NULL."""
    return F.when(F.abs(number) < F.lit(_INF), number)


def encode_payload(ts: Column, server_id: Column, measures: dict[str, Column]) -> Column:
    """UTF-8 JSON object bytes, keeping NULL fields as JSON null."""
    fields = [ts.alias("ts"), server_id.alias("server_id")] + [c.alias(k) for k, c in measures.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
