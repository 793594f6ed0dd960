"""JSON expressions for fetched pages and bronze envelopes.

A fetched page body is a JSON array of record objects. Bronze stores each
page as an *envelope*: an object whose keys are record positions and whose
values are ``{"0": record}``::

    {"0": {"0": {...}}, "1": {"0": {...}}, ...}

All parsing uses Spark's built-in JSON functions so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS_TYPE = "array<string>"
ENVELOPE_TYPE = "map<string,map<string,string>>"

# Reasons a fetched page cannot be landed, in the order they are tested.
REASON_HTTP_STATUS = "http_status"
REASON_NULL_BODY = "null_body"
REASON_INVALID_JSON = "invalid_json"
REASON_NOT_ARRAY = "not_array"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(body: Column | str, kind: str) -> Column:
    """The one JSON value that a text consists of; null if it is another kind or more follows."""
    inside = F.from_json(F.concat(F.lit("["), _c(body), F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(inside) == 1, inside[0])


def parse_records(body: Column | str) -> Column:
    """Body text -> array of record texts, null when the body is not a JSON array.

    Each element keeps its keys and explicit nulls; it is re-rendered JSON
    text, so escapes are normalised and numbers may be respelled.
    """
    return _whole(body, RECORDS_TYPE)


def array_elements(body: Column | str) -> Column:
    """Body text -> array of the JSON texts of its elements, of any kind; null when it is no JSON array."""
    records = parse_records(body)
    parsed = F.variant_get(F.try_parse_json(_c(body)), "$", "array<variant>")
    texts = F.transform(parsed, lambda x: F.coalesce(F.to_json(x), F.lit("null")))
    return F.when(is_object_array(records), records).when(records.isNotNull(), texts)


def is_object_array(records: Column | str) -> Column:
    """True when a parsed array holds only JSON objects (an empty array counts)."""
    arr = _c(records)
    return arr.isNotNull() & F.forall(
        arr, lambda x: x.isNotNull() & F.startswith(F.ltrim(x), F.lit("{"))
    )


def is_json(body: Column | str) -> Column:
    """True when the text is one JSON value of any kind."""
    inside = F.from_json(F.concat(F.lit("["), _c(body), F.lit("]")), RECORDS_TYPE, {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(inside) == 1, F.lit(False))


def encode_envelope(records: Column | str) -> Column:
    """Array of record texts -> envelope text ``{"<i>":{"0":<record>},...}``."""
    arr = _c(records)
    entries = F.transform(
        arr,
        lambda x, i: F.concat(F.lit('"'), i.cast("string"), F.lit('":{"0":'), x, F.lit("}")),
    )
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def parse_envelope(body: Column | str) -> Column:
    """Envelope text -> map of position -> map of inner key -> record text.

    Null when the text is not a JSON object whose values are all objects.
    """
    entries = _whole(body, ENVELOPE_TYPE)
    return F.when(F.forall(F.map_values(entries), lambda v: v.isNotNull()), entries)


def record_field(record: Column | str, field: str) -> Column:
    """One top-level field of a record's JSON text as text (null if absent)."""
    return F.from_json(_c(record), f"`{field}` string")[field]
