"""Decode payloads into typed events, with optional validation. Supports batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline, struct, when

from ordertide.functions.events import has_known_type, all_not_null
from ordertide.functions.payloads import (
    is_well_formed,
    may_be_normalised_number,
    parse_with_sentinel,
    payload_text,
    quote_numbers,
    extract_single_object,
)
from ordertide.functions.times import parse_iso
from ordertide.model import EVENT_DETAILS, EVENT_FIELD_TYPES, EVENT_FIELDS

_JSON_FIELD_TYPES = {**EVENT_FIELD_TYPES, "event_time": "string"}


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so later filters reuse them.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    would reparse every payload for each filter. It does not inline a generator's output.
    """
    packed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(packed)))


def _with_parsed_json(
    rows: DataFrame, payload_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add `_object`, a struct of `fields` for each payload that is a single JSON object.

    Spark returns null for a field with the wrong type, but also for a syntax error inside a
    field. The few payloads with a null field therefore get an extra well-formedness check.
    """
    text = payload_text(col(payload_col))
    parsed = col("_object")
    is_complete = all_not_null(*(f"_object.{name}" for name in fields))
    return (
        rows.drop(*fields)
        .withColumn(
            "_object",
            parse_with_sentinel(
                text, {name: _JSON_FIELD_TYPES[name] for name in fields}
            ),
        )
        .withColumn("_object", extract_single_object(parsed))
        .withColumn(
            "_object",
            when(is_complete | parsed.isNull() | is_well_formed(text), parsed),
        )
    )


def _extract_typed_field(name: str, payload_col: str) -> Column:
    field = col("_object")[name]
    if EVENT_FIELD_TYPES[name] != "string":
        return parse_iso(field) if name == "event_time" else field
    # Spark would normalise 1.5 and 1.50 to the same ID. Reparse only payloads that may be affected.
    quoted = from_json(quote_numbers(col(payload_col).cast("string")), f"{name} string")
    return when(may_be_normalised_number(field), quoted[name]).otherwise(field)


def _extract_typed_fields(fields: Sequence[str], payload_col: str) -> dict[str, Column]:
    return {name: _extract_typed_field(name, payload_col) for name in fields}


def decode(
    rows: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    payload_col: str = "msg_value",
) -> DataFrame:
    """Parse the event `fields` from `payload_col` into columns, keeping every row.

    A payload that is not exactly one complete JSON object yields null for all fields. A missing
    or wrongly typed field yields null for that field only. Strings are never trimmed or
    case-folded.
    """
    parsed = _with_parsed_json(rows, payload_col, fields)
    return with_pushdown_barrier(
        parsed, **_extract_typed_fields(fields, payload_col)
    ).drop("_object")


def decode_and_validate(rows: DataFrame, payload_col: str = "msg_value") -> DataFrame:
    """Decode payloads and add a validation failure `reason`.

    `reason` is the first match among malformed, missing_field, bad_timestamp and unknown_type,
    or null for a valid event. If quantity or price could not be decoded, `written` holds both
    as strings; only those few payloads are parsed a second time.
    """
    typed_fields = _extract_typed_fields(EVENT_FIELDS, payload_col)
    has_null_amount = typed_fields["quantity"].isNull() | typed_fields["price"].isNull()
    raw_amounts = from_json(
        col(payload_col).cast("string"), "quantity string, price string"
    )
    decoded = with_pushdown_barrier(
        _with_parsed_json(rows, payload_col, EVENT_FIELDS),
        **typed_fields,
        written=when(all_not_null("_object") & has_null_amount, raw_amounts),
        _is_object=all_not_null("_object"),
        _names_time=all_not_null("_object.event_time"),
    )
    invalid_quantity = col("quantity").isNull() & all_not_null("written.quantity")
    invalid_price = col("price").isNull() & all_not_null("written.price")
    reason = (
        when(~col("_is_object") | invalid_quantity | invalid_price, "malformed")
        .when(
            ~(all_not_null("order_id", *EVENT_DETAILS) & col("_names_time")),
            "missing_field",
        )
        .when(col("event_time").isNull(), "bad_timestamp")
        .when(~has_known_type(), "unknown_type")
    )
    return decoded.withColumn("reason", reason).drop(
        "_object", "_is_object", "_names_time"
    )
