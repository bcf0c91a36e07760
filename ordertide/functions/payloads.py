"""Column expressions for JSON payloads: strict parsing that never raises, and lossless encoding."""

from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    to_json,
    try_validate_utf8,
    when,
)

from ordertide.model import EVENT_FIELDS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel field with a random value, so producers cannot forge it.
_SEAL_NAME, _SEAL = "_seal", token_hex(6)

_NORMALISED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'

# Producers write UTC with no offset. Keep microseconds, since the timestamp identifies the event.
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def payload_text(payload: Column) -> Column:
    """Decode the payload to a string; null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_with_sentinel(
    text: Column, field_types: Mapping[str, str] | None = None
) -> Column:
    """Parse `[text,sentinel]` as a JSON array, to be unwrapped by `extract_single_object`.

    Spark's parser stops after the first value and ignores trailing content. Inside the array,
    trailing bytes are a syntax error, a second object changes the length, and input that closes
    the array early loses the sentinel. Without `field_types`, all fields are read as strings.
    """
    if field_types is None:
        element_type = "map<string, string>"
    else:
        fields = {**field_types, _SEAL_NAME: "string"}
        element_type = (
            "struct<"
            + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
            + ">"
        )
    wrapped = concat(lit("["), text, lit(f',{{"{_SEAL_NAME}":"{_SEAL}"}}]'))
    return from_json(wrapped, f"array<{element_type}>", _STRICT_JSON)


def extract_single_object(parsed: Column) -> Column:
    """Unwrap a `parse_with_sentinel` result; null unless the input was exactly one object."""
    is_single_object = (size(parsed) == 2) & (get(parsed, 1)[_SEAL_NAME] == _SEAL)
    return when(is_single_object, get(parsed, 0))


def is_well_formed(text: Column) -> Column:
    """Check JSON syntax by parsing `text` with no payload fields, so no errors are tolerated."""
    return parse_with_sentinel(text, {}).isNotNull()


def may_be_normalised_number(member: Column) -> Column:
    """Return true where a field read as a string could be a number the parser reformatted."""
    return (member < ":") & member.rlike(_NORMALISED_NUMBER_PATTERN)


def quote_numbers(text: Column) -> Column:
    """Quote every number in well-formed JSON so that parsing preserves its original text."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def tag_strings(text: Column) -> Column:
    """Insert a space after every quote, so all strings start with one and the JSON stays valid.

    This lets `json_type` infer the type of fields read as strings, even telling "2" from 2.
    """
    return replace(text, lit('"'), lit('" '))


def json_type(member: Column) -> Column:
    """Return the JSON type of a field that was read as a string after `tag_strings`."""
    first_char = substring(member, 1, 1)
    return (
        when(member.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def encode_event() -> Column:
    """Serialise the seven event columns as a UTF-8 JSON object, omitting null fields."""
    return to_json(struct(*EVENT_FIELDS), _JSON_TIMESTAMP_OPTIONS).cast("binary")
