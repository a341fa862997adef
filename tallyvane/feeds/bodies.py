"""Strict, lossless parsing of JSON response bodies.

Validity is determined solely by ``from_json``. This module works around two of its behaviours: it
ignores trailing content after the first value, and it reformats unquoted numbers, so that 1e3
becomes "1000.0" and 123456789.5 becomes "1.234567895E8".
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyvane.feeds.formats import Feed

# Randomly generated at import time, so it cannot collide with the content of a response body.
_SENTINEL_KEY = f"s{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL_KEY}_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_INTEGER_PART = r"-?(?:0|[1-9][0-9]*+)"
_FRACTION_AND_EXPONENT = r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*[,\]}])"
_ESCAPED_SURROGATE_PAIR = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"


def parse_body(body: Column, feed: Feed, keys: Sequence[str] | None) -> Column:
    """Parse a body into a struct of ``error_text`` and ``records``, or null for invalid JSON.

    Each record is a struct of ``keys`` as strings, or a map of all its keys if ``keys`` is None.
    Null elements become null records. ``records`` is null if the body has an unexpected schema.
    """
    records_type = f"array<{_record_type(feed, keys)}>"
    if feed.is_one_record:
        body_type = _record_type(feed, keys)
    elif feed.records_key:
        body_type = f"struct<error: string, {feed.records_key}: {records_type}>"
    else:
        body_type = records_type

    def build_result(error_text: Column, records: Column) -> Column:
        return F.struct(error_text.alias("error_text"), records.alias("records"))

    def extract_payload(value: Column) -> Column:
        if feed.is_one_record:
            return build_result(value["error"], F.array(value))
        if feed.records_key:
            return build_result(value["error"], value[feed.records_key])
        return build_result(F.lit(None).cast("string"), value)

    def extract_error(value: Column) -> Column:
        return build_result(value["error"], F.lit(None).cast(records_type))

    non_string_keys = [
        f.key for f in feed.fields if f.data_type != "string" and f.key in (keys or ())
    ]
    # Only the few bodies that don't match the expected schema are reparsed to extract the error.
    return F.coalesce(
        _parse_strict_json(
            _quote_numbers(body, non_string_keys), body_type, extract_payload
        ),
        _parse_strict_json(body, "struct<error: string>", extract_error),
    )


def parse_raw_fields(body: Column) -> Column:
    """Parse a valid JSON object into a string map, keeping the last value of duplicate keys.

    Strings are decoded, numbers keep their original formatting, and nested values are compact JSON.
    """
    prefix_pattern = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    quoted_body = F.regexp_replace(
        body,
        f"{prefix_pattern}({_INTEGER_PART}{_FRACTION_AND_EXPONENT})",
        f'$1"{_SENTINEL_KEY}$2"',
    )

    def decode_surrogate_pair(text: Column, pair: Column) -> Column:
        return F.replace(
            text, pair, F.get_json_object(F.format_string('["%s"]', pair), "$[0]")
        )

    def restore_value(value: Column) -> Column:
        text = F.regexp_replace(
            value, f'^{_SENTINEL_KEY}|"{_SENTINEL_KEY}([^"]*)"', "$1"
        )
        # In nested values, the parser escapes non-BMP characters as surrogate pairs.
        pairs = F.array_distinct(
            F.regexp_extract_all(value, F.lit(_ESCAPED_SURROGATE_PAIR), 0)
        )
        return F.when(
            value.rlike(r"^[\[{]"), F.aggregate(pairs, text, decode_surrogate_pair)
        ).otherwise(text)

    def build_deduplicated_map(reversed_entries: Column) -> Column:
        last_entries = F.filter(
            reversed_entries,
            lambda entry, i: F.array_position(reversed_entries.key, entry.key) > i,
        )
        return F.transform_values(
            F.map_from_entries(last_entries), lambda _, value: restore_value(value)
        )

    entries = F.map_entries(F.from_json(quoted_body, "map<string, string>"))
    return _evaluate_once(F.reverse(entries), build_deduplicated_map)


def _parse_strict_json(
    body: Column, body_type: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse the body and apply ``extract``; null unless it is one JSON value of ``body_type``.

    The body is wrapped as the first of two entries in an envelope object. Any trailing content
    invalidates the JSON, adds an entry or drops the second entry, whose key cannot be forged.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"body":'),
        body,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed[_SENTINEL_KEY]) == F.lit(
            ["body", _SENTINEL_KEY]
        )
        return F.when(
            has_expected_keys & parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            extract(parsed[_SENTINEL_KEY]["body"]),
        )

    schema = (
        f"{_SENTINEL_KEY} map<string, {body_type}>, {_CORRUPT_RECORD_COLUMN} string"
    )
    return _evaluate_once(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def _quote_numbers(body: Column, keys: Sequence[str]) -> Column:
    """Quote decimal and exponent literals under ``keys`` to preserve their original formatting.

    A quoted key cannot occur inside a JSON string, so this never affects the body's validity.
    """
    if not keys:
        return body
    key_pattern = rf'"(?:{"|".join(keys)})"\s*+:\s*+'
    return F.regexp_replace(
        body,
        f"({key_pattern})({_INTEGER_PART}(?=[.eE]){_FRACTION_AND_EXPONENT})",
        '$1"$2"',
    )


def _record_type(feed: Feed, keys: Sequence[str] | None) -> str:
    if keys is None:
        return "map<string, string>"
    keys = [*feed.identified_by, *keys]
    if feed.is_one_record or not keys:
        keys.append("error")
    return (
        "struct<" + ", ".join(f"`{key}`: string" for key in dict.fromkeys(keys)) + ">"
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, binding it to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
