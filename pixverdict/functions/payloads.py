"""JSON payloads: lossless encoding, and stricter decoding than Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName, col, let
from pixverdict.schemas import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_DEPTH_OPTIONS = {"maxNestingDepth": str(2**31 - 1)}

# JSON value types accepted for each field type, as regexes over the output of schema_of_variant.
_COMPATIBLE_TYPE_PATTERNS = {
    "string": "STRING",
    "int": "BIGINT",
    "double": "BIGINT|DECIMAL.*|DOUBLE",
    "boolean": "BOOLEAN",
}
_STRING_ARRAY_TYPE = "array<string>"


def encode_payload(*fields: ColumnOrName) -> Column:
    """Serialise the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _parse_value(text: ColumnOrName, ddl: str, options: Mapping[str, str]) -> Column:
    """Parse JSON into ``value``, ``ended`` (the parser read past the value) and ``misfit`` (any corrupt record)."""
    return F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"ended":true}')),
        f"value {ddl}, ended boolean, misfit string",
        {**options, "columnNameOfCorruptRecord": "misfit"},
    )


def _parse_json_object(
    text: ColumnOrName,
    fields: Mapping[str, str],
    options: Mapping[str, str],
    all_fit: bool = False,
) -> Column:
    """Parse ``text`` as exactly one JSON object, or return null. With ``all_fit``, a schema mismatch also returns null.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the text is parsed both wrapped
    in an array and wrapped in an object: only trailing whitespace is valid in both.

    They also reject nesting deeper than 1,000 levels. Fields outside the schema are skipped and may safely be deeper,
    so rejected text is parsed again without that limit. Converting one of ``fields`` is recursive and would fail the
    task, so they are first read as strings, which still enforces the depth limit.
    """

    def parse(options: Mapping[str, str]) -> Column:
        def get_valid_value(parsed: Column) -> Column:
            return F.when(
                parsed["misfit"].isNull() if all_fit else parsed["ended"],
                parsed["value"],
            )

        return let(
            _parse_value(text, f"struct<{to_ddl(fields)}>", options), get_valid_value
        )

    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    string_ddl = to_ddl(dict.fromkeys(fields, "string"))
    as_strings = _parse_value(
        wrapped,
        f"array<struct<{string_ddl}>>",
        _STRICT_JSON_OPTIONS | _UNLIMITED_DEPTH_OPTIONS,
    )
    can_retry = let(
        as_strings,
        lambda parsed: parsed["misfit"].isNull() & (F.array_size(parsed["value"]) == 1),
    )
    result = F.when(F.json_array_length(wrapped) == 1, parse(options)).when(
        can_retry, parse({**options, **_UNLIMITED_DEPTH_OPTIONS})
    )
    return F.when(col(text).rlike(r"^\s*\{"), result)


def decode_row(text: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """Parse one JSON object into a struct with Spark's type coercion. Null if malformed or on a schema mismatch."""
    return _parse_json_object(
        text, fields, {"allowSingleQuotes": "false"}, all_fit=True
    )


def decode_payload(text: ColumnOrName, fields: Mapping[str, str]) -> Column:
    """Parse the text into a struct of ``fields``, or return null unless it is exactly one JSON object.

    A field is null if it is missing or has the wrong type: strings, numbers and booleans are never coerced. Unknown
    fields are ignored regardless of nesting depth. For duplicate keys, the last value is used.
    """
    # Variants have a size limit and arrays do not, so read an array as one variant per element.
    raw_types = {
        name: "array<variant>" if dtype == _STRING_ARRAY_TYPE else "variant"
        for name, dtype in fields.items()
    }

    def cast_field(raw: Column, name: str) -> Column:
        if fields[name] == _STRING_ARRAY_TYPE:
            # A duplicate key with a non-array value does not overwrite an earlier array, so check the last raw value.
            last_is_array = F.from_json(
                text, to_ddl({name: "string"}), _UNLIMITED_DEPTH_OPTIONS
            )[name].startswith("[")
            type_matches = F.forall(
                raw[name],
                lambda element: F.schema_of_variant(element).isin("STRING", "VOID"),
            )
            return F.when(
                type_matches & last_is_array, raw[name].cast(_STRING_ARRAY_TYPE)
            )
        type_matches = F.schema_of_variant(raw[name]).rlike(
            f"^({_COMPATIBLE_TYPE_PATTERNS[fields[name]]})$"
        )
        return F.when(type_matches, F.try_variant_get(raw[name], "$", fields[name]))

    def build_record(raw: Column) -> Column:
        return F.when(
            raw.isNotNull(),
            F.struct(*(cast_field(raw, name).alias(name) for name in fields)),
        )

    return let(_parse_json_object(text, raw_types, _STRICT_JSON_OPTIONS), build_record)
