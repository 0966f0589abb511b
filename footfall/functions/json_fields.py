"""Strict JSON object parsing with Spark's built-in parser.

By default, ``from_json`` ignores trailing content after the first value and coerces numbers to strings. This
module parses fields as variants, which preserve their JSON type, and casts them only if that type matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

# Spark settings required while parsing. Without them, the whole record is treated as malformed if a requested
# field holds an object with duplicate keys.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    # Lift the parser limits so that size alone never makes a record malformed.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Input of up to this many bytes cannot exceed the parser's depth or length limits, and no requested key is longer.
_MAX_KEY_LENGTH = 1000

# Capture everything before the next key that is too long or holds a nested value or oversized number, then match it.
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_USABLE_KEY_PATTERN = rf'"{_JSON_CHAR_PATTERN}{{0,{_MAX_KEY_LENGTH}}}+"(?!\s*+:\s*+(?:[\[{{]|[-.\d]{{100}}))'
_STRING_VALUE_PATTERN = rf'"{_JSON_CHAR_PATTERN}*+"(?!\s*+:)'
_NEXT_UNUSABLE_KEY_PATTERN = rf'\G((?:[^"]++|{_USABLE_KEY_PATTERN}|{_STRING_VALUE_PATTERN})*+)"{_JSON_CHAR_PATTERN}*+"'

# Matches yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because the calendar has no year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_json_object(json_text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of variants, or null unless the input is exactly one JSON object.

    The input is wrapped in an array whose second element holds the input's checksum. The parser only finds the
    checksum at that position if the input is a single value with no trailing content.
    """
    checksum = md5(json_text)
    item_schema = StructType(
        [StructField(name, VariantType()) for name in field_names]
    ).add("_seal", "string")
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("malformed", "string")
    )
    envelope = concat(
        lit('{"items":['),
        _blank_unusable_keys(json_text),
        lit(',{"_seal":"'),
        checksum,
        lit('"}]}'),
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["malformed"].isNull()
            & (size(items) == 2)
            & (get(items, 1)["_seal"] == checksum)
        )
        return when(is_valid, get(items, 0))

    # Bind the parsed value to a lambda argument so that Spark does not re-parse it for every reference.
    return transform(
        array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
        extract_payload,
    )[0]


def cast_json_value(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to an integer, string or ``timestamp_ntz``. Return null on a type mismatch or if out of range."""
    json_type = schema_of_variant(variant)
    if isinstance(data_type, IntegralType):
        return when(json_type == "BIGINT", variant.try_cast(data_type))
    string_value = when(json_type == "STRING", variant.try_cast("string"))
    if isinstance(data_type, StringType):
        return string_value
    if isinstance(data_type, TimestampNTZType):
        return regexp_extract(string_value, _TIMESTAMP_PATTERN, 0).try_cast(data_type)
    raise TypeError(f"no JSON form is defined for {data_type.simpleString()}")


def _blank_unusable_keys(json_text: Column) -> Column:
    """Replace keys that cannot yield a usable value with empty strings, without affecting JSON validity.

    The parser rejects very long keys regardless of its settings, and would overflow the stack when building a
    deeply nested value. Fields that are not in the schema are only validated and skipped.
    """
    sanitised = regexp_replace(json_text, _NEXT_UNUSABLE_KEY_PATTERN, '$1""')
    return when(octet_length(json_text) > _MAX_KEY_LENGTH, sanitised).otherwise(
        json_text
    )
