"""Strict JSON parsing with an explicit schema."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    sha1,
    size,
    struct,
    when,
)

from moodwire.functions.reuse import bind_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Captures the text before the next number outside a string literal, then the number itself.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Matches Spark's output for a number it parsed as a double, or for a signed zero.
NORMALIZED_NUMBER_PATTERN = r'\A(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")\z'


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` as a struct, or null unless it is exactly one object matching ``schema_ddl``.

    A string field accepts any value as its JSON text. If all fields are strings, null therefore
    means that ``text`` is not a valid JSON object.

    By default, ``from_json`` ignores content after the first object and returns partial results
    for truncated input. To detect both, the text is parsed in an array between two sentinels that
    contain its hash. Input that closes or extends the array cannot forge those sentinels.
    """

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
        objects_json = concat_ws(",", sentinel, text, sentinel)
        envelope = from_json(
            concat(lit('{"objects":['), objects_json, lit("]}")),
            f"objects array<struct<{schema_ddl}, _seal string>>, error string",
            STRICT_JSON_OPTIONS,
        )

        def extract_payload(parsed: Column) -> Column:
            objects = parsed["objects"]
            sentinels_match = (get(objects, 0)["_seal"] == digest) & (
                get(objects, 2)["_seal"] == digest
            )
            is_valid = parsed["error"].isNull() & (size(objects) == 3) & sentinels_match
            return when(is_valid, get(objects, 1).dropFields("_seal"))

        return bind_once(envelope, extract_payload)

    return bind_once(sha1(text), parse_with_sentinels)


def parse_string_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse string fields with ``parse_object``, preserving the original formatting of numbers.

    Spark normalizes ``1.50`` to ``1.5``. The rare objects that may contain such a value are parsed
    a second time with their numbers quoted.
    """
    schema_ddl = ", ".join(f"{name} string" for name in field_names)

    def restore_number_format(parsed: Column) -> Column:
        def merge_fields(quoted: Column) -> Column:
            values = (
                when(needs_reparse[name], quoted[name]).otherwise(parsed[name])
                for name in field_names
            )
            return struct(
                *(value.alias(name) for name, value in zip(field_names, values))
            )

        needs_reparse = {
            name: parsed[name].rlike(NORMALIZED_NUMBER_PATTERN) for name in field_names
        }
        reparsed = from_json(
            regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"'), schema_ddl
        )
        return when(
            reduce(or_, needs_reparse.values()), bind_once(reparsed, merge_fields)
        ).otherwise(parsed)

    return bind_once(parse_object(text, schema_ddl), restore_number_format)
