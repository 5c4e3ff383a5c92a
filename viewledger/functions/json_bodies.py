"""Parse JSON response bodies.

The API quotes numbers inconsistently, so every leaf field is read as a string and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    contains,
    expr,
    from_json,
    get,
    json_array_length,
    left,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viewledger.functions.reuse import let

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'{STRING_PATTERN}|[{{}}\[\],:]|[^"{{}}\[\],:]++'


def decode(document: Column | str, schema: str) -> Column:
    """Parse JSON with a DDL schema. Fields that are missing or do not match the schema are null."""
    return from_json(document, schema, _OPTIONS)


def field(document: Column | str, name: str) -> Column:
    """Extract a JSON field as a string, skipping the parse if the object cannot contain `name`."""
    may_contain_field = contains(document, lit(name)) | contains(document, lit("\\"))
    return when(may_contain_field, decode(document, f"`{name}` string")[name])


def object_fields(document: Column) -> Column:
    """Return top-level fields as (`key`, `value`) strings, or null if not a single JSON object.

    Spark's parser can skip values of any depth, but fails to extract deeply nested ones as strings.
    If it fails on a well-formed document, fall back to splitting on top-level commas and colons.
    """

    def to_entries(parts: Column) -> Column:
        pairs = transform(parts, lambda key, i: struct(key, get(parts, i + 1)))
        entries = F.filter(pairs, lambda _, i: i % 2 == 0)
        return entries.cast("array<struct<key string, value string>>")

    is_well_formed = _parse_strict(document, "struct<landed string>").isNotNull()
    fallback_entries = when(is_well_formed, let(_split_top_level(document), to_entries))
    return coalesce(
        map_entries(_parse_strict(document, "map<string,string>")), fallback_entries
    )


def get_field_value(fields: Column, name: str) -> Column:
    """Return the value of the first entry in `fields` whose key is `name`."""
    return get(F.filter(fields, lambda entry: entry["key"] == name), 0)["value"]


def payload_entry(fields: Column, body: Column) -> Column:
    """Return the first object-valued entry in a body's `fields` as a (`key`, `value`) struct."""

    def find_first_object(typed_fields: Column) -> Column:
        return get(
            F.filter(
                fields,
                lambda _, i: _is_enclosed_by(get(typed_fields, i)["value"], "{}"),
            ),
            0,
        )

    # Once unquoted, a string can look like an object. Reparse only bodies that may contain one.
    is_ambiguous = body.contains('"{') | body.contains(r'"\u007')
    return let(
        when(is_ambiguous, _fields_with_string_markers(body)).otherwise(fields),
        find_first_object,
    )


def count_list_entries(document: Column) -> Column:
    """Return the total number of elements in a JSON object's top-level arrays."""

    def add_array_length(total: Column, entry: Column) -> Column:
        value = entry["value"]
        length = coalesce(json_array_length(value), array_size(_split_top_level(value)))
        return total + when(_is_enclosed_by(value, "[]"), length).otherwise(0)

    zero = lit(0).cast("long")
    return coalesce(
        aggregate(_fields_with_string_markers(document), zero, add_array_length), zero
    )


def records(document: Column | str, array_name: str, fields_ddl: str) -> Column:
    """Parse the named array of a JSON object into structs with the fields in `fields_ddl`.

    A single non-object element makes the parser reject the whole array. In that case, each element
    is reparsed separately to preserve the valid records.
    """
    parsed_records = decode(document, f"`{array_name}` array<struct<{fields_ddl}>>")[
        array_name
    ]
    raw_records = decode(document, f"`{array_name}` array<string>")[array_name]
    return coalesce(
        parsed_records,
        transform(raw_records, lambda entry: decode(entry, f"struct<{fields_ddl}>")),
    )


def extract_json_records(document: Column, *path: str) -> Column:
    """Return the elements of the array at the given field path as JSON strings."""

    def parse_array(text: Column) -> Column:
        wrapped = concat(lit('{"entries":'), text, lit("}"))
        parsed = _parse_strict(wrapped, "struct<landed string, entries array<string>>")[
            "entries"
        ]
        return when(text.startswith("["), coalesce(parsed, _split_top_level(text)))

    for name in path:
        document = get_field_value(let(document, object_fields), name)
    return let(document, parse_array)


def extract_dynamic_fields(document: Column) -> Column:
    """Return all fields of an object with dynamic keys as (`field`, `content`) structs.

    `content` is the text of a string or integer value, and null for any other type.
    """

    def strip_marker(text: Column) -> Column:
        return left(text, F.length(text) - 1)

    def parse_entry(marked_entry: Column) -> Column:
        text = marked_entry["value"]
        content = when(text.endswith("$"), strip_marker(text)).when(
            text.rlike(r"\A-?[0-9]+\z"), text
        )
        return struct(
            strip_marker(marked_entry["key"]).alias("field"), content.alias("content")
        )

    return transform(_fields_with_string_markers(document), parse_entry)


def _is_enclosed_by(text: Column, brackets: str) -> Column:
    return text.startswith(brackets[0]) & text.endswith(brackets[1])


def _parse_strict(document: Column, schema: str) -> Column:
    """Parse a document, returning null unless all of it parses. `schema` must accept `landed`.

    The parser ignores trailing content after the first value. To detect it, the document is wrapped
    in an array that must end with a sentinel the document cannot contain: its own hash.
    """
    digest = xxhash64(document).cast("string")
    wrapped = concat(lit("["), document, lit(',{"landed":"'), digest, lit('"}]'))

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1)["landed"] == digest), parsed[0]
        )

    return let(decode(wrapped, f"array<{schema}>"), unwrap_if_valid)


def _fields_with_string_markers(document: Column) -> Column:
    """Return `object_fields` with `$` appended to strings to distinguish them from other types."""
    return let(
        regexp_replace(document, f'({STRING_PATTERN[:-1]})"', r'$1\$"'), object_fields
    )


def _split_top_level(document: Column) -> Column:
    """Split well-formed JSON into strings: an array's elements, or an object's keys and values."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        position = state["place"] + 1
        is_boundary = when(depth == 0, token.isin("}", "]")).when(
            depth == 1, token.isin(*"{[,:")
        )
        boundaries = when(is_boundary, array_append(state["cuts"], position)).otherwise(
            state["cuts"]
        )
        return struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def split_tokens(tokens: Column) -> Column:
        def extract_parts(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 2, size(boundaries)),
                lambda end, i: array_join(
                    F.slice(tokens, boundaries[i] + 1, end - boundaries[i] - 1), ""
                ),
            )

        initial_state = expr(
            "CAST((0, 0, array()) AS struct<depth int, place int, cuts array<int>>)"
        )
        return let(aggregate(tokens, initial_state, scan_token)["cuts"], extract_parts)

    def decode_part(part: Column) -> Column:
        scalar = get(decode(concat(lit("["), part, lit("]")), "array<string>"), 0)
        return when(part.rlike(r"\A\s*[{\[]"), btrim(part, lit(" \t\r\n"))).otherwise(
            scalar
        )

    return transform(
        let(regexp_extract_all(document, lit(_TOKEN_PATTERN), 0), split_tokens),
        decode_part,
    )
