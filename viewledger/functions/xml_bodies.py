"""Parse XML response bodies. Attributes map to fields prefixed with an underscore."""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    format_string,
    from_xml,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
    xxhash64,
)

from viewledger.functions.reuse import let

_PRESERVE_WHITESPACE_OPTIONS = {"ignoreSurroundingSpaces": "false"}

# Patterns for the XML prolog grammar.
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_COMMENT_OR_PI = r"(?s:<!--.*?-->|<\?.*?\?>)"
_NAME = r"[\p{L}_:][\p{L}\p{M}\p{N}_:.-]*+"
_DECLARATION = r"""(?x) \A ﻿? (?: <\?xml
    \s+ version \s*=\s* (["']) [\w.-]* \1
    (?: \s+ encoding \s*=\s* (["']) [A-Za-z][\w.-]* \2 )?
    (?: \s+ standalone \s*=\s* (["']) (?:yes|no) \3 )? \s* \?> )?"""
_EXTERNAL_ID = rf"(?:SYSTEM|PUBLIC\s++{_QUOTED})\s++{_QUOTED}"
_ANY_ENTITY = rf"ENTITY\s++(?:%\s++)?{_NAME}\s++(?:{_QUOTED}|{_EXTERNAL_ID}(?:\s++NDATA\s++{_NAME})?)"
_MARKUP_DECLARATION = rf"""(?:ELEMENT|ATTLIST|NOTATION)\s(?:[^<>"']++|{_QUOTED})++"""
_INTERNAL_SUBSET = rf"\[(?:\s++|{_COMMENT_OR_PI}|%{_NAME};|<!(?:{_ANY_ENTITY}|{_MARKUP_DECLARATION})\s*>)*+\]"
_DOCTYPE = rf"\A((?:\s++|{_COMMENT_OR_PI})*+)<!DOCTYPE\s++{_NAME}(?:\s++{_EXTERNAL_ID})?\s*+({_INTERNAL_SUBSET}|)\s*>"
_ENTITY = rf"<!ENTITY\s+({_NAME})\s+({_QUOTED})\s*>"

_ATTRIBUTES = rf"""(?:[^>"'/]++|{_QUOTED})*+"""
_NON_ELEMENT_CONTENT = rf"(?:[^<]++|{_COMMENT_OR_PI}|(?s:<!\[CDATA\[.*?\]\]>))*+"
_PAYLOAD_TAG = rf"\A{_NON_ELEMENT_CONTENT}<{_ATTRIBUTES}>{_NON_ELEMENT_CONTENT}(<[^/]{_ATTRIBUTES})"
_ROOT_SCHEMA = "struct<_stat string, err array<struct<_code string, _msg string>>>"
_ENVELOPE_SCHEMA = f"rsp array<{_ROOT_SCHEMA}>, xs_any array<string>, _VALUE array<string>, broken string"
# Max characters entity expansion may add. More is treated as an attack and leaves the page malformed.
_MAX_ENTITY_EXPANSION = 8 << 20


def decode(document: Column | str, schema: str) -> Column:
    """Parse XML with a DDL schema for the root element's content, preserving whitespace."""
    return from_xml(document, schema, _PRESERVE_WHITESPACE_OPTIONS)


def strip_prolog(body: Column) -> Column:
    """Remove the XML and DOCTYPE declarations from a body and expand the declared entities.

    Parsers differ mostly in how they handle these, so pages are validated and parsed in this form.
    """

    def strip_doctype(text: Column) -> Column:
        internal_subset = regexp_replace(
            regexp_extract(text, _DOCTYPE, 2), _COMMENT_OR_PI, ""
        )
        entities = regexp_extract_all(internal_subset, lit(_ENTITY), 0)

        def expand_entity(document: Column, entity: Column) -> Column:
            reference = regexp_replace(entity, _ENTITY, "&$1;")
            value = regexp_extract(regexp_extract(entity, _ENTITY, 2), "(?s).(.*).", 1)
            # Escape quotes in plain text so they cannot close an attribute that uses the entity.
            escaped = regexp_replace(
                regexp_replace(value, '"', "&quot;"), "'", "&apos;"
            )
            num_references = (
                length(document) - length(replace(document, reference))
            ) / length(reference)
            added_chars = (
                length(document) + num_references * length(value) - length(text)
            )
            replacement = when(value.contains("<"), value).otherwise(escaped)
            substituted = replace(document, reference, replacement)
            return when(added_chars <= _MAX_ENTITY_EXPANSION, substituted).otherwise(
                document
            )

        def expand_all(state: Column, _: Column) -> Column:
            """Run one pass on the (previous text, current text) state, unless it has converged."""
            next_state = array(state[1], aggregate(entities, state[1], expand_entity))
            return when(state[0] == state[1], state).otherwise(next_state)

        # Entities can reference other entities, so run up to one pass per entity.
        initial_state = array(text, regexp_replace(text, _DOCTYPE, "$1"))
        expanded = aggregate(entities, initial_state, expand_all)[1]
        return when(text.contains("<!DOCTYPE"), expanded).otherwise(text)

    return let(regexp_replace(body, _DECLARATION, ""), strip_doctype)


def root_element(document: Column) -> Column:
    """Return the root's `_stat` and `err` fields, or null if the document is not a single element.

    The parser ignores trailing content after the root. To detect it, the document is wrapped in an
    outer element named after its hash, which the document itself cannot close.
    """

    def extract_single_root(parsed: Column) -> Column:
        num_roots = sum(
            coalesce(array_size(parsed[name]), lit(0)) for name in ("rsp", "xs_any")
        )
        has_text_outside_root = concat_ws("", parsed["_VALUE"]).rlike(r"\S")
        root = coalesce(get(parsed["rsp"], 0), decode(document, _ROOT_SCHEMA))
        return when(
            parsed["broken"].isNull() & (num_roots == 1) & ~has_text_outside_root, root
        )

    wrapped = format_string("<e%1$x>%2$s</e%1$x>", xxhash64(document), document)
    options = {**_PRESERVE_WHITESPACE_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    return let(from_xml(wrapped, _ENVELOPE_SCHEMA, options), extract_single_root)


def payload_attribute(document: Column, name: str) -> Column:
    """Return an attribute of the root's first child, regardless of either element's tag name."""
    start_tag = regexp_extract(document, _PAYLOAD_TAG, 1)
    return decode(concat(start_tag, lit("/>")), f"`_{name}` string")[f"_{name}"]


def records(
    document: Column | str, payload: str, row_tag: str, fields_ddl: str
) -> Column:
    """Parse the `row_tag` children of the `payload` element into structs with `fields_ddl`."""
    parsed = decode(
        document, f"`{payload}` array<struct<`{row_tag}` array<struct<{fields_ddl}>>>>"
    )
    return get(parsed[payload], 0)[row_tag]


def extract_xml_records(
    document: Column | str,
    row_tag: str,
    attributes: Sequence[str],
    child_tags: Sequence[str],
) -> Column:
    """Extract the payload's `row_tag` records as structs of attributes and child text.

    Each of `child_tags` gives the direct text of the first matching child. This runs in Python
    because Spark's parser includes the markup of nested elements in a child's text.
    """
    field_names = [*(f"_{name}" for name in attributes), *child_tags]
    arrow_type = pa.list_(pa.struct(dict.fromkeys(field_names, pa.string())))

    def extract_fields(record: Element) -> tuple[str | None, ...]:
        text_by_tag = {child.tag: get_direct_text(child) for child in reversed(record)}
        return *map(record.get, attributes), *map(text_by_tag.get, child_tags)

    def parse_batch(documents: pa.Array) -> pa.Array:
        pages = map(record_elements, documents.to_pylist())
        return pa.array(
            [[extract_fields(r) for r in page if r.tag == row_tag] for page in pages],
            arrow_type,
        )

    return arrow_udf(
        parse_batch, f"array<struct<{', '.join(f'{n} string' for n in field_names)}>>"
    )(document)


def parse_tree(document: str) -> Element | None:
    """Return a document's root, or None if it is malformed. Namespace prefixes are not resolved."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def record_elements(document: str) -> list[Element]:
    """Return the children of the root's first child element."""
    root = parse_tree(document)
    return [] if root is None or len(root) == 0 else list(root[0])


def get_direct_text(element: Element) -> str:
    return "".join(filter(None, [element.text, *(child.tail for child in element)]))
