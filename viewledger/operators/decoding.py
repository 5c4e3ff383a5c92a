"""Parse page payloads into rows, with or without a known schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, inline_outer

from viewledger.functions import json_bodies, xml_bodies
from viewledger.functions.text import as_number
from viewledger.operators.calls import is_method
from viewledger.operators.paging import Pages
from viewledger.operators.validation import (
    JSON,
    XML,
    validate_pages,
    deduplicate_attempts,
    is_success,
)
from viewledger.schemas import SLICE_KEY


def explode_page_records(
    pages: DataFrame,
    list_name: str,
    schema: str,
    context_cols: Sequence[Column | str] = SLICE_KEY,
) -> DataFrame:
    """Explode a JSON payload array into rows of `context_cols` and the fields in the DDL `schema`."""
    return pages.select(
        *context_cols, inline(json_bodies.records("payload", list_name, schema))
    )


def cast_numeric_columns(*names: str, within: str = "") -> list[Column]:
    """Cast string columns, or fields of the struct `within`, to numbers, preserving their names."""
    prefix = f"{within}." if within else ""
    return [as_number(f"{prefix}{name}").alias(name) for name in names]


def parse_json_envelopes(responses: DataFrame) -> DataFrame:
    """Return the payload name, pagination fields and record count of each successful JSON page."""
    pages = validate_pages(responses.where(col("format") == JSON)).where(is_success())
    paging_schema = "page string, pages string, perpage string, total string"
    parsed = pages.withColumn("fields", json_bodies.decode("payload", paging_schema))
    envelopes = parsed.select(
        "response_id",
        "method",
        col("payload_name").alias("payload"),
        as_number("fields.page").alias("body_page"),
        *cast_numeric_columns("pages", "perpage", "total", within="fields"),
        json_bodies.count_list_entries(col("payload")).alias("records"),
    )
    return envelopes.distinct()


def extract_xml_fields(responses: DataFrame) -> DataFrame:
    """Return one row per attribute and child element of each record in successful XML pages.

    Spark's XML functions require field names up front, so this step runs in Python.
    """
    arrow_schema = pa.schema(
        [
            ("response_id", pa.int64()),
            ("record_no", pa.int32()),
            ("element", pa.string()),
            ("field", pa.string()),
            ("content", pa.string()),
        ]
    )

    def iter_fields(response_id: int, payload: str) -> Iterator[tuple]:
        for record_no, record in enumerate(
            xml_bodies.record_elements(payload), start=1
        ):
            for name, value in record.attrib.items():
                yield response_id, record_no, record.tag, f"@{name}", value
            for child in record:
                yield response_id, record_no, record.tag, child.tag, xml_bodies.get_direct_text(
                    child
                )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each page expands to hundreds of rows, so chunk the input to limit output batch size.
            for start in range(0, batch.num_rows, 500):
                pages = batch.slice(start, 500).to_pylist()
                if rows := [row for page in pages for row in iter_fields(**page)]:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    xml_responses = responses.where(col("format") == XML)
    attempts = deduplicate_attempts(
        xml_responses.select("response_id", "format", "http_status", "body")
    )
    successful_pages = (
        validate_pages(attempts).where(is_success()).select("response_id", "payload")
    )
    return successful_pages.mapInArrow(
        parse_batches,
        "response_id bigint, record_no int, element string, field string, content string",
    )


def flatten_records(
    pages: Pages,
    method: str,
    payload_name: str,
    list_name: str,
    keep_fields: Sequence[str],
    expand_field: str,
) -> DataFrame:
    """Flatten a paginated list to one row per field of the object `expand_field`, retaining `keep_fields`.

    A record whose object is missing or empty produces one row with null `field` and `content`.
    """
    matching_pages = pages.where(is_method(method)).where(
        col("payload_name") == payload_name
    )
    schema = ", ".join(
        f"`{name}` string" for name in dict.fromkeys([*keep_fields, expand_field])
    )
    expanded = inline_outer(
        json_bodies.extract_dynamic_fields(col(f"`{expand_field}`"))
    )
    keep_cols = (f"`{name}`" for name in keep_fields)
    return explode_page_records(matching_pages, list_name, schema).select(
        *SLICE_KEY, *keep_cols, expanded
    )
