"""Validate response pages and classify failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, greatest, inline, lit, struct, when

from viewledger.functions import json_bodies, xml_bodies
from viewledger.functions.reuse import built_once, let
from viewledger.functions.text import as_number
from viewledger.schemas import VALIDATED_PAGE_SCHEMA

JSON = "json"
XML = "rest"
FAILURE_VERDICTS = ("http", "malformed", "service")


def is_success() -> Column:
    return col("verdict") == "ok"


def is_failure() -> Column:
    return col("verdict").isin(*FAILURE_VERDICTS)


def is_supported_format() -> Column:
    return col("format").isin(JSON, XML)


def validate_pages(responses: DataFrame) -> DataFrame:
    """Validate the body of every landed page, without raising on invalid content. Adds:

    verdict       'http' if the status is not 200, 'unchecked' for an unsupported format,
                  'malformed', 'service' for an error reported by the service, or 'ok'
    code, message the error details reported by the service
    payload       the JSON object that holds the result, or the XML document without its prolog
    payload_name  the key of that JSON object
    page_count    the call's total page count as reported by a valid page, at least 1

    Already validated pages are returned unchanged, so they can be used in place of raw responses.
    """
    if set(VALIDATED_PAGE_SCHEMA.names) <= set(responses.columns):
        return responses
    validated = responses.select("*", _parse_bodies())
    for step in _derived_columns():
        validated = validated.withColumns(step)
    return validated.drop("as_json", "as_xml", "entry")


def validate_for_storage(responses: DataFrame) -> DataFrame:
    """Validate pages and keep `body` only for failures, since valid pages have a `payload`."""
    return validate_pages(responses).withColumn("body", when(is_failure(), col("body")))


def deduplicate_attempts(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`, since an attempt may be landed more than once."""
    return responses.dropDuplicates(["response_id"])


def with_verdicts(responses: DataFrame) -> DataFrame:
    """Add only the `verdict`, `code` and `message` columns to the responses."""
    return validate_pages(responses).select(
        *responses.columns, "verdict", "code", "message"
    )


def get_failed_pages(responses: DataFrame) -> DataFrame:
    """Return deduplicated failed attempts with their call, page, body and verdict."""
    return deduplicate_attempts(with_verdicts(responses).where(is_failure()))


@built_once
def _parse_bodies() -> Column:
    """Parse bodies in a generator so the optimizer cannot inline the parsing into later filters."""
    body_format = when(col("http_status") == 200, col("format"))
    as_xml = let(
        xml_bodies.strip_prolog(col("body")),
        lambda text: struct(
            text.alias("text"), xml_bodies.root_element(text).alias("root")
        ),
    )
    parsed = struct(
        when(body_format == JSON, json_bodies.object_fields(col("body"))).alias(
            "as_json"
        ),
        when(body_format == XML, as_xml).alias("as_xml"),
    )
    return inline(array(parsed))


@built_once
def _derived_columns() -> list[dict[str, Column]]:
    """Return the columns to derive from parsed bodies; each step depends on the previous ones."""

    def select_by_format(json_expr: Column, xml_expr: Column) -> Column:
        return when(col("format") == JSON, json_expr).otherwise(xml_expr)

    fields = col("as_json")
    root = col("as_xml.root")
    document = col("as_xml.text")
    envelope = {
        name: json_bodies.get_field_value(fields, name)
        for name in ("stat", "code", "message")
    }
    is_well_formed = select_by_format(fields.isNotNull(), root.isNotNull())
    has_error_status = select_by_format(
        envelope["stat"].eqNullSafe("fail"), ~root["_stat"].eqNullSafe("ok")
    )
    verdict = (
        when(~col("http_status").eqNullSafe(200), "http")
        .when(~is_supported_format(), "unchecked")
        .when(~is_well_formed, "malformed")
        .when(has_error_status, "service")
        .otherwise("ok")
    )

    body = col("body")
    payload = col("entry.value")
    error = get(root["err"], 0)
    page_count = select_by_format(
        json_bodies.field(payload, "pages"),
        xml_bodies.payload_attribute(document, "pages"),
    )
    is_service_error = col("verdict") == "service"
    return [
        {"verdict": verdict, "entry": json_bodies.payload_entry(fields, body)},
        {
            "code": when(
                is_service_error,
                as_number(select_by_format(envelope["code"], error["_code"])),
            ),
            "message": when(
                is_service_error, select_by_format(envelope["message"], error["_msg"])
            ),
            "payload": select_by_format(payload, document),
            "payload_name": col("entry.key"),
            "page_count": when(is_success(), page_count),
        },
        {"page_count": when(is_success(), greatest(as_number("page_count"), lit(1)))},
    ]
