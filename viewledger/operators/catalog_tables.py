"""Build the photo catalogue tables from crawled API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, sort_array, transform

from viewledger.functions import json_bodies
from viewledger.functions.reuse import built_once
from viewledger.functions.text import as_number
from viewledger.operators import calls
from viewledger.operators.paging import Pages

# Standard fields of a photo list record, and the fields cast to numbers in any record type.
_PHOTO_LIST_FIELDS = [
    "id",
    "owner",
    "secret",
    "server",
    "farm",
    "title",
    "ispublic",
    "isfriend",
    "isfamily",
]
_NUMERIC_FIELDS = {
    "farm",
    "ispublic",
    "isfriend",
    "isfamily",
    "favedate",
    "machine_tag",
}
_DATE_FIELDS = ["posted", "taken", "lastupdate"]
_PHOTO_KEY_COLUMNS = ["userid", "params.photo_id"]


def photo_details(pages: Pages) -> DataFrame:
    """Return one row per listed photo, including its raw `record`.

    Non-standard string and integer fields are also serialised into `extra` as 'a=1&b=2'.
    """
    photos = _explode_records(
        pages.where(calls.CATALOG.matches()), ["photo"], _PHOTO_LIST_FIELDS, ["userid"]
    )
    return photos.withColumn("extra", _format_extra_fields())


def dated_photo_details(pages: Pages) -> DataFrame:
    """Build the catalogue table by left joining photos with a non-null id to their dates."""
    dates = (
        _extract_date_fields(pages)
        .where(col("page") == 1)
        .selectExpr("userid", "photo_id AS id", *_DATE_FIELDS)
    )
    return (
        photo_details(pages).dropna(subset="id").join(dates, ["userid", "id"], "left")
    )


def photo_faves(pages: Pages) -> DataFrame:
    """Return the users who favourited each photo across all pages, with each page's reported total."""
    total = as_number(json_bodies.field("payload", "total"))
    fave_pages = pages.where(calls.is_method(calls.PHOTO_FAVORITES)).withColumn(
        "total", total
    )
    faves = _explode_records(
        fave_pages,
        ["person"],
        ["nsid", "username", "favedate"],
        [*_PHOTO_KEY_COLUMNS, "total"],
    )
    return faves.select(
        "userid", "photo_id", "nsid", "username", "favedate", "total", "record"
    )


def photo_tags(pages: Pages) -> DataFrame:
    """Return one row per photo tag, with its raw text."""
    info_pages = pages.where(calls.is_method(calls.PHOTO_INFO))
    return _explode_records(
        info_pages,
        ["tags", "tag"],
        ["raw", "author", "machine_tag"],
        _PHOTO_KEY_COLUMNS,
    )


def photo_urls(pages: Pages) -> DataFrame:
    """Return one row per photo URL."""
    info_pages = pages.where(calls.is_method(calls.PHOTO_INFO))
    urls = _explode_records(
        info_pages, ["urls", "url"], ["type", "_content"], _PHOTO_KEY_COLUMNS
    ).drop("record")
    return urls.withColumnsRenamed({"type": "url_type", "_content": "url"})


def extract_photo_dates(pages: Pages) -> DataFrame:
    """Unpivot each photo's posted, taken and last-update dates into three rows of unparsed strings."""
    return _extract_date_fields(pages).unpivot(
        ["userid", "id"], _DATE_FIELDS, "kind", "dates"
    )


def _extract_date_fields(pages: Pages) -> DataFrame:
    dates_schema = ", ".join(f"{name} string" for name in _DATE_FIELDS)
    info = json_bodies.decode("payload", f"id string, dates struct<{dates_schema}>")
    parsed = pages.where(calls.is_method(calls.PHOTO_INFO)).withColumn("info", info)
    return parsed.select(*_PHOTO_KEY_COLUMNS, "page", "info.id", "info.dates.*")


def _explode_records(
    pages: DataFrame, path: list[str], field_names: list[str], context_cols: list[str]
) -> DataFrame:
    """Explode the payload array at `path` into rows of `context_cols`, `field_names` and the raw `record`."""
    records = pages.select(
        *context_cols, explode(_extract_records(*path)).alias("record")
    )
    fields = json_bodies.decode(
        "record", ", ".join(f"{name} string" for name in field_names)
    )
    typed_cols = (
        (as_number if n in _NUMERIC_FIELDS else col)(f"fields.{n}").alias(n)
        for n in field_names
    )
    return records.withColumn("fields", fields).select(
        *records.columns[:-1], *typed_cols, "record"
    )


@built_once
def _extract_records(*path: str) -> Column:
    return json_bodies.extract_json_records(col("payload"), *path)


@built_once
def _format_extra_fields() -> Column:
    extra_fields = F.filter(
        json_bodies.extract_dynamic_fields(col("record")),
        lambda entry: ~entry["field"].isin(_PHOTO_LIST_FIELDS)
        & entry["content"].isNotNull(),
    )
    pairs = transform(
        sort_array(extra_fields), lambda e: concat_ws("=", e["field"], e["content"])
    )
    return concat_ws("&", pairs)
