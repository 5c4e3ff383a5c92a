"""Helpers for building small test inputs. All accounts, pages and failures are synthetic."""

import itertools
import json
import time
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.schemas import PARAM_NAMES, REFERRER_TABLES, RESPONSES

TODAY = date(2020, 2, 16)
YESTERDAY = date(2020, 2, 15)
NOON = datetime(2020, 2, 16, 12, tzinfo=timezone.utc)

_response_ids = itertools.count(1)


def feb(day):
    return date(2020, 2, day)


def table(spark, spec, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))
    )


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def listed(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_row_counts(df, *columns):
    return Counter(listed(df, *columns))


def page(method, body, *, userid="a", statdate=TODAY, run_id=1, number=1, **other):
    """Build a response row with an increasing ID. `other` sets request parameters and columns."""
    return {
        "response_id": next(_response_ids),
        "userid": userid,
        "method": method,
        "statdate": statdate,
        "format": "json",
        "params": {name: other.pop(name, None) for name in PARAM_NAMES},
        "run_id": run_id,
        "page": number,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": NOON,
        **other,
    }


def dated_page(method, body, statdate=TODAY, **other):
    return page(method, body, statdate=statdate, date=str(statdate), **other)


def xml_page(method, payload, **other):
    body = (
        f'<?xml version="1.0" encoding="utf-8" ?>\n<rsp stat="ok">\n{payload}\n</rsp>\n'
    )
    return page(method, body, format="rest", statdate=None, **other)


def photos_page(views, pages=1, **other):
    """Build a popular photos response from a mapping of photo ID to view count."""
    photos = [
        {"id": photo_id, "title": photo_id, "stats": {"views": n}}
        for photo_id, n in views.items()
    ]
    body = {"photos": {"pages": pages, "photo": photos}}
    return dated_page("stats.getPopularPhotos", body, **other)


def totals_page(total, **other):
    return dated_page(
        "stats.getTotalViews", {"stats": {"total": {"views": total}}}, **other
    )


def tree_page(collections, userid="a", **other):
    body = {"collections": {"collection": collections}}
    return page(
        "collections.getTree",
        body,
        userid=userid,
        user_id=userid,
        collection_id="0",
        **other,
    )


def deep_tree_page(depth):
    """Build a response of nested collections, each with its ID serialized after its children."""
    suffixes = (
        f'], "set": [{{"id": "not one"}}], "id": "9-level{n}"}}'
        for n in range(depth, 0, -1)
    )
    nested_json = '{"collection": [' * depth + "".join(suffixes)
    return tree_page([]) | {
        "body": f'{{"collections": {{"collection": [{nested_json}]}}}}'
    }


def complete_run_pages(views, userid="a", **context):
    """Build all pages for one slice: photos, a photoset, a collection and a referrer per scope."""
    context["userid"] = userid
    sets = {
        "photosets": {
            "pages": 1,
            "photoset": [{"id": "s1", "title": {"_content": "Set"}}],
        }
    }
    rows = [
        photos_page(views, **context),
        totals_page(sum(views.values()), **context),
        page("stats.getTotalViews", {"stats": {"total": {"views": 1000}}}, **context),
        dated_page("stats.getPhotostreamStats", {"stats": {"views": 2}}, **context),
        page("photosets.getList", sets, user_id=userid, **context),
        dated_page(
            "stats.getPhotosetStats",
            {"stats": {"views": 3}},
            photoset_id="s1",
            **context,
        ),
        tree_page([{"id": "9-c1", "title": "Trips"}], **context),
        dated_page(
            "stats.getCollectionStats",
            {"stats": {"views": 4}},
            collection_id="c1",
            **context,
        ),
    ]
    for scope in REFERRER_TABLES:
        domains = {"domains": {"pages": 1, "domain": [{"name": "x.example"}]}}
        urls = {
            "domain": {
                "pages": 1,
                "referrer": [{"url": f"x.example/{scope}", "views": 5}],
            }
        }
        rows.append(dated_page(f"stats.get{scope}Domains", domains, **context))
        rows.append(
            dated_page(
                f"stats.get{scope}Referrers", urls, domain="x.example", **context
            )
        )
    return rows


def without(rows, method):
    return [row for row in rows if row["method"] != method]


def landed(spark, rows):
    return table(spark, RESPONSES, rows)


def log_rows(*entries):
    """Build load log rows with increasing sequence numbers from (userid, date, state) tuples."""
    return [
        {"seq": seq, "userid": userid, "stats_date": day, "stats_state": state}
        for seq, (userid, day, state) in enumerate(entries, start=1)
    ]


def service(rows, log_path):
    """Return a factory for fake API clients that replay the responses in `rows`.

    The clients log every call to `log_path` and raise KeyError for unknown requests.
    """

    def request_key(method, number, params):
        return json.dumps([method, number, params], sort_keys=True)

    responses = {
        request_key(
            row["method"], row["page"], {k: v for k, v in row["params"].items() if v}
        ): row["body"]
        for row in rows
    }

    def client(userid, method, body_format, number, params):
        with open(log_path, "a") as log_file:
            log_file.write(f"{time.time()} {request_key(method, number, params)}\n")
        params.pop("per_page", None)
        return 200, responses[request_key(method, number, params)]

    return lambda: client
