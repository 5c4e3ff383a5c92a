"""Pure-Python reference for pagination and graph metrics, sharing no code with the library."""

import json
import re
from collections import defaultdict
from functools import cache
from xml.etree import ElementTree

import pyarrow.parquet as pq


@cache
def rows_of(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def number(value):
    is_parseable = type(value) in (str, int) and re.fullmatch(
        " *[0-9]{1,18} *", str(value)
    )
    return int(value) if is_parseable else None


def nulls_lowest(values):
    return [(value is not None, value) for value in values]


def validate_response(row):
    """Return the row with its verdict, error code, message, payload and page count added."""
    result = dict.fromkeys(["code", "message", "payload", "page_count"]) | row
    if row["http_status"] != 200:
        return result | {"verdict": "http"}
    if row["format"] not in ("json", "rest"):
        return result | {"verdict": "unchecked"}
    try:
        if row["format"] == "json":
            root = json.loads(row["body"], parse_constant=int)
            is_error = root.get("stat") == "fail"
            code, message = root.get("code"), root.get("message")
            payload = next(
                (value for value in root.values() if isinstance(value, dict)), None
            )
        else:
            root = ElementTree.fromstring(row["body"])
            error = next(iter(root.findall("err")), {})
            is_error, code, message = (
                root.get("stat") != "ok",
                error.get("code"),
                error.get("msg"),
            )
            payload = next(iter(root), None)
    except (ValueError, TypeError, AttributeError, ElementTree.ParseError):
        return result | {"verdict": "malformed"}
    if is_error:
        return result | {"verdict": "service", "code": number(code), "message": message}
    page_count = None if payload is None else number(payload.get("pages"))
    return result | {"verdict": "ok", "payload": payload, "page_count": page_count or 1}


def attempts(responses):
    return [
        validate_response(row)
        for row in {row["response_id"]: row for row in responses}.values()
    ]


def call_of(row):
    return (
        row["userid"],
        row["method"],
        row["statdate"],
        row["format"],
        *row["params"].values(),
    )


def summarize_fetches(responses):
    """Yield the attempts, latest valid pages and completeness flag for each (call, run)."""
    sorted_attempts = sorted(
        attempts(responses), key=lambda row: (row["run_id"], row["response_id"])
    )
    for fetch_attempts in group_rows(
        sorted_attempts, lambda row: (call_of(row), row["run_id"])
    ).values():
        valid_pages = {
            row["page"]: row for row in fetch_attempts if row["verdict"] == "ok"
        }
        is_contiguous = sorted(valid_pages) == list(range(1, len(valid_pages) + 1))
        yield fetch_attempts, valid_pages, is_contiguous and {
            row["page_count"] for row in valid_pages.values()
        } == {len(valid_pages)}


def current_pages(responses):
    """Return the pages of each call's latest complete fetch, in page order."""
    latest_pages = {
        call_of(fetch_attempts[0]): pages
        for fetch_attempts, pages, is_complete in summarize_fetches(responses)
        if is_complete
    }
    return [pages[page] for pages in latest_pages.values() for page in sorted(pages)]


def paging_audit(responses):
    for fetch_attempts, valid_pages, is_complete in summarize_fetches(
        r for r in responses if r["format"] in ("json", "rest")
    ):
        page_counts = {row["page_count"] for row in valid_pages.values()}
        max_page_count = max(page_counts, default=None)
        yield (
            *(
                fetch_attempts[0][name]
                for name in ("response_id", "run_id", "userid", "method")
            ),
            len(fetch_attempts),
            sum(row["verdict"] != "ok" for row in fetch_attempts),
            len(valid_pages),
            max_page_count,
            max_page_count
            and sum(page not in valid_pages for page in range(1, max_page_count + 1)),
            len(page_counts) > 1,
            is_complete,
        )


def xml_pages(data_dir, method):
    responses = rows_of(data_dir, "responses")
    return current_pages(
        r for r in responses if (r["method"], r["format"]) == (method, "rest")
    )


def xml_records(data_dir, method, element):
    pages = xml_pages(data_dir, method)
    return [
        (page, record) for page in pages for record in page["payload"].findall(element)
    ]


def latest_recorded_responses(responses):
    """Return the last attempt for each (call, page) in the call's latest run."""
    latest_responses = {}
    for call, call_attempts in group_rows(attempts(responses), call_of).items():
        latest_run_id = max(row["run_id"] for row in call_attempts)
        for row in sorted(call_attempts, key=lambda row: row["response_id"]):
            if row["run_id"] == latest_run_id:
                latest_responses[call, row["page"]] = row
    return latest_responses


def crawl_progress(responses, seed_calls):
    """Count completed seed calls and required and missing follow-ups per (userid, statdate).

    API responses are replayed from the valid pages of each call's latest run.
    """
    latest_pages = {
        call_of(fetch_attempts[0]): pages
        for fetch_attempts, pages, _ in summarize_fetches(responses)
    }

    def get_payloads(userid, method, statdate, call_params):
        params = dict.fromkeys(responses[0]["params"]) | call_params
        valid_pages = latest_pages.get(
            (userid, method, statdate, "json", *params.values()), {}
        )
        page_count = valid_pages[1]["page_count"] if 1 in valid_pages else 1
        if all(
            valid_pages.get(n, {}).get("page_count") == page_count
            for n in range(1, page_count + 1)
        ):
            return [valid_pages[n]["payload"] or {} for n in range(1, page_count + 1)]

    def derive_follow_up_calls(method, date_params, pages):
        def extract_values(list_name, key):
            entries = (entry for page in pages for entry in page.get(list_name) or [])
            return {
                str(e[key])
                for e in entries
                if isinstance(e, dict) and e.get(key) is not None
            }

        if method.endswith("Domains"):
            referrers_method = method.replace("Domains", "Referrers")
            return [
                (referrers_method, date_params | {"domain": name})
                for name in extract_values("domain", "name")
            ]
        if method == "photosets.getList":
            ids = extract_values("photoset", "id")
            return [
                ("stats.getPhotosetStats", date_params | {"photoset_id": photoset_id})
                for photoset_id in ids
            ]
        ids = extract_values("photo", "id") if method == "people.getPhotos" else []
        photo_methods = "photos.getInfo", "photos.getFavorites"
        return [
            (photo_method, {"photo_id": photo_id})
            for photo_id in ids
            for photo_method in photo_methods
        ]

    progress = defaultdict(lambda: [0, 0, 0])
    for userid, method, statdate, call_params in seed_calls:
        counts, pages = progress[userid, statdate], get_payloads(
            userid, method, statdate, call_params
        )
        counts[0] += pages is not None
        for next_method, next_params in derive_follow_up_calls(
            method, {"date": str(statdate)}, pages or []
        ):
            counts[1] += 1
            counts[2] += (
                get_payloads(userid, next_method, statdate, next_params) is None
            )
    return progress


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def page_rank(weights, iterations):
    """Compute PageRank scores from a mapping of (source, target) edges to weights."""
    scores = {node: 1.0 for edge in weights for node in edge}
    out_weight = defaultdict(int)
    for (source, _), weight in weights.items():
        out_weight[source] += weight
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weight
        )
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores
