"""Compare queries with no SQL equivalent (most parse XML) to Python reference implementations."""

from collections import Counter

import pytest

from tests import brute_force
from tests.brute_force import (
    group_rows,
    nulls_lowest,
    number,
    rows_of,
    xml_pages,
    xml_records,
)
from tests.samples import TODAY, collect_row_counts, listed
from viewledger.operators.calls import format_params
from viewledger.queries import (
    catalog,
    catalog_tables,
    crawling,
    daily_tables,
    load_log,
    loads,
    photo_reports,
    streams,
)
from viewledger.schemas import PAGE_ERRORS, REQUESTS, RESPONSES
from viewledger.sources.tables import read_table


@pytest.fixture(scope="module")
def attempts(any_dir):
    return brute_force.attempts(rows_of(any_dir, "responses"))


@pytest.fixture(scope="module")
def contacts(any_dir):
    records = xml_records(any_dir, "contacts.getList", "contact")
    return {(page["userid"], contact.get("nsid")) for page, contact in records}


@pytest.fixture(scope="module")
def fan_weights(any_dir):
    faves = {
        (r["nsid"], r["userid"], r["photo_id"]) for r in rows_of(any_dir, "photo_faves")
    }
    return Counter((fan, owner) for fan, owner, _ in faves if fan != owner)


def test_walk_contacts(spark, any_dir):
    expected = Counter(
        (p["userid"], r.get("nsid"), r.get("username"))
        + (number(r.get("friend")), number(r.get("family")))
        for p, r in xml_records(any_dir, "contacts.getList", "contact")
    )
    assert collect_row_counts(catalog_tables.walk_contacts(spark, any_dir)) == expected


def test_walk_photosets(spark, any_dir):
    expected = Counter(
        (p["userid"], r.get("id"), r.get("primary"), number(r.get("photos")))
        + (r.findtext("title"), r.findtext("description"))
        for p, r in xml_records(any_dir, "photosets.getList", "photoset")
    )
    assert collect_row_counts(catalog_tables.walk_photosets(spark, any_dir)) == expected


def test_walk_set_photos(spark, any_dir):
    records = xml_records(any_dir, "photosets.getPhotos", "photo")
    expected = Counter(
        (p["userid"], p["params"]["photoset_id"], position)
        + (r.get("id"), r.get("title"), number(r.get("isprimary")))
        for set_records in group_rows(
            records, lambda pair: brute_force.call_of(pair[0])
        ).values()
        for position, (p, r) in enumerate(set_records, start=1)
    )
    assert (
        collect_row_counts(catalog_tables.walk_set_photos(spark, any_dir)) == expected
    )


def test_walk_user_photos(spark, any_dir):
    def resolve_user_id(page):
        requested_id = page["params"]["user_id"]
        return page["userid"] if requested_id in ("me", None) else requested_id

    expected = Counter(
        (
            p["userid"],
            resolve_user_id(p),
            r.get("id"),
            r.get("title"),
            number(r.get("ispublic")),
        )
        for p, r in xml_records(any_dir, "people.getPhotos", "photo")
    )
    assert (
        collect_row_counts(catalog_tables.walk_user_photos(spark, any_dir)) == expected
    )


def test_fetch_pages(spark, any_dir):
    responses = brute_force.latest_recorded_responses(rows_of(any_dir, "responses"))
    expected = Counter()
    for call, requests in group_rows(
        rows_of(any_dir, "requests"), brute_force.call_of
    ).items():
        request_id = min(row["request_id"] for row in requests)
        page = 0
        page_count = 1
        while page_count and page_count > page:
            page += 1
            response = responses.get((call, page), {})
            page_count = response.get("page_count")
            response_fields = response.get("response_id"), response.get("http_status")
            expected[
                request_id, page, *response_fields, page_count is not None, page_count
            ] += 1
    assert collect_row_counts(crawling.fetch_pages(spark, any_dir)) == expected


def test_crawl_live_service(spark, any_dir, tmp_path):
    seed_requests = [
        (
            userid,
            method,
            day,
            dict(pair.split("=", 1) for pair in params.split("&") if pair),
        )
        for userid, day, method, params in listed(
            crawling.plan_opening_requests(spark, any_dir)
        )
    ]
    progress = brute_force.crawl_progress(rows_of(any_dir, "responses"), seed_requests)
    expected = Counter(
        (*key, 1, *n, n[0] == 10 and not n[2]) for key, n in progress.items()
    )
    assert {row[-1] for row in expected} == {True, False}
    assert (
        collect_row_counts(
            crawling.crawl_live_service(spark, any_dir, landing=f"{tmp_path}/in")
        )
        == expected
    )
    assert set(
        collect_row_counts(spark.read.parquet(f"{tmp_path}/in"), "response_id").values()
    ) == {1}


def test_crawl_catalog(spark, any_dir):
    userids = [row["userid"] for row in rows_of(any_dir, "accounts")]
    seed_requests = [
        (userid, "people.getPhotos", None, {"user_id": userid}) for userid in userids
    ]
    progress = brute_force.crawl_progress(rows_of(any_dir, "responses"), seed_requests)
    expected = Counter(
        (key[0], 1, *n, n[0] == 1 and not n[2]) for key, n in progress.items()
    )
    assert {row[-1] for row in expected} == {True, False}
    assert collect_row_counts(crawling.crawl_catalog(spark, any_dir)) == expected


def test_failed_collection_lookups_are_recorded(
    spark, any_dir, attempts, store, monkeypatch
):
    monkeypatch.setattr(daily_tables, "scratch_store", lambda *_: store)
    daily_tables.collection_stats(spark, any_dir)
    lookups = (row for row in attempts if row["method"] == "stats.getCollectionStats")
    failed = {
        (r["response_id"],): 1
        for r in lookups
        if r["verdict"] not in ("ok", "unchecked")
    }
    assert (
        failed
        and collect_row_counts(store[PAGE_ERRORS].read(), "response_id") == failed
    )


def test_pending_dependent_requests_are_queued(spark, any_dir, store, monkeypatch):
    monkeypatch.setattr(crawling, "scratch_store", lambda *_: store)
    pending = crawling.plan_dependent_requests(spark, any_dir).where("NOT done")
    queued = collect_row_counts(
        store[REQUESTS].read(), "userid", "statdate", "method", format_params()
    )
    assert queued and queued == collect_row_counts(
        pending.drop("run_id", "done").distinct()
    )


def test_merge_recent_updates(spark, any_dir):
    def get_latest_versions(rows):
        versions_by_photo = group_rows(rows, lambda row: (row["userid"], row["id"]))
        return {
            photo: max(
                (
                    (number(r["lastupdate"]), r["title"], number(r["ispublic"]))
                    for r in versions
                ),
                key=nulls_lowest,
            )
            for photo, versions in versions_by_photo.items()
        }

    records = xml_records(any_dir, "photos.recentlyUpdated", "photo")
    incoming = [
        {"userid": p["userid"], "title": None, "ispublic": None} | r.attrib
        for p, r in records
    ]
    updates = get_latest_versions(
        r for r in incoming if "id" in r and number(r.get("lastupdate")) is not None
    )
    existing = get_latest_versions(rows_of(any_dir, "photo_details"))
    merged = {photo: (old, "kept") for photo, old in existing.items()}
    for photo, new in updates.items():
        if photo not in merged:
            merged[photo] = new, "inserted"
        elif merged[photo][0][0] is None or merged[photo][0][0] < new[0]:
            merged[photo] = new, "updated"
    expected = Counter(
        (*photo, title, ispublic, lastupdate, action)
        for photo, ((lastupdate, title, ispublic), action) in merged.items()
    )
    assert collect_row_counts(loads.merge_recent_updates(spark, any_dir)) == expected


def test_set_performance(spark, any_dir):
    views, favorites = Counter(), Counter()
    for row in rows_of(any_dir, "stats_photos"):
        views[row["userid"], row["id"]] += row["views"] or 0
        favorites[row["userid"], row["id"]] += row["favorites"] or 0
    pages_by_set = group_rows(
        xml_pages(any_dir, "photosets.getPhotos"),
        lambda page: (page["userid"], page["params"]["photoset_id"]),
    )
    expected = Counter()
    for (userid, set_id), pages in pages_by_set.items():
        members = {photo.get("id") for page in pages for photo in page["payload"]} - {
            None
        }
        sums = (
            sum(counter[userid, photo] for photo in members)
            for counter in (views, favorites)
        )
        top_photo = min(
            members, key=lambda photo: (-views[userid, photo], photo), default=None
        )
        expected[userid, set_id, len(members), *sums, top_photo] += set_id is not None
    assert collect_row_counts(photo_reports.set_performance(spark, any_dir)) == expected


def test_top_fans(spark, any_dir, contacts, fan_weights):
    users_with_contact_list = {
        page["userid"] for page in xml_pages(any_dir, "contacts.getList")
    }
    ranked_edges = sorted(fan_weights, key=lambda edge: (-fan_weights[edge], edge))
    expected = Counter(
        (owner, rank, fan, fan_weights[fan, owner])
        + ((owner, fan) in contacts if owner in users_with_contact_list else None,)
        for edges in group_rows(ranked_edges, lambda edge: edge[1]).values()
        for rank, (fan, owner) in enumerate(edges[:10], start=1)
    )
    assert collect_row_counts(catalog.top_fans(spark, any_dir)) == expected


def test_contact_circles(spark, any_dir, contacts):
    accounts = {row["userid"] for row in rows_of(any_dir, "accounts")}
    mutual_edges = [
        (a, b)
        for a, b in contacts
        if a != b and (b, a) in contacts and {a, b} <= accounts
    ]
    degree = Counter(a for a, _ in mutual_edges)
    expected = Counter(
        (userid, min(component), len(component), degree[userid])
        for userid, component in brute_force.connected_components(
            accounts, mutual_edges
        ).items()
    )
    assert collect_row_counts(catalog.contact_circles(spark, any_dir)) == expected


def test_fan_influence(spark, any_dir, fan_weights):
    result = listed(catalog.fan_influence(spark, any_dir))
    expected = brute_force.page_rank(fan_weights, 20)
    assert len(result) == len(expected)
    assert {user: score for user, score, _ in result} == pytest.approx(
        expected, rel=1e-10
    )
    assert Counter({user: n for user, _, n in result}) == Counter(
        o for _, o in fan_weights
    )


def test_stream_fetch_health(spark, any_dir, attempts):
    def get_window_key(row):
        time = row["fetched_at"]
        return (
            time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0),
            row["method"],
        )

    expected = Counter()
    for key, rows in group_rows(
        (r for r in attempts if r["format"] != "jsonp"), get_window_key
    ).items():
        verdicts = Counter(row["verdict"] for row in rows)
        expected[
            *key,
            len(rows),
            verdicts["http"],
            verdicts["malformed"] + verdicts["service"],
        ] = 1
    assert collect_row_counts(streams.stream_fetch_health(spark, any_dir)) == expected


def test_mark_loaded(spark, any_dir):
    slices = {
        (row["userid"], row["statdate"]) for row in rows_of(any_dir, "stats_photos")
    }
    result = listed(load_log.mark_loaded(spark, any_dir))
    assert Counter(row[1:] for row in result) == Counter(
        (userid, day, "live" if day == TODAY else "frozen") for userid, day in slices
    )
    seqs = {row[0] for row in result}
    assert len(seqs) == len(slices)
    assert min(seqs) > max(row["seq"] for row in rows_of(any_dir, "stats_status"))


def test_bootstrap_status(spark, any_dir):
    slices = {
        (row["userid"], row["statdate"]) for row in rows_of(any_dir, "stats_photos")
    }
    result = listed(load_log.bootstrap_status(spark, any_dir))
    assert Counter(row[1:] for row in result) == Counter(
        (*key, "frozen") for key in slices
    )
    assert len({row[0] for row in result}) == len(slices)
