"""End-to-end load tests on a few hand-built accounts, including interruption and recovery."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.samples import (
    NOON,
    TODAY,
    YESTERDAY,
    collect_row_counts,
    deep_tree_page,
    feb,
    landed,
    listed,
    log_rows,
    page,
    photos_page,
    table,
    totals_page,
    complete_run_pages,
    without,
    xml_page,
)
from viewledger import schemas
from viewledger.operators.paging import kept_pages
from viewledger.operators.snapshots import select_snapshot_runs
from viewledger.plans import catalog_load, daily_load, refresh
from viewledger.schemas import PHOTO_DETAILS, STATS_PHOTOS, STATS_STATUS


def append_rows(store, spec, rows):
    store[spec].append(table(store.spark, spec, rows))


def old_photos(*slices):
    return [{"userid": userid, "statdate": day, "id": "old"} for userid, day in slices]


def stored_photos(store):
    return collect_row_counts(store[STATS_PHOTOS].read(), "userid", "statdate", "id")


def stop(*_):
    raise InterruptedError


def test_snapshot_runs_do_not_share_pages(spark):
    rows = [
        *without(complete_run_pages({}, run_id=1), "stats.getCollectionStats"),
        *without(complete_run_pages({}, run_id=2), "stats.getPhotosetStats"),
        *without(complete_run_pages({}, run_id=3), "stats.getPhotoDomains"),
        totals_page(1, run_id=4, http_status=None),
    ]
    responses = landed(spark, rows)
    runs = select_snapshot_runs(responses, kept_pages(responses)).drop(
        "userid", "statdate"
    )
    assert sorted(listed(runs)) == [
        (1, 10, 5, 0, True, True),
        (2, 10, 5, 1, False, False),
        (3, 9, 4, 0, False, False),
        (4, 0, 0, 0, False, False),
    ]


def test_interrupted_daily_load_completes_on_rerun(spark, store):
    accounts = ["a", "midnight", "frozen", "broken", "emptied"]
    append_rows(store, schemas.ACCOUNTS, [{"userid": userid} for userid in accounts])
    append_rows(store, STATS_STATUS, log_rows(("frozen", TODAY, "frozen")))
    append_rows(
        store, STATS_PHOTOS, old_photos(*((userid, TODAY) for userid in accounts))
    )
    before_midnight = NOON - timedelta(hours=12, seconds=1)
    rows = [
        *complete_run_pages({"superseded": 1}, "a", run_id=1),
        *complete_run_pages({"new": 7}, "a", run_id=2),
        *complete_run_pages({"new": 7}, "a", statdate=YESTERDAY),
        *complete_run_pages({"too old": 1}, "a", statdate=TODAY - timedelta(29)),
        totals_page(
            0,
            userid="midnight",
            statdate=YESTERDAY,
            fetched_at=before_midnight,
            http_status=500,
        ),
        *complete_run_pages({"new": 7}, "midnight", statdate=YESTERDAY),
        *complete_run_pages({"late": 1}, "frozen"),
        *without(
            complete_run_pages({"partial": 1}, "broken"), "stats.getPhotoReferrers"
        ),
        *complete_run_pages({}, "emptied"),
        *complete_run_pages({"foreign": 1}, "stranger"),
    ]
    responses = landed(spark, rows)

    with pytest.raises(InterruptedError):
        daily_load.load_pending(responses, store, TODAY, progress=stop, at_once=1)
    assert ("a", TODAY, "new") in stored_photos(store)
    assert not store[schemas.STATS_TOTALS].exists()
    assert store[STATS_STATUS].read().count() == 1

    assert sorted(listed(daily_load.load_pending(responses, store, TODAY))) == [
        ("a", YESTERDAY, "frozen"),
        ("a", TODAY, "live"),
        ("emptied", TODAY, "live"),
        ("midnight", YESTERDAY, "live"),
    ]
    assert stored_photos(store) == Counter(
        [("a", TODAY, "new"), ("a", YESTERDAY, "new"), ("midnight", YESTERDAY, "new")]
        + [(userid, TODAY, "old") for userid in ("midnight", "frozen", "broken")]
    )
    assert listed(store[schemas.PAGE_ERRORS].read(), "userid", "verdict") == [
        ("midnight", "http")
    ]

    null_fields = (None,) * 5
    expected = {
        STATS_PHOTOS: ("new", "new", 7, *null_fields),
        schemas.STATS_TOTALS: (7, *null_fields),
        schemas.STATS_TOTALS_ALLTIME: (1000, *null_fields, NOON),
        schemas.STATS_STREAMS: (2,),
        schemas.STATS_SETS: ("s1", "Set", 3, None),
        schemas.STATS_COLLECTIONS: ("9-c1", "Trips", 4),
        schemas.STATS_PHOTOS_DOMAINS: ("x.example", "x.example/Photo", None, "5"),
        schemas.STATS_STREAM_DOMAINS: ("x.example", "x.example/Photostream", None, 5),
        schemas.STATS_SETS_DOMAINS: ("x.example", "x.example/Photoset", None, 5),
        schemas.STATS_COLLECTIONS_DOMAINS: (
            "x.example",
            "x.example/Collection",
            None,
            5,
        ),
    }
    for spec, values in expected.items():
        today_df = store[spec].read().where(f"userid = 'a' AND statdate = '{TODAY}'")
        assert listed(today_df) == [("a", TODAY, *values)]


def test_interrupted_refresh_resumes_without_rewinding_further(
    spark, store, monkeypatch
):
    log = [("a", feb(10), "live"), ("a", feb(14), "live"), ("a", feb(14), "frozen")]
    append_rows(
        store,
        STATS_STATUS,
        log_rows(*log, ("b", feb(14), "frozen"), ("c", feb(17), "live")),
    )
    retained = [("a", feb(10)), ("b", feb(14)), ("c", feb(17))]
    append_rows(
        store, STATS_PHOTOS, old_photos(*retained, ("a", feb(14)), ("a", feb(20)))
    )
    responses = landed(spark, complete_run_pages({"new": 7}))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "log_states", stop)
        refresh.refresh_from_live(responses, store, TODAY)
    assert collect_row_counts(
        store[STATS_STATUS].read(), "userid", "stats_date"
    ) == Counter(retained)

    assert sorted(listed(refresh.refresh_from_live(responses, store, TODAY))) == [
        ("a", feb(14), 0, 0, 0, 0, None),
        ("a", feb(15), 0, 0, 0, 0, None),
        ("a", TODAY, 1, 7, 1, 5, "live"),
    ]
    assert stored_photos(store) == Counter(
        [*((*key, "old") for key in retained), ("a", TODAY, "new")]
    )
    assert store[refresh.OPEN_REWINDS].read().isEmpty()


def test_interrupted_refresh_is_discarded_after_another_load(spark, store, monkeypatch):
    append_rows(store, schemas.ACCOUNTS, [{"userid": "a"}])
    append_rows(
        store,
        STATS_STATUS,
        log_rows(("a", feb(14), "live"), ("idle", YESTERDAY, "live")),
    )
    today_pages = complete_run_pages({"today": 1})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "log_states", stop)
        refresh.refresh_from_live(landed(spark, today_pages), store, TODAY)

    final_pages = complete_run_pages({"final": 1}, statdate=feb(14))
    daily_load.load_pending(landed(spark, today_pages + final_pages), store, TODAY)
    append_rows(
        store, STATS_STATUS, [log_rows(("new", TODAY, "live"))[0] | {"seq": 10**6}]
    )
    refreshed = refresh.refresh_from_live(landed(spark, today_pages), store, TODAY)
    expected = [("a", TODAY), ("idle", YESTERDAY), ("idle", TODAY), ("new", TODAY)]
    assert sorted(listed(refreshed, "userid", "statdate")) == expected
    assert stored_photos(store) == Counter(
        [("a", feb(14), "final"), ("a", TODAY, "today")]
    )
    assert store[refresh.OPEN_REWINDS].read().isEmpty()


def test_refresh_leaves_interrupted_rewind_of_future_dates_resumable(
    spark, store, monkeypatch
):
    append_rows(
        store, STATS_STATUS, log_rows(("a", feb(10), "live"), ("a", feb(20), "live"))
    )
    append_rows(store, STATS_PHOTOS, old_photos(("a", feb(10)), ("a", feb(20))))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "run_together", stop)
        refresh.rewind_to_live(store)
    assert refresh.refresh_from_live(landed(spark, []), store, TODAY).isEmpty()
    refresh.rewind_to_live(store)
    assert stored_photos(store) == {("a", feb(10), "old"): 1}


def test_loads_slice_with_deeply_nested_collection_tree(spark, store):
    append_rows(store, schemas.ACCOUNTS, [{"userid": "a"}])
    daily_load.load_pending(
        landed(spark, [*complete_run_pages({}), deep_tree_page(2000)]), store, TODAY
    )
    assert store[schemas.STATS_COLLECTIONS].read().count() == 2000


def test_catalog_changes_rewrite_only_the_affected_bucket(
    spark, split_store, buckets_used
):
    for spec in catalog_load.CATALOG_TABLES:
        append_rows(
            split_store, spec, [{"userid": userid} for userid in "abcdefghijklmnop"]
        )
    assert len(buckets_used) == 4
    buckets_used.clear()
    empty_page = page("people.getPhotos", {"photos": {}}, statdate=None, user_id="a")
    catalog_load.load_catalog(landed(spark, [empty_page]), split_store)
    assert len(buckets_used) == 1

    details = split_store[PHOTO_DETAILS]
    append_rows(split_store, PHOTO_DETAILS, [{"userid": "a", "id": "1"}])
    files_before = set(details.read().inputFiles())
    update = xml_page(
        "photos.recentlyUpdated", '<photos><photo id="1" lastupdate="6"/></photos>'
    )
    catalog_load.merge_recent_updates(landed(spark, [update]), split_store)
    assert len(files_before & set(details.read().inputFiles())) == 3
    assert collect_row_counts(details.read(), "lastupdate") == {("6",): 1, (None,): 15}


def test_only_complete_crawls_overwrite_account_data(spark, store):
    def generate_crawl_pages(userid, photo_ids):
        call = {"userid": userid, "statdate": None}
        listing = {"photos": {"photo": [{"id": photo_id} for photo_id in photo_ids]}}
        info = {"photo": {"dates": {"posted": "5"}, "tags": {"tag": [{"raw": "sea"}]}}}
        yield page("people.getPhotos", listing, user_id=userid, **call)
        for photo_id in set(photo_ids) - {None}:
            yield page("photos.getInfo", info, photo_id=photo_id, **call)
            for number in (1, 2):
                fans = {
                    "photo": {
                        "pages": 2,
                        "person": [{"nsid": f"fan{number}", "favedate": 9}],
                    }
                }
                yield page(
                    "photos.getFavorites",
                    fans,
                    photo_id=photo_id,
                    number=number,
                    **call,
                )

    append_rows(
        store, PHOTO_DETAILS, [{"userid": userid, "id": "old"} for userid in "abc"]
    )
    incomplete = without(generate_crawl_pages("b", ["2"]), "photos.getInfo")
    responses = landed(
        spark,
        [
            *generate_crawl_pages("a", ["1", "1", None]),
            *incomplete,
            *generate_crawl_pages("c", []),
        ],
    )
    for _ in range(2):
        assert sorted(listed(catalog_load.load_catalog(responses, store))) == [
            ("a",),
            ("c",),
        ]
        details = collect_row_counts(
            store[PHOTO_DETAILS].read(), "userid", "id", "posted"
        )
        assert details == {("a", "1", "5"): 2, ("b", "old", None): 1}
        assert listed(store[schemas.PHOTO_TAGS].read()) == [
            ("a", "1", "sea", None, None, '{"raw":"sea"}')
        ]
        faves = listed(store[schemas.PHOTO_FAVES].read(), "nsid", "favedate")
        assert sorted(faves) == [("fan1", "9"), ("fan2", "9")]


def test_merge_recent_updates_is_idempotent(spark, store):
    existing_row = {"userid": "a", "id": "1", "taken": "then", "lastupdate": "5"}
    append_rows(store, PHOTO_DETAILS, [existing_row | {"secret": "s"}])
    photos = (
        '<photos><photo id="1" title="new" lastupdate="6"/><photo id="2"/></photos>'
    )
    responses = landed(spark, [xml_page("photos.recentlyUpdated", photos)])
    for action in ("updated", "kept"):
        assert listed(
            catalog_load.merge_recent_updates(responses, store), "action"
        ) == [(action,)]
        details = listed(
            store[PHOTO_DETAILS].read(), *schemas.BASIC_DETAIL_TYPES, "secret"
        )
        assert details == [("a", "1", "new", None, None, "then", "6", "s")]
        assert listed(store[catalog_load.REJECTED_UPDATES].read(), "id") == [("2",)]


def test_load_does_not_shuffle_page_bodies(spark, store, exchanges):
    append_rows(store, schemas.ACCOUNTS, [{"userid": "a"}])
    rows = complete_run_pages({"old run": 1}) + complete_run_pages(
        {"old attempt": 1}, run_id=2
    )
    rows += [
        photos_page({str(n): n}, pages=150, number=n, run_id=2) for n in range(1, 151)
    ]
    rows += complete_run_pages({"no account": 1}, "b")
    daily_load.load_pending(landed(spark, rows * 2).coalesce(2), store, TODAY)
    assert collect_row_counts(store[STATS_PHOTOS].read(), "views") == {
        (n,): 1 for n in range(1, 151)
    }
    body_shuffles = [
        columns for _, columns in exchanges if columns & {"body", "payload"}
    ]
    assert exchanges and not body_shuffles
