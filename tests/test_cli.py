"""End-to-end CLI tests, from importing data to running reports on the loaded store."""

import json

import pytest

from tests.samples import TODAY, listed, page, service, table, complete_run_pages
from viewledger import cli
from viewledger.queries import referrer_reports
from viewledger.schemas import (
    ACCOUNTS,
    PHOTO_DETAILS,
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_STATUS,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_sync_fetches_and_loads_daily_stats_and_all_catalog_fields(
    spark, run, store, tmp_path, monkeypatch
):
    store[ACCOUNTS].create(table(spark, ACCOUNTS, [{"userid": "a"}]))
    photos = {
        "photos": {
            "photo": [{"id": "1", "farm": "7", "license": 4, "geo": {"lat": 1.5}}]
        }
    }
    rows = [
        *complete_run_pages({"1": 5}),
        page("people.getPhotos", photos, user_id="a"),
    ]
    rows += [
        page(f"photos.get{m}", {"photo": {}}, photo_id="1")
        for m in ("Info", "Favorites")
    ]
    monkeypatch.setattr(
        cli.pkgutil, "resolve_name", lambda _: service(rows, tmp_path / "calls")
    )
    options = "--client", "site:connect", "--rate", 5000, "--today", TODAY
    assert "live|    1|" in run("sync", store.path, "days", *options)
    assert listed(store[STATS_PHOTOS].read(), "id", "views") == [("1", 5)]
    assert "true|    1|" in run("sync", store.path, "catalog", *options)
    ((farm, extra, record),) = listed(
        store[PHOTO_DETAILS].read(), "farm", "extra", "record"
    )
    assert (farm, extra, [json.loads(record)]) == (
        7,
        "license=4",
        photos["photos"]["photo"],
    )


def test_gather_ingests_files_idempotently(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "7").write_bytes(" é\r\n\n".encode())
    for expected_count in (1, 0):
        assert (
            run("gather", tmp_path, tmp_path / "in")
            == f"{expected_count} files gathered\n"
        )
    output = run("sql", tmp_path, "SELECT file_name, hex(body) FROM loose_bodies")
    assert "7|20C3A90D0A0A|" in output


def test_query_results_match_between_store_and_export(spark, run, data_root, tmp_path):
    export_dir = data_root / "sf0.001"
    run("import", tmp_path, export_dir)
    store_rows, export_rows = (
        listed(referrer_reports.domain_counts(spark, str(path)))
        for path in (tmp_path, export_dir)
    )
    assert store_rows == export_rows


def test_add_accounts_deduplicates_and_is_idempotent(spark, run, tmp_path):
    rows = [{"userid": userid} for userid in ("a", "b", "a")]
    table(spark, ACCOUNTS, rows).write.parquet(f"{tmp_path}/in/accounts.parquet")
    for expected_count in (2, 0):
        assert (
            run("add-accounts", tmp_path, tmp_path / "in")
            == f"{expected_count} accounts added\n"
        )


def test_invalid_arguments_exit_with_descriptive_errors(run, tmp_path):
    assert "search_photos(words, first, last): " in run("queries")
    for args, message in [
        (["nonsense"], "no query is called nonsense"),
        (["daily_leaderboard", "colour=red"], "daily_leaderboard takes: day"),
        (["daily_leaderboard", "day=soon"], "day: "),
    ]:
        with pytest.raises(SystemExit, match=message):
            run("query", tmp_path, *args)
    with pytest.raises(SystemExit, match="does not exist"):
        run("load", tmp_path / "mistyped", "days")
    with pytest.raises(SystemExit, match="does not exist.*responses.parquet"):
        run("load", tmp_path, "days")
    with pytest.raises(SystemExit, match="no table of accounts"):
        run("load", tmp_path, "days", "--landing", tmp_path)
    with pytest.raises(SystemExit, match="--log-folder"):
        run("stream", tmp_path, "sync-progress")
    assert not list(tmp_path.iterdir())
