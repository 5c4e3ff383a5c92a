"""Tests for parsing hand-written API responses into table rows."""

from collections import Counter

from tests.samples import (
    TODAY,
    collect_row_counts,
    dated_page,
    deep_tree_page,
    landed,
    listed,
    page,
    tree_page,
    xml_page,
)
from viewledger.operators import catalog_tables, daily_tables, decoding, walks
from viewledger.operators.paging import CurrentPages


def make_current_pages(spark, *rows):
    return CurrentPages(landed(spark, rows))


def collection_stats_page(collection_id, views):
    body = {"stats": {"views": views}}
    return dated_page("stats.getCollectionStats", body, collection_id=collection_id)


def test_malformed_records_are_retained_without_affecting_other_rows(spark):
    photos = [
        {"id": 7, "title": " Été 🐾\n", "stats": {"views": " 3 ", "favorites": 1.0}},
        {"id": "007", "stats": []},
        "not an object",
        {"stats": {"views": "n/a", "favorites": 2}, "id": "8", "title": ""},
    ]
    body = {"photos": {"photo": photos}}
    other_call = dated_page("stats.getPopularPhotos", body, photo_id="1")
    pages = make_current_pages(
        spark, dated_page("stats.getPopularPhotos", body), other_call
    )
    assert listed(
        daily_tables.photo_stats(pages), "id", "title", "views", "favorites"
    ) == [
        ("7", " Été 🐾\n", 3, None),
        ("007", None, None, None),
        (None, None, None, None),
        ("8", "", None, 2),
    ]


def test_deeply_nested_collections_are_flattened_and_rolled_up(spark):
    pages = make_current_pages(
        spark, deep_tree_page(2000), collection_stats_page("level2000", 5)
    )
    tree_df = daily_tables.extract_collection_tree(pages)
    assert collect_row_counts(
        tree_df, "id", "parent_id", "depth", "children"
    ) == Counter(
        (f"9-level{n}", f"9-level{n - 1}" if n > 1 else None, n, int(n < 2000))
        for n in range(1, 2001)
    )
    assert collect_row_counts(daily_tables.collection_rollup(pages)) == Counter(
        ("a", TODAY, f"9-level{n}", 2001 - n, 5, 2000 - n, 2000 - n)
        for n in range(1, 2001)
    )


def test_duplicate_json_keys_do_not_drop_records_or_fields(spark):
    records = '{"id": "1", "id": "2"}, {"stats": {"a": "x$", "b": {"c": 1, "c": 2}}}'
    body = f'{{"photos": {{"s": "[1]", "photo": [{records}]}}}}'
    pages = make_current_pages(spark, dated_page("m", body))
    assert listed(decoding.parse_json_envelopes(pages.responses), "records") == [(2,)]
    fields_df = decoding.flatten_records(pages, "m", "photos", "photo", [], "stats")
    assert collect_row_counts(fields_df, "field", "content") == Counter(
        [(None, None), ("a", "x$"), ("b", None)]
    )


def test_xml_title_excludes_nested_element_text(spark):
    payload = "<photosets><photoset><title>a<b>x</b> &amp; c</title><title/></photoset></photosets>"
    photosets_df = walks.photosets(
        make_current_pages(spark, xml_page("photosets.getList", payload))
    )
    assert listed(photosets_df, "title", "description") == [("a & c", None)]


def test_duplicate_collection_ids_are_not_merged_and_failed_lookups_are_null(spark):
    roots = [
        {"id": "1-2-3", "collection": [{"id": "x"}, {"title": "no id"}]},
        {"id": "1-2-3"},
    ]
    failed_page = dated_page(
        "stats.getCollectionStats", {"stat": "fail"}, collection_id="x"
    )
    trees = tree_page(roots), tree_page([], userid="b")
    pages = make_current_pages(
        spark,
        *trees,
        collection_stats_page("2-3", 4),
        collection_stats_page("3", 9),
        failed_page,
    )
    assert collect_row_counts(
        daily_tables.collection_stats(pages), "id", "views"
    ) == Counter([("1-2-3", 4), ("1-2-3", 4), ("x", None), (None, None)])
    rollup_df = daily_tables.collection_rollup(pages)
    assert collect_row_counts(
        rollup_df, "id", "subtree_size", "unknown_views"
    ) == Counter([("1-2-3", 3, 2), ("1-2-3", 1, 0), ("x", 1, 1), (None, 1, 1)])


def test_referrer_domain_comes_from_request_params(spark):
    body = {
        "domain": {
            "referrer": [{"url": "b.example/", "views": "2"}, {"searchterm": ""}]
        }
    }
    pages = make_current_pages(
        spark,
        dated_page("stats.getPhotosetReferrers", body, domain="A.example"),
        dated_page("stats.getPhotoReferrers", body, domain="A.example", photo_id="1"),
        dated_page(
            "stats.getPhotoReferrers", {"domain": {"pages": 0}}, domain="c.example"
        ),
    )
    assert listed(daily_tables.extract_referrers(pages)) == [
        ("Photoset", "a", TODAY, "A.example", "b.example/", None, 2),
        ("Photoset", "a", TODAY, "A.example", None, "", None),
    ]


def test_unknown_string_and_integer_fields_are_preserved(spark):
    unknown = {
        "z": "true",
        "b": -5,
        "f": 2.0,
        "t": True,
        "o": {"x": 1},
        "n": None,
        "a1": "[1]",
    }
    body = {
        "photos": {"photo": [{"id": "1", "stats": unknown, **unknown}, {"id": "2"}]}
    }
    pages = make_current_pages(
        spark, page("people.getPhotos", body, statdate=None, user_id="a")
    )
    assert listed(catalog_tables.photo_details(pages), "id", "extra") == [
        ("1", "a1=[1]&b=-5&z=true"),
        ("2", ""),
    ]
    fields_df = decoding.flatten_records(
        pages, "people.getPhotos", "photos", "photo", ["id"], "stats"
    )
    expected_values = {"z": "true", "b": "-5", "a1": "[1]"}
    assert collect_row_counts(fields_df, "id", "field", "content") == Counter(
        [
            *(("1", name, expected_values.get(name)) for name in unknown),
            ("2", None, None),
        ]
    )


def test_envelope_record_count_includes_only_top_level_payload_arrays(spark):
    payload = {"page": "1", "pages": 0, "total": {"views": 3}}
    payload |= {"a": [[1, 2], 3], "b": [4], "c": "[5]"}
    rows = [page("m", {"stat": "ok", "things": payload}), page("m", {"stat": "ok"})]
    assert collect_row_counts(
        decoding.parse_json_envelopes(landed(spark, rows * 2)).drop("response_id")
    ) == Counter(
        [("m", "things", 1, 0, None, None, 3), ("m", None, None, None, None, None, 0)]
    )


def test_extracts_tags_urls_and_all_three_dates_from_photo_info(spark):
    info = {
        "id": 5,
        "dates": {"posted": 10, "taken": "", "other": "x"},
        "tags": {"tag": [{"raw": " Sea ", "machine_tag": "0"}]},
        "urls": {"url": [{"type": "page", "_content": "a.example/5"}]},
    }
    pages = make_current_pages(
        spark, page("photos.getInfo", {"photo": info}, statdate=None, photo_id="05")
    )
    assert listed(catalog_tables.photo_tags(pages)) == [
        ("a", "05", " Sea ", None, 0, '{"raw":" Sea ","machine_tag":"0"}')
    ]
    assert listed(catalog_tables.photo_urls(pages)) == [
        ("a", "05", "page", "a.example/5")
    ]
    assert collect_row_counts(catalog_tables.extract_photo_dates(pages)) == Counter(
        [
            ("a", "5", "posted", "10"),
            ("a", "5", "taken", ""),
            ("a", "5", "lastupdate", None),
        ]
    )


def test_xml_text_is_preserved(spark):
    payload = """<photosets pages="1">
        <photoset id="007" photos=" 4"><title> a &amp; b </title><title>2nd</title></photoset>
        <photoset id="null" primary=""><title><![CDATA[<i>]]></title><description/></photoset>
    </photosets>"""
    row = xml_page("photosets.getList", payload)
    assert listed(walks.photosets(make_current_pages(spark, row))) == [
        ("a", "007", None, 4, " a & b ", None),
        ("a", "null", "", None, "<i>", ""),
    ]
    fields_df = decoding.extract_xml_fields(
        landed(spark, [row, row, xml_page("any", "")])
    )
    assert listed(fields_df, "record_no", "field", "content") == [
        (1, "@id", "007"),
        (1, "@photos", " 4"),
        (1, "title", " a & b "),
        (1, "title", "2nd"),
        (2, "@id", "null"),
        (2, "@primary", ""),
        (2, "title", "<i>"),
        (2, "description", ""),
    ]


def test_xml_fields_keep_namespace_prefixes_and_exclude_nested_text(spark):
    row = xml_page(
        "any", '<list><geo:spot geo:lat="1"><note>a<b>c</b>d</note></geo:spot></list>'
    )
    assert listed(
        decoding.extract_xml_fields(landed(spark, [row])), "element", "field", "content"
    ) == [
        ("geo:spot", "@geo:lat", "1"),
        ("geo:spot", "note", "ad"),
    ]


def test_photoset_record_numbers_are_contiguous_across_pages_of_any_size(spark):
    rows = [
        xml_page(
            "photosets.getPhotos",
            f'<photoset pages="3">{"".join(f"<photo id={photo_id!r}/>" for photo_id in ids)}</photoset>',
            photoset_id="s",
            number=number,
        )
        for number, ids in [(3, "c"), (1, "ab"), (2, "")]
    ]
    actual = collect_row_counts(
        walks.extract_set_photos(make_current_pages(spark, *rows)), "record_no", "id"
    )
    assert actual == Counter([(1, "a"), (2, "b"), (3, "c")])
