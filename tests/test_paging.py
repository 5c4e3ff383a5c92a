"""Tests for page validation and page selection across retries and runs."""

import random
from collections import Counter

from tests import brute_force
from tests.samples import collect_row_counts, landed, listed, page, photos_page
from viewledger.operators.decoding import parse_json_envelopes, extract_xml_fields
from viewledger.operators.paging import (
    audit_paging,
    current_pages,
    kept_pages,
    deduplicate_and_label_pages,
)
from viewledger.operators.validation import validate_pages, get_failed_pages

# Synthetic response bodies, most of them intentionally malformed.
JSON_BODIES = [
    '{"photos": {"pages": "3", "photo": [{"title": "a \\"b\\" \\u00e9 ]}"}]}, "stat": "ok"}',
    '\n{ "stat" : "ok", "list": [{"pages": 9}], "any" : { "pages" : " 2 " }, "b": {"pages": 7} } ',
    '{"stat": "fail", "code": "98", "message": "Bad \\u0074oken"}',
    '{"stat": "fail", "code": 1.5}',
    '{"stat": "FAIL", "p": {"pages": 0}}',
    '{"stat": null, "p": {"pages": 2.0}}',
    '{"p": {"pages": -2, "inner": {"pages": 5}}}',
    '{"note": "{\\"pages\\": 9}", "p": {"pages": 2}}',
    "{}",
    '{"p": {}} trailing',
    '{"p": {}}{"p": {}}',
    '{"p": {}},{"p": {}}',
    '{"p": {}}]',
    '{"a":{}},null]junk',
    '{"a":{}},{"landed":"0"}]junk',
    '{"note": "\\u007b", "landed": [1], "p": {"pages": 2, "r": {"id": 1, "id": 2}}}',
    '[{"p": {}}]',
    "{'p': {}}",
    '{"p": NaN}',
    '{"p": 01}',
    '{"p": {},}',
    '{"p": "line\nbreak"}',
    "null",
    '"text"',
    "upstream closed early",
    None,
]
XML_BODIES = [
    '<?xml version="1.0"?>\n<rsp stat="ok"><s a="x>/y" pages="4"><t>a &amp; b</t></s></rsp>\n',
    "<rsp stat='ok'><!-- <old pages='9'/> --><groups pages = '&#50;'/></rsp><!-- end -->",
    '<rsp stat="ok"><s note="pages=\'9\'" subpages="8"><t pages="7"/></s><u pages="6"/></rsp>',
    '<rsp stat="ok"><s pages="2"><s><s><![CDATA[</s>]]></s></s></s></rsp>',
    '<rsp stat="fail"><err code="98" msg="Bad &lt;token&gt;"/><err code="2"/></rsp>',
    '<rsp stat="fail"/>',
    '<rsp stat="OK"/>',
    '<rsp stat="ok"/>',
    '\ufeff<rsp stat="ok"/>',
    "<rsp/>",
    '<?xml version="1.0" encoding="u?-8"?><rsp stat="ok"/>',
    '<!DOCTYPE r [<!ENTTY a "b">]><r stat="ok"/>',
    '<!DOCTYPE r PUBLIC "a" "b" [<!ELEMENT r (#PCDATA)>]><r stat="ok"/>',
    '<reply stat="ok"><a pages="3"/></reply>',
    '<reply stat="fail"><err code="7" msg="No"/></reply>',
    '<!-- c --><!DOCTYPE rsp><rsp stat="ok"><a/></rsp>',
    '<!DOCTYPE rsp [<!ENTITY n "&m;2"><!ENTITY m "1">]><rsp stat="ok"><a pages="&n;"/></rsp>',
    """<!DOCTYPE r [<!-- ]> --><!ENTITY q '"]>'>]><r><err msg="&q;&q;"/></r>""",
    '<!DOCTYPE r [<!ENTITY loop "&loop;">]><r stat="ok">&loop;</r>',
    '<rsp stat="ok"><a/></rsp></landed>junk',
    '<?xml version="1.1"?><rsp stat="ok"><a><b c="&#1;"/></a></rsp>',
    "<!DOCTYPE html><html><body>Resting</body></html>",
    "<html/>",
    "<html><body>Resting<br></body></html>",
    '<rsp stat="ok"/>trailing',
    'leading<rsp stat="ok"/>',
    '<rsp stat="ok"/><rsp stat="ok"/>',
    '<rsp stat="ok"><s>&nbsp;</s></rsp>',
    '<rsp stat="ok"><s a="1" a="2"/></rsp>',
    '<rsp stat="ok"><s></t></rsp>',
    ' <?xml version="1.0"?><rsp stat="ok"/>',
    None,
]


def test_validation_matches_strict_parsers_at_every_truncation_point(spark):
    rows = [
        page("any", body and body[:end], format=body_format)
        for body_format, bodies in (("json", JSON_BODIES), ("rest", XML_BODIES))
        for body in bodies
        for end in range(len(body or "") + 1)
    ]
    rows += [page("any", "{}", http_status=status) for status in (None, 204, 500)]
    rows += [
        page("any", "f({})", format="jsonp", http_status=status)
        for status in (200, 503)
    ]
    columns = ["format", "body", "verdict", "code", "message", "page_count"]
    expected = Counter(
        tuple(row[name] for name in columns) for row in brute_force.attempts(rows)
    )
    assert collect_row_counts(validate_pages(landed(spark, rows)), *columns) == expected


def test_current_pages_selects_latest_successful_attempt_of_latest_complete_fetch(
    spark,
):
    old_run = photos_page({}, run_id=1)
    superseded = photos_page({}, 2, run_id=2)
    current = [photos_page({}, 2, run_id=2), photos_page({}, "2", run_id=2, number=2)]
    failed = photos_page({}, 2, run_id=2, http_status=500)
    partial_run = photos_page({}, 2, run_id=3)
    responses = landed(
        spark, [old_run, superseded, *current, *current, failed, failed, partial_run]
    )

    def count_ids(rows):
        return Counter((row["response_id"],) for row in rows)

    assert collect_row_counts(current_pages(responses), "response_id") == count_ids(
        current
    )
    assert collect_row_counts(kept_pages(responses), "response_id") == count_ids(
        [old_run, *current, partial_run]
    )
    assert collect_row_counts(
        deduplicate_and_label_pages(responses), "response_id"
    ) == count_ids([old_run, *current, partial_run, failed])
    assert collect_row_counts(get_failed_pages(responses), "response_id") == count_ids(
        [failed]
    )


def test_random_fetches_match_brute_force(spark):
    rng = random.Random(7)
    rows = [
        photos_page(
            {},
            rng.choice([page_count] * 6 + [0, 1, 4]),
            userid=f"u{call}",
            run_id=rng.randint(1, 3),
            number=rng.choice([*range(1, page_count + 1)] * 5 + [0, 3]),
            http_status=rng.choice([200] * 5 + [None]),
        )
        | ({"statdate": None} if call % 2 else {})
        for call in range(300)
        for page_count in [rng.randint(1, 3)]
        for _ in range(rng.randint(1, 12))
    ]
    rows += rng.sample(rows, 200)
    responses = landed(spark, rows)
    expected = Counter((row["response_id"],) for row in brute_force.current_pages(rows))
    assert len(expected) > 100
    assert collect_row_counts(current_pages(responses), "response_id") == expected
    assert collect_row_counts(audit_paging(responses)) == Counter(
        brute_force.paging_audit(rows)
    )


def test_handles_huge_page_count_without_enumerating_pages(spark):
    responses = landed(spark, [photos_page({}, 10**17)])
    assert current_pages(responses).isEmpty()
    assert listed(audit_paging(responses), "missing_pages") == [(10**17 - 1,)]


def test_valid_json_with_deep_nesting_or_long_numbers_is_not_malformed(spark):
    nested_array = "[" * 3000 + '"]\\","' + "]" * 3000
    bodies = {
        f' {{"s": "{{", "p" : {{"deep": {nested_array}, "pages": 2, "more": [1, {{}}]}} }} ': (
            "ok",
            2,
        ),
        f'{{"deep": {nested_array}, "st\\u0061t": "fail", "code": null}}': (
            "service",
            None,
        ),
        f'{{"p": {{"n": {"7" * 1200}, "pages": 3}}}}': ("ok", 3),
        f'{{"p": {{"deep": {nested_array[:-1]}}}}}': ("malformed", None),
    }
    responses = landed(spark, [page("any", body) for body in bodies])
    validated = validate_pages(responses).orderBy("response_id")
    assert listed(validated, "verdict", "page_count") == list(bodies.values())
    assert collect_row_counts(
        parse_json_envelopes(responses), "payload", "records"
    ) == {("p", 3): 1, ("p", 0): 1}


def test_excessive_entity_expansion_marks_page_malformed(spark):
    # Synthetic "billion laughs" XML entity expansion attack.
    entities = "".join(f'<!ENTITY e{n} "{f"&e{n + 1};" * 10}">' for n in range(12))
    body = f'<!DOCTYPE r [{entities}<!ENTITY e12 "x">]><r stat="ok">&e0;</r>'
    validated = validate_pages(landed(spark, [page("any", body, format="rest")]))
    assert listed(validated, "verdict") == [("malformed",)]


def test_xml_decoder_tolerates_malformed_bodies(spark):
    pages = landed(spark, [page("any", body, format="rest") for body in XML_BODIES])
    assert collect_row_counts(extract_xml_fields(pages), "field", "content") == {
        ("@pages", "7"): 1,
        ("s", "</s>"): 1,
    }
