"""DuckDB SQL fragments shared by the queries' SQL statements."""

from __future__ import annotations

from viewledger.functions.traffic import DEFAULT_RULES, OTHER_CATEGORY
from viewledger.schemas import PARAM_NAMES, PHOTO_COUNTERS, TOTAL_COUNTERS


def number(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,18}} *')"
        f" THEN CAST(trim({expr}, ' ') AS BIGINT) END)"
    )


def field(json_expr: str, path: str) -> str:
    return f"json_extract_string({json_expr}, '$.{path}')"


def count(json_expr: str, path: str) -> str:
    return number(field(json_expr, path))


def entries(json_expr: str, path: str) -> str:
    """Build a lateral table that unnests a JSON array into column `r`."""
    return f"unnest(json_extract({json_expr}, '$.{path}[*]')) AS entries(r)"


def total(expr: str) -> str:
    return f"CAST(sum({expr}) AS BIGINT)"


def total_or_zero(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def term(expr: str) -> str:
    return f"nullif(lower(trim({expr}, ' ')), '')"


def params(**param_exprs: str) -> str:
    fields = (
        f"'{name}': CAST({param_exprs.get(name, 'NULL')} AS VARCHAR)"
        for name in PARAM_NAMES
    )
    return f"{{{', '.join(fields)}}}"


def is_call(method: str, **param_exprs: str) -> str:
    return (
        f"(method = '{method}' AND params IS NOT DISTINCT FROM {params(**param_exprs)})"
    )


def is_daily_call(method: str, **param_exprs: str) -> str:
    return f"(statdate IS NOT NULL AND {is_call(method, **param_exprs)})"


def with_replayed_responses(statement: str) -> str:
    """Wrap `statement` to read the latest run of each call in `responses` as a single new run.

    Pagination stops at the first page that reports itself as the last, so later pages are excluded.
    """
    return f"""
WITH recorded AS (
    SELECT * FROM responses
    QUALIFY run_id = max(run_id) OVER (PARTITION BY userid, method, statdate, format, params)
),
reached AS (
    WITH responses AS (FROM recorded WHERE page >= 1), {PAGES_CTES}
    SELECT response_id FROM kept QUALIFY page <= min(page) FILTER (page >= page_count)
        OVER (PARTITION BY userid, method, statdate, params)
)
FROM (WITH responses AS (SELECT * REPLACE (CAST(1 AS BIGINT) AS run_id)
                         FROM recorded SEMI JOIN reached USING (response_id))
      FROM ({statement}))"""


def collection_nodes_cte(pages_table: str) -> str:
    """Build the recursive CTE `nodes`, with a row per collection `r` in `pages_table`'s trees."""
    return f"""
nodes AS (
    SELECT userid, statdate, run_id, r, CAST(NULL AS VARCHAR) AS parent_id, 1 AS depth
    FROM {pages_table}, {entries("payload", "collection")} WHERE {IS_TREE_CALL}
    UNION ALL
    SELECT userid, statdate, run_id, unnest(json_extract(r, '$.collection[*]')),
           {field("r", "id")}, depth + 1
    FROM nodes
)"""


SCOPES = ["Photo", "Photostream", "Photoset", "Collection"]
IS_PHOTOS_CALL = is_daily_call("stats.getPopularPhotos", date="statdate")
IS_TOTALS_CALL = is_daily_call("stats.getTotalViews", date="statdate")
IS_ALLTIME_CALL = is_daily_call("stats.getTotalViews")
IS_STREAM_CALL = is_daily_call("stats.getPhotostreamStats", date="statdate")
IS_SETS_CALL = is_daily_call("photosets.getList", user_id="userid")
IS_TREE_CALL = is_daily_call(
    "collections.getTree", user_id="userid", collection_id="'0'"
)
IS_DOMAINS_CALL = " OR ".join(
    is_daily_call(f"stats.get{scope}Domains", date="statdate") for scope in SCOPES
)
IS_CATALOG_CALL = (
    f"(statdate IS NULL AND {is_call('people.getPhotos', user_id='userid')})"
)

SHORT_ID = f"regexp_replace({field('r', 'id')}, '^[^-]*-', '')"
PHOTO_FIELDS = ", ".join(
    [
        f"{field('r', 'id')} AS id, {field('r', 'title')} AS title",
        *(f"{count('r', f'stats.{name}')} AS {name}" for name in PHOTO_COUNTERS),
    ]
)
TOTAL_FIELDS = ", ".join(
    f"{count('payload', f'{name}.views')} AS \"{name}\"" for name in TOTAL_COUNTERS
)
PHOTO_COLUMNS = ", ".join(["userid", "statdate", "id", "title", *PHOTO_COUNTERS])

_CATEGORY_WHEN_CLAUSES = " ".join(
    f"WHEN contains(lower(url), '{substring}') THEN '{category}'"
    for substring, category in DEFAULT_RULES
)
CATEGORY_EXPR = f"CASE {_CATEGORY_WHEN_CLAUSES} ELSE '{OTHER_CATEGORY}' END"

STATES_CTE = """
states AS (
    SELECT userid, stats_date AS statdate, arg_max(stats_state, seq) AS stats_state,
           max(seq) AS seq, count(*) AS log_rows
    FROM stats_status GROUP BY ALL
)"""

CALENDAR_DAYS = "DATE '2020-02-16' - CAST(unnest(range(29)) AS INT)"

PENDING_CTES = f"""{STATES_CTE},
pending AS (
    SELECT userid, statdate, coalesce(stats_state, 'unsynced') AS stats_state
    FROM (SELECT userid, {CALENDAR_DAYS} AS statdate FROM accounts)
    LEFT JOIN states USING (userid, statdate)
    WHERE stats_state IS DISTINCT FROM 'frozen'
)"""

# Parse, validate and deduplicate JSON response pages, then select each call's latest complete run.
PAGES_CTES = f"""
parsed AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN json(body) END AS doc
    FROM responses WHERE format = 'json' AND http_status = 200
),
good AS (
    SELECT *, list_filter(json_extract(doc, '$.*'), lambda v: json_type(v) = 'OBJECT')[1] AS payload
    FROM parsed WHERE json_type(doc) = 'OBJECT' AND {field("doc", "stat")} IS DISTINCT FROM 'fail'
),
kept AS (
    SELECT *, greatest(coalesce({count("payload", "pages")}, 1), 1) AS page_count FROM good
    QUALIFY response_id
        = max(response_id) OVER (PARTITION BY userid, method, statdate, params, run_id, page)
),
complete AS (
    SELECT * FROM kept
    WINDOW one_fetch AS (PARTITION BY userid, method, statdate, params, run_id)
    QUALIFY bool_and(page BETWEEN 1 AND page_count) OVER one_fetch
        AND min(page_count) OVER one_fetch = count(*) OVER one_fetch
        AND max(page_count) OVER one_fetch = count(*) OVER one_fetch
),
current_pages AS (
    SELECT * FROM complete
    QUALIFY run_id = max(run_id) OVER (PARTITION BY userid, method, statdate, params)
)"""

# Derive each run's follow-up calls and progress, then the pages and state of each slice's snapshot.
SNAPSHOTS_CTES = f"""{PAGES_CTES}, {collection_nodes_cte("complete")},
openings AS (
    SELECT * FROM complete
    WHERE {IS_PHOTOS_CALL} OR {IS_TOTALS_CALL} OR {IS_ALLTIME_CALL} OR {IS_STREAM_CALL}
       OR {IS_SETS_CALL} OR {IS_TREE_CALL} OR {IS_DOMAINS_CALL} OR {IS_CATALOG_CALL}
),
leads(run_id, userid, statdate, method, params) AS (
    SELECT run_id, userid, statdate, replace(method, 'Domains', 'Referrers'),
           {params(date="statdate", domain=field("r", "name"))}
    FROM openings, {entries("payload", "domain")}
    WHERE method LIKE '%Domains' AND {field("r", "name")} IS NOT NULL
    UNION
    SELECT run_id, userid, statdate, 'stats.getPhotosetStats',
           {params(date="statdate", photoset_id=field("r", "id"))}
    FROM openings, {entries("payload", "photoset")}
    WHERE {IS_SETS_CALL} AND {field("r", "id")} IS NOT NULL
    UNION
    SELECT run_id, userid, statdate, 'stats.getCollectionStats',
           {params(date="statdate", collection_id=SHORT_ID)}
    FROM nodes WHERE {field("r", "id")} IS NOT NULL
    UNION
    SELECT run_id, userid, statdate, unnest(['photos.getFavorites', 'photos.getInfo']),
           {params(photo_id=field("r", "id"))}
    FROM openings, {entries("payload", "photo")}
    WHERE {IS_CATALOG_CALL} AND {field("r", "id")} IS NOT NULL
),
lead_pages AS (
    SELECT l.*, c.page, c.payload
    FROM leads l LEFT JOIN complete c
      ON c.run_id = l.run_id AND c.userid = l.userid AND c.method = l.method
     AND c.statdate IS NOT DISTINCT FROM l.statdate AND c.params IS NOT DISTINCT FROM l.params
),
run_pages AS (
    SELECT run_id, userid, statdate, method, params, page, payload, true AS opening FROM openings
    UNION ALL SELECT *, false FROM lead_pages
),
progress AS (
    SELECT userid, statdate, run_id,
           CAST(count(*) FILTER (opening) AS INT) AS opening_complete,
           count(*) FILTER (NOT opening) AS followups_needed,
           count(*) FILTER (page IS NULL) AS followups_missing
    FROM run_pages WHERE coalesce(page, 1) = 1 AND method <> 'stats.getCollectionStats' GROUP BY ALL
),
chosen AS (
    SELECT userid, statdate, max(run_id) AS run_id FROM progress
    WHERE opening_complete = if(statdate IS NULL, 1, 10) AND followups_missing = 0 GROUP BY ALL
),
snapshot_pages AS (
    SELECT p.* FROM run_pages p JOIN chosen c
      ON c.userid = p.userid AND c.run_id = p.run_id AND c.statdate IS NOT DISTINCT FROM p.statdate
),
snapshots AS (
    SELECT userid, statdate, run_id,
           if(min(epoch_us(fetched_at)) // 86400000000 = statdate - DATE '1970-01-01',
              'live', 'frozen') AS stats_state
    FROM chosen JOIN responses USING (userid, statdate, run_id) GROUP BY userid, statdate, run_id
),
snapshot_photos AS (
    SELECT userid, statdate, count(*) AS n, {total(count("r", "stats.views"))} AS views
    FROM snapshot_pages, {entries("payload", "photo")} WHERE {IS_PHOTOS_CALL} GROUP BY ALL
),
snapshot_referrers AS (
    SELECT userid, statdate, method, count(*) AS n, {total(count("r", "views"))} AS views
    FROM snapshot_pages, {entries("payload", "referrer")}
    WHERE method LIKE '%Referrers' GROUP BY ALL
)"""
