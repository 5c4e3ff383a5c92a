"""Generate dirty but schema-valid synthetic data for every table, covering a few accounts."""

import random
from datetime import timedelta
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.samples import NOON, TODAY, page
from viewledger import schemas

USERS = ["007", "7", "a@Z0", "A@Z0", "é@Z1", "b", "c", "d"]
PEOPLE = [*USERS, *(f"fan{number}" for number in range(12))]
PHOTOS = [
    "70000000000",
    "0",
    "058",
    "58",
    "9",
    "10",
    str(2**63 - 1),
    str(2**63),
    "x-1",
    " 5",
    "",
]
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "null",
    "007",
    "two\nlines",
    '<"a" & b>',
    "{x}",
    "Ωé",
    "🐾",
    "ﬁ",
]
COUNTS = [None, 0, 0, 1, 2, 3, 15, 400, -2]
COUNT_TEXTS = [
    None,
    "",
    "n/a",
    "0",
    " 7 ",
    "012",
    "-1",
    "1.0",
    "4\n",
    "9" * 19,
    "900000",
]
RAW_COUNTS = [*COUNTS, *COUNT_TEXTS, 2.0, True, {"n": 1}, [1]]
EPOCHS = [
    None,
    "",
    "soon",
    "5",
    "1581840000",
    " 1581840001",
    "1580515199",
    "999999999999999",
]
TAKEN_DATES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2019-02-30 01:00:00",
    "2019-12-31 23:59:59",
    "2019-5-5",
]
TAGS = [
    None,
    "",
    "  ",
    "drone",
    " DRONE ",
    "Island",
    "madrone",
    "ÉTÉ",
    "été",
    "100%",
    "a_b",
    "海",
]
DOMAINS = ["a.example", "A.example", "bücher.example", "x&y=z"]
PATHS = [
    "/groups/photos",
    "galleries/",
    "/FAVORITES/",
    "/photos/tags/",
    "/search?q=sAnd",
    "/",
]
URLS = [
    None,
    "",
    *(f"https://a.example{path}" for path in PATHS),
    "x" * 2000 + "/Photos",
]
COLLECTIONS = [None, "1", "9-1", "9-2", "9-2-3", "9-"]


class MessyDataGenerator:
    """Sample rows from small pools of edge-case values to force frequent key collisions."""

    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.responses = []

    def write(self, folder):
        for userid in USERS:
            for run_id in (1, 2, 3):
                self.crawl(userid=userid, run_id=run_id)
                for days_ago in self.chance.sample([0, 1, 2, 28, 29], 3):
                    self.poll(
                        userid=userid,
                        run_id=run_id,
                        statdate=TODAY - timedelta(days_ago),
                    )
        for spec, rows in self.tables().items():
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(spec.schema))
            pq.write_table(arrow_table, f"{folder}/{spec.name}.parquet")

    def tables(self):
        days = [
            TODAY - timedelta(n) for n in (-1, 0, 1, 2, 3, 7, 8, 11, 15, 16, 28, 29, 40)
        ]
        daily_keys = {"userid": USERS, "statdate": days}
        photo_keys = {"userid": USERS, "photo_id": PHOTOS}
        states = self.rows(
            120, userid=USERS[1:], stats_date=days, stats_state=["live", "frozen"]
        )
        short_ids = [
            None,
            "",
            "1",
            "21",
            "1121",
            " 21",
            "a",
            "0O",
            "npL6MjP8Qfc",
            "npL6MjP8Qfd",
        ]
        requests = self.chance.sample(self.responses, 200) + [
            page("never.answered", None)
        ]
        return {
            schemas.ACCOUNTS: [
                {"userid": userid} for userid in [*USERS[:-1], "unseen"]
            ],
            schemas.RESPONSES: self.responses + self.chance.sample(self.responses, 100),
            schemas.REQUESTS: with_row_numbers(requests, "request_id"),
            schemas.STATS_STATUS: with_row_numbers(states, "seq"),
            schemas.SHORT_LINKS: with_row_numbers(
                self.rows(40, short_id=short_ids), "link_id"
            ),
            schemas.STATS_PHOTOS: self.rows(
                900,
                **daily_keys,
                id=PHOTOS,
                title=TEXTS,
                **fill_columns(schemas.PHOTO_COUNTERS, COUNTS),
            ),
            schemas.STATS_TOTALS: self.rows(
                120, **daily_keys, **fill_columns(schemas.TOTAL_COUNTERS, COUNTS)
            ),
            schemas.STATS_PHOTOS_DOMAINS: self.rows(
                300,
                **daily_keys,
                domain=DOMAINS[1:3],
                url=URLS,
                searchterm=TAGS,
                views=COUNT_TEXTS,
            ),
            schemas.PHOTO_DETAILS: self.rows(
                90,
                userid=USERS,
                id=PHOTOS,
                title=TEXTS,
                ispublic=[None, 0, 1],
                taken=TAKEN_DATES,
                **fill_columns(["posted", "lastupdate"], EPOCHS),
            ),
            schemas.PHOTO_TAGS: self.rows(90, **photo_keys, raw=TAGS),
            schemas.PHOTO_FAVES: self.rows(
                250, **photo_keys, nsid=PEOPLE, favedate=EPOCHS
            ),
        }

    def rows(self, count, **pools):
        return [
            {k: self.chance.choice(pool) for k, pool in pools.items()}
            for _ in range(count)
        ]

    def record(self, **pools):
        """Generate an API record with some fields randomly omitted."""
        return {
            k: v
            for k, v in self.rows(1, **pools)[0].items()
            if self.chance.random() < 0.9
        }

    def records(self, max_records=3, **pools):
        return [
            self.record(**pools) for _ in range(self.chance.randint(0, max_records))
        ]

    def land(self, method, body, **call):
        """Append a response, occasionally dropping it or adding a failed attempt before it."""
        random_value = self.chance.random()
        call["fetched_at"] = NOON - timedelta(minutes=self.chance.expovariate(1 / 200))
        if random_value < 0.1:
            api_error = {"stat": "fail", **self.record(code=RAW_COUNTS, message=TEXTS)}
            error_body = self.chance.choice([None, "", '{"cut": [', "<rsp", api_error])
            status = self.chance.choice([200, 200, 500, None])
            self.responses.append(page(method, error_body, http_status=status, **call))
        if random_value > 0.015:
            self.responses.append(page(method, body, **call))

    def page_counts(self):
        count = self.chance.choice([0, 1, 1, 2, 3])
        reported_counts = [count, str(count)] * 30 + [count + 1]
        return [
            (n, self.chance.choice(reported_counts))
            for n in range(1, max(count, 1) + 1)
        ]

    def in_json(self, method, path, pools, key=None, **call):
        """Append paginated JSON responses and return their records' distinct `key` values."""
        (payload, name), keys = path.split("."), set()
        for number, pages in self.page_counts():
            records = self.records(**pools)
            body = {
                payload: {
                    "pages": pages,
                    name: records,
                    **self.record(total=RAW_COUNTS),
                }
            }
            self.land(method, body, number=number, **call)
            keys.update(
                str(record[key]) for record in records if record.get(key) is not None
            )
        return sorted(keys)

    def in_xml(self, method, path, pools, **call):
        def to_xml(record):
            attributes = (
                f"{k}={quoteattr(v)}" for k, v in record.items() if v is not None
            )
            texts = self.record(title=TEXTS[1:], description=TEXTS[1:])
            children = "".join(f"<{k}>{escape(v)}</{k}>" for k, v in texts.items())
            return f"\n\t<{name} {' '.join(attributes)}>{children}</{name}>"

        payload, name = path.split(".")
        for number, pages in self.page_counts():
            records_xml = "".join(map(to_xml, self.records(5, **pools)))
            body = f'<rsp stat="ok"><{payload} pages="{pages}">{records_xml}</{payload}></rsp>'
            self.land(method, body, number=number, format="rest", **call)

    def poll(self, **call):
        def add_stats_response(method, **params):
            body = {"stats": self.record(views=RAW_COUNTS, comments=RAW_COUNTS)}
            self.land(f"stats.get{method}Stats", body, **dated_call, **params)

        def build_tree(depth):
            nodes = self.records(2, id=COLLECTIONS, title=TEXTS) if depth else []
            return [node | {"collection": build_tree(depth - 1)} for node in nodes]

        dated_call = call | {"date": str(call["statdate"])}
        user_call = call | {"user_id": call["userid"]}
        counters = self.rows(
            9, **fill_columns([*schemas.PHOTO_COUNTERS, "shares"], RAW_COUNTS)
        )
        photo = {
            "id": [*PHOTOS, None, 12],
            "title": TEXTS,
            "stats": [*counters, {}, None],
        }
        self.in_json("stats.getPopularPhotos", "photos.photo", photo, **dated_call)
        for params in (call, dated_call):
            scopes = fill_columns(
                schemas.TOTAL_COUNTERS, self.rows(9, views=RAW_COUNTS)
            )
            self.land("stats.getTotalViews", {"stats": self.record(**scopes)}, **params)
        add_stats_response("Photostream")

        text_fields = fill_columns(
            ["title", "description"], self.rows(9, _content=TEXTS)
        )
        photoset = {"id": [None, "01", 2], "photos": RAW_COUNTS, **text_fields}
        for name in self.in_json(
            "photosets.getList", "photosets.photoset", photoset, "id", **user_call
        ):
            add_stats_response("Photoset", photoset_id=name)
        body = {"collections": {"collection": build_tree(3)}}
        self.land("collections.getTree", body, collection_id="0", **user_call)
        for name in self.chance.sample(["1", "2", "2-3", "3", ""], 3):
            add_stats_response("Collection", collection_id=name)

        domain = {"name": [*DOMAINS, None], "views": RAW_COUNTS}
        referrer = {"url": URLS, "searchterm": TAGS, "views": RAW_COUNTS}
        for scope, photo_id in [
            *fill_columns(schemas.REFERRER_TABLES, None).items(),
            ("Photo", "9"),
        ]:
            method, scope_call = f"stats.get{scope}", dated_call | {
                "photo_id": photo_id
            }
            for name in self.in_json(
                f"{method}Domains", "domains.domain", domain, "name", **scope_call
            ):
                self.in_json(
                    f"{method}Referrers",
                    "domain.referrer",
                    referrer,
                    domain=name,
                    **scope_call,
                )

    def crawl(self, **call):
        call["statdate"] = None
        user_call = call | {"user_id": call["userid"]}
        photo = {
            "id": [*PHOTOS, None],
            "title": TEXTS,
            **fill_columns(["ispublic", "new"], RAW_COUNTS),
        }
        for item_id in self.in_json(
            "people.getPhotos", "photos.photo", photo, "id", **user_call
        ):
            person = {"nsid": [*PEOPLE, None], "username": TEXTS, "favedate": EPOCHS}
            self.in_json(
                "photos.getFavorites", "photo.person", person, photo_id=item_id, **call
            )
            info = self.record(
                id=[item_id],
                dates=[
                    self.record(
                        posted=EPOCHS, taken=TAKEN_DATES, lastupdate=[*EPOCHS, 5]
                    )
                ],
                tags=[{"tag": self.records(raw=TAGS, machine_tag=RAW_COUNTS)}],
                urls=[{"url": self.records(type=TEXTS, _content=URLS)}],
            )
            self.land("photos.getInfo", {"photo": info}, photo_id=item_id, **call)

        flags = fill_columns(["friend", "photos", "ispublic", "isprimary"], COUNT_TEXTS)
        item = {"id": PHOTOS, "title": TEXTS, "lastupdate": EPOCHS, **flags}
        contact = {"nsid": PEOPLE[:10], "username": TEXTS, **flags}
        self.in_xml("contacts.getList", "contacts.contact", contact, **call)
        self.in_xml("photosets.getList", "photosets.photoset", item, **call)
        self.in_xml("photos.recentlyUpdated", "photos.photo", item, **call)
        for item_id in (None, "me", "007"):
            self.in_xml(
                "people.getPhotos", "photos.photo", item, user_id=item_id, **call
            )
            self.in_xml(
                "photosets.getPhotos",
                "photoset.photo",
                item,
                photoset_id=item_id,
                **call,
            )


def fill_columns(columns, value):
    return dict.fromkeys(columns, value)


def with_row_numbers(rows, column):
    return [row | {column: number} for number, row in enumerate(rows, start=1)]
