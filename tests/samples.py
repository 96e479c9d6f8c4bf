"""Test input data. All sites, visitors, queries, orders and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickworth.config import INTENTS, AttributionConfig
from clickworth.sources import schemas

SITE = "https://example.com"
ACME = AttributionConfig(brand_terms=["acme"], run_date=date(2024, 2, 1))
TABLES = {
    "search_export": schemas.SEARCH_EXPORT,
    "search_revisions": schemas.SEARCH_REVISIONS,
    "analytics_export": schemas.ANALYTICS_EXPORT,
    "analytics_intraday": schemas.ANALYTICS_INTRADAY,
    "site_brands": schemas.SITE_BRANDS,
    "query_labels": schemas.QUERY_LABELS,
    "country_codes": schemas.COUNTRY_CODES,
    "run_settings": schemas.RUN_SETTINGS,
}


def january(day):
    """Return the date for a day number, where 1 is 2024-01-01. The result may fall outside January."""
    return date(2023, 12, 31) + timedelta(days=day)


def search_row(query, path, clicks, day=10, device="DESKTOP", **others):
    return {
        "data_date": january(day),
        "query": query,
        "url": SITE + path,
        "device": device,
        "search_type": "WEB",
        "clicks": clicks,
        "impressions": 100,
        "country": "ard",
        "load_date": january(day + 2),
    } | others


def make_event_param(key, value):
    value_field = {str: "string_value", int: "int_value", float: "double_value"}[
        type(value)
    ]
    return {"key": key, "value": {value_field: value}}


def make_event(
    user,
    name,
    path=None,
    medium=None,
    *,
    day=10,
    at=0,
    session=1,
    value=None,
    paid=None,
    on="desktop",
    **others,
):
    """Build an event row timestamped ``at`` seconds after noon UTC on the given day."""
    params = {
        "ga_session_id": session,
        "page_location": path and SITE + path,
        "medium": medium,
        "value": value,
    }
    return {
        "event_date": january(day).strftime("%Y%m%d"),
        "event_timestamp": (
            (january(day) - date(1970, 1, 1)).days * 86_400 + 43_200 + at
        )
        * 1_000_000,
        "event_name": name,
        "user_pseudo_id": user,
        "device": {"category": on},
        "geo": {"country": "Ardovia"},
        "ecommerce": {"purchase_revenue": paid},
        "event_params": [
            make_event_param(key, param_value)
            for key, param_value in params.items()
            if param_value is not None
        ],
        "load_date": january(day + 1),
        "received_at": datetime(2024, 2, 1, tzinfo=timezone.utc),
    } | others


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_exports(output_dir, **tables):
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(output_dir) / f"{table_name}.parquet",
        )
    return str(output_dir)


EXAMPLE_SEARCH_ROWS = [
    search_row("Acme Pricing", "/pricing/", 4),
    search_row("acme pricing", "/Pricing?x=1", 6, device="desktop", search_type="web"),
    search_row("buy widgets", "/pricing", 4),
    search_row("buy widgets", "/pricing", 2, day=11, device="MOBILE"),
    search_row("widget history", "/pricing", 4),
    search_row("widget phone", "/contact", 10, device="MOBILE"),
    search_row("best widgets", "/blog", 5),
    search_row("best widgets", "/blog", 9, device=None),
    search_row(None, "/pricing", 50),
    search_row("", "/pricing", 6),
    search_row("acme logo", "/pricing", 9, search_type="IMAGE"),
    search_row("widget faq", "/pricing", 0),
    search_row("acme pricing", "/pricing", 9, day=30),
]
EXAMPLE_EVENTS = [
    make_event("u1", "session_start", medium="organic"),
    make_event("u1", "page_view", "/pricing/", at=1),
    make_event("u1", "purchase", "/checkout", at=2, paid=100.0),
    make_event("u2", "session_start", "/pricing"),
    make_event("u2", "page_view", "/pricing", "Organic", at=1),
    make_event("u3", "session_start", "/pricing", "organic", day=11, on="mobile"),
    make_event("u3", "generate_lead", day=11, on="mobile", at=1, value=20.0),
    make_event("u4", "session_start", "/pricing", "organic", day=11, on="tablet"),
    make_event("u5", "session_start", "/contact", "organic", on="mobile"),
    make_event("u5", "form_submit", on="mobile", at=1, value=30),
    make_event("u6", "session_start", "/blog", "organic", day=11),
    make_event("u7", "session_start", "/pricing", "cpc"),
    make_event("u7", "page_view", medium="organic", at=1),
    make_event("u7", "purchase", at=2, paid=999.0),
    make_event("u8", "purchase", "/pricing", "organic", session=None, paid=500.0),
]

_EDGE_CASE_QUERIES = [
    None,
    "",
    " ",
    "Cobalt Wren",
    "cobaltwren login",
    "wrens of cobalt",
    "cobalt wrench",
    "best wren bird cobalt",
    "cobolt wren",
    "cobált wren",
    "cobalt  wern 😩",
    "cobaltwre😩",
    "écobalt_wren",
    "buy\nkiln",
    "sign up",
    "sign-in",
    "cafétop",
    "top_speed",
    "cheap kiln",
    "cheapest kiln",
    "c++ kiln",
    "c.balt",
    "kiln kiln",
    "价格 kiln",
    "ｚ kiln",
    'it\'s "a" \\E kiln',
    "kiln " * 300 + "vs",
]
_EDGE_CASE_URLS = [
    None,
    "",
    "/",
    "?",
    "no-scheme/a",
    "https://cobaltwren.example",
    "https://cobaltwren.example/",
    "https://CobaltWren.example/?a=/?b",
    "https://cobaltwren.example//",
    "http://www.cobaltwren.example#top",
    "https://cobaltwren.example/a/#x?y",
    "https://cobaltwren.example/a",
    "https://kilns.example/É/b",
    "https://kilns.example",
    "https://other.example/go/https://kilns.example",
    "x#y://kilns.example",
]
_MALFORMED_DATES = [
    "2024-01-10",
    "20240132",
    "2024011",
    "2024011 ",
    "+2024011",
    "202401100",
    "20240110\n",
    "",
    "２０２４０１１０",
]
_DAYS = [-20, 1, 2, 10, 10, 10, 10, 11, 11, 24, 28, 29, 30]


def generate_edge_case_tables(seed=7):
    """Generate small tables with nulls in nullable columns, ties, duplicates, refunds and malformed strings."""
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def random_url():
        return pick(
            *_EDGE_CASE_URLS,
            *_EDGE_CASE_URLS[5:8],
            f"https://kilns.example/p/{rng.randrange(12)}",
            SITE + "/rare",
        )

    def random_amount():
        return pick(
            None,
            0.0,
            -round(rng.uniform(1, 90), 2),
            *(round(rng.uniform(1, 300), 2) for _ in range(4)),
        )

    def random_search_row():
        day = pick(*_DAYS)
        return search_row(
            pick(*_EDGE_CASE_QUERIES, f"rare {rng.randrange(99)}"),
            "",
            pick(-1, 0, 1, 1, 2, 3, 11),
            day,
            pick(None, "", "DESKTOP", "DESKTOP", "Desktop", "MOBILE"),
            url=random_url(),
            search_type=pick("WEB", "WEB", "WEB", "web", "IMAGE", ""),
            country=pick(None, "ard", "ARD", "bel", "zzz"),
            load_date=january(day + pick(-1, 2, 2, 3, 4, 22)),
        )

    def random_event(days):
        user = pick(None, "", "robot", *(f"u{rng.randrange(90)}" for _ in range(12)))
        params = [
            make_event_param(
                "ga_session_id", pick(-5, 0, 1_704_900_000, 2**62, 2**62, "7")
            ),
            make_event_param("page_location", random_url() or 7),
            make_event_param(
                "medium",
                pick(
                    *["organic"] * 3, "Organic", "organic ", "Organic Search", "", "cpc"
                ),
            ),
            make_event_param(
                "value", pick(random_amount() or 0.0, random_amount() or 0.0, 12, "12")
            ),
            pick(
                None,
                {"key": None, "value": {"int_value": 1}},
                {"key": "", "value": {}},
                {"key": "medium"},
            ),
            pick(
                None,
                None,
                make_event_param("value", 5.5),
                make_event_param("page_location", "/"),
                make_event_param("Medium", "organic"),
            ),
        ]
        day = pick(*days)
        row = make_event(
            user,
            pick(
                "session_start",
                "page_view",
                "purchase",
                "Purchase",
                "generate_lead",
                "form_submit",
                "signup",
                "",
            ),
            day=day,
            at=pick(0, 0, 1, -14_400, -14_401, 50_000),
            device=pick(
                None,
                {},
                {"category": ""},
                {"category": "mobile"},
                *[{"category": "Desktop"}] * 4,
            ),
            geo=pick(
                None,
                {},
                {"country": "ardovia"},
                {"country": "Belquor"},
                *[{"country": "Ardovia"}] * 3,
            ),
            ecommerce=pick(
                None,
                *[
                    {
                        "purchase_revenue": random_amount(),
                        "transaction_id": pick(None, "", "T1", "t1", "T2"),
                    }
                ]
                * 3,
            ),
            event_params=pick(None, [], *[rng.sample(params, pick(4, 6, 6))] * 12),
            session_traffic_source_last_click=pick(
                None, None, {}, {"channel_group": "Organic Search"}
            ),
            load_date=january(day + pick(0, 1, 1, 4, 22)),
        )
        return (
            row | {"event_date": pick(*_MALFORMED_DATES)}
            if rng.random() < 0.05
            else row
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def add_arrival_delay(row):
        return row | {
            "received_at": row["received_at"] + timedelta(minutes=rng.randrange(5000))
        }

    def make_settings(name, **overrides):
        return {
            "settings_name": name,
            "run_date": january(32),
            "brand_terms": ["Cobalt Wren"],
        } | overrides

    return {
        "search_export": add_duplicates([random_search_row() for _ in range(1200)]),
        "search_revisions": [
            random_search_row() | {"data_date": january(day), "revision": revision}
            for day, revision in [
                (10, 1),
                (10, 3),
                (10, 2),
                (11, 0),
                (5, 1),
                (6, -1),
                (7, 0),
            ]
            * 4
        ],
        "analytics_export": add_duplicates([random_event(_DAYS) for _ in range(1400)]),
        "analytics_intraday": [
            add_arrival_delay(row)
            for row in add_duplicates([random_event([29, 30, 31]) for _ in range(300)])
        ],
        "site_brands": [
            {
                "host": "cobaltwren.example",
                "brand_terms": ["COBALTWREN", None, ""],
                "brand_tokens": ["Wren", "wren", "c++"],
            },
            {
                "host": "kilns.example",
                "brand_terms": [],
                "brand_tokens": ["c++", "\\E", "top"],
                "brand_min_token_matches": 1,
                "brand_negative_terms": ["", None, "speed"],
                "min_clicks": 0,
                "value_per_conversion": 75.0,
            },
            {
                "host": "other.example",
                "brand_terms": [""],
                "brand_tokens": [None],
                "brand_min_token_matches": 0,
            },
            {"host": "Example.com", "brand_terms": ["kiln"]},
        ],
        "query_labels": [
            {
                "label_id": label_id,
                "query": pick(*_EDGE_CASE_QUERIES[1:], "never searched"),
                "intent": pick(*INTENTS, "unsure", "Branded", None),
                "labelled_on": january(pick(5, 19, 20, 25)),
            }
            for label_id in range(120)
        ],
        "country_codes": [
            {"country_name": "Ardovia", "alpha3": "ARD"},
            {"country_name": "Belquor", "alpha3": "ard"},
        ],
        "run_settings": [
            make_settings("plain"),
            make_settings(
                "weightless",
                w_informational=0.0,
                w_commercial=0.0,
                min_clicks=0,
                conversion_events=[],
            ),
            make_settings(
                "all_branded",
                brand_tokens=["zzz"],
                brand_min_token_matches=0,
                value_per_conversion=40.0,
            ),
            make_settings(
                "literal",
                brand_tokens=["C.balt"],
                brand_min_token_matches=1,
                transactional_words=["c++", "\\E"],
            ),
            make_settings(
                "one_day",
                run_date=january(13),
                window_days=1,
                conversion_events=["Purchase"],
                commercial_words=[],
            ),
            make_settings("years", window_days=2000, min_clicks=26),
            make_settings(
                "null_entry", commercial_words=["best", None], window_days=91
            ),
            make_settings(
                "all_wrong",
                brand_terms=None,
                window_days=-3,
                value_per_conversion=-1.0,
                min_clicks=99,
            ),
        ],
    }
