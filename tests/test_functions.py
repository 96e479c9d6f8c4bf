from dataclasses import replace
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickworth import AttributionConfig, DateWindow
from clickworth.functions import dates, events, measures, text, urls
from tests.samples import ACME, make_event, make_dataframe, make_event_param

BLUE_RING_CONFIG = AttributionConfig(
    brand_terms=["blue ring", "bluering"],
    brand_tokens=["blue", "ring"],
    brand_negative_terms=["octopus"],
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column expression maps each dictionary key to its value."""

    def assert_mapping(column_fn, expected, column="given"):
        result_df = spark.createDataFrame(pa.table({column: list(expected)})).select(
            column, column_fn(F.col(column))
        )
        assert dict(result_df.collect()) == expected

    return assert_mapping


def test_page_key(check):
    check(
        urls.page_key,
        {
            "https://Example.com/A/?x=1#y": "https://example.com/a",
            "https://example.com/": "https://example.com",
            "https://example.com/a//": "https://example.com/a/",
            "https://example.com/a/#top": "https://example.com/a/#top",
            "http://www.example.com/a?next=/?": "http://www.example.com/a",
            "/ÉTÉ/ΟΔΟΣ ": "/été/οδος ",
            "/": "",
            None: None,
        },
    )


def test_relaxed_page(check):
    check(
        urls.relaxed_page,
        {
            "http://www.example.com/a//#top/": "example.com/a",
            "https://www.www.example.com": "www.example.com",
            "ftp://example.com//a": "ftp://example.com//a",
            "https://": "",
            None: None,
        },
    )


def test_hosts_and_home_pages(check):
    check(
        urls.host_of,
        {
            "https://a.example/b://c": "a.example",
            "https://a.example#x/y": "a.example",
            "/a": None,
        },
    )
    check(
        urls.is_home_page,
        {
            "https://a.example": True,
            "https://a.example#x": False,
            "a.example": False,
            "": False,
        },
    )


def test_intent_classification(check):
    check(
        lambda query: text.intent_of(query, BLUE_RING_CONFIG),
        {
            "blue ring": "branded",
            "bluering login": "branded",
            "rings in blue": "branded",
            "blue ring octopus": "informational",
            "best blue ring octopus": "commercial",
            "blue spring": "informational",
            "widget prices": "transactional",
            "best widget price": "transactional",
            "gear vs bolt": "commercial",
            "widget sign-in": "navigational",
            "laptop stand": "informational",
            "top_speed": "informational",
            "étop": "commercial",
            "widget " * 5000 + "demo": "transactional",
        },
    )


def test_brand_tokens_are_matched_literally(check):
    config = replace(
        ACME, brand_tokens=["c++", "a.c", "\\E("], brand_min_token_matches=1
    )
    check(
        lambda query: text.is_branded(query, config),
        {"learn c++": True, "abc": False, "cc": False, "\\e(": True},
    )


def test_zero_min_token_matches_marks_all_queries_branded_only_if_tokens_are_set(check):
    no_tokens_config = replace(ACME, brand_min_token_matches=0)
    check(lambda query: text.is_branded(query, no_tokens_config), {"widget": False})
    check(
        lambda query: text.is_branded(
            query, replace(no_tokens_config, brand_tokens=["x"])
        ),
        {"widget": True},
    )


def test_pattern_overrides_word_list_and_empty_list_matches_nothing(check):
    config = replace(ACME, transactional_pattern=r"\d+% off", commercial_words=[])
    expected = {
        "widgets 20% off": "transactional",
        "buy widgets": "informational",
        "best widgets": "informational",
    }
    check(lambda query: text.intent_of(query, config), expected)


def test_unknown_intent_defaults_to_informational_weight(check):
    check(
        lambda intent: text.intent_weight(intent, ACME.weights),
        {"branded": 3.0, "curious": 0.5, None: 0.5},
    )


def test_word_bigrams(check):
    check(
        lambda query: text.word_bigrams(text.split_words(query)),
        {" a  b c": ["a b", "b c"], "a": [], " ": []},
    )


@pytest.mark.parametrize("window", [None, ACME.window, DateWindow(date.min, date.max)])
def test_accepts_only_valid_yyyymmdd_dates(check, window):
    malformed = [
        "2024-01-10",
        "20240132",
        "20230229",
        "2024011",
        "2024011 ",
        "+2024011",
        "20240110\n",
        "",
        "00000101",
    ]
    check(
        lambda _: events.exported_within(window),
        {"20240110": True} | dict.fromkeys(malformed, False),
        "event_date",
    )


def test_parse_export_date(check):
    days = [
        *DateWindow(date(2023, 12, 25), date(2024, 3, 5)).days(),
        date(1969, 12, 31),
        date(9999, 12, 31),
    ]
    check(
        lambda _: events.parse_export_date(),
        {events.shard_name(day): day for day in days},
        "event_date",
    )


def test_local_date_rolls_over_at_local_midnight(check):
    eight_hours = 8 * 3_600_000_000
    expected = {
        eight_hours: date(1970, 1, 1),
        eight_hours - 1: date(1969, 12, 31),
        -1: date(1969, 12, 31),
    }
    check(lambda micros: dates.to_local_date(micros, -8), expected)


def test_event_value(spark):
    cases = [
        (make_event("u", "purchase", paid=100.0, value=7.0), 100.0),
        (make_event("u", "purchase", paid=0.0, value=7.0), 0.0),
        (make_event("u", "purchase", value=7.0), 7.0),
        (make_event("u", "subscription_purchase", paid=100.0), 0.0),
        (make_event("u", "generate_lead", value=7), 0.0),
        (
            make_event(
                "u",
                "generate_lead",
                event_params=[
                    None,
                    make_event_param("value", 7.0),
                    make_event_param("value", 9.0),
                ],
            ),
            7.0,
        ),
        (
            make_event(
                "u",
                "generate_lead",
                event_params=[
                    make_event_param("value", "7"),
                    make_event_param("value", 9.0),
                ],
            ),
            0.0,
        ),
        (make_event("u", "generate_lead", event_params=None), 0.0),
    ]
    values = (
        make_dataframe(spark, "analytics_export", [row for row, _ in cases])
        .select(events.event_value())
        .collect()
    )
    assert [row[0] for row in values] == [expected for _, expected in cases]


def test_row_hash_distinguishes_nulls_empty_values_and_element_order(spark):
    first = make_event_param("a", 1)
    second = make_event_param("b", 1)
    param_lists = [
        None,
        [],
        [None],
        [{}],
        [{"value": {}}],
        [first, second],
        [second, first],
    ]
    rows = [make_event("u", "scroll", event_params=params) for params in param_lists]
    rows += [make_event("u", "scroll", geo=geo) for geo in (None, {}, {"country": ""})]
    hashes_df = make_dataframe(spark, "analytics_export", rows * 2).select(
        events.row_hash(["event_params", "geo"])
    )
    assert hashes_df.distinct().count() == len(rows)


def test_to_cents_rounds_half_away_from_zero(check):
    check(
        measures.to_cents,
        {
            1.005: 1.01,
            1.00499999: 1.01,
            1.0049: 1.0,
            -1.005: -1.01,
            0.0: 0.0,
            None: None,
        },
    )


@pytest.mark.parametrize(
    ("candidates", "by_clicks"),
    [
        (3, {10: "HIGH", 9: "MEDIUM", 4: "LOW"}),
        (4, {10: "MEDIUM"}),
        (10, {5: "MEDIUM"}),
        (11, {500: "LOW"}),
    ],
)
def test_confidence_level(check, candidates, by_clicks):
    check(
        lambda clicks: measures.confidence_level(F.lit(candidates), clicks, ACME),
        by_clicks,
    )
