from dataclasses import replace

import pytest

from clickworth import SettingsError
from clickworth.plans.attribution import window_outcomes, window_sessions
from tests.samples import ACME, SITE, make_event, make_dataframe, january

EVENTS = [
    make_event("overnight", "page_view", "/late", day=11, on="mobile"),
    make_event("overnight", "page_view", "/early", day=10, on=None),
    make_event("tie", "page_view", "/b", "referral"),
    make_event("tie", "page_view", "/A", "email"),
    make_event("late start", "page_view", "/a", "referral"),
    make_event("late start", "session_start", "/b", "", at=9),
    make_event("cut", "session_start", "/before", "cpc", day=1),
    make_event("cut", "purchase", "/inside", "organic", day=2, paid=5.0),
    make_event("cut", "purchase", day=30, paid=50.0),
    make_event("redated", "page_view", "/a", day=10, event_date="20240120"),
    make_event("twice", "purchase", paid=5.0),
    make_event("twice", "purchase", paid=5.0),
    make_event("twice", "Purchase", value=70.0),
    make_event(None, "page_view", "/a"),
    make_event(None, "page_view", "/b", day=20),
    make_event("no id", "page_view", "/a", session=None),
]


@pytest.fixture(scope="module")
def sessions(spark):
    rows = window_sessions(
        make_dataframe(spark, "analytics_export", EVENTS), ACME
    ).collect()
    return {row.user_pseudo_id: row for row in rows}


def test_session_attributes_use_earliest_non_null_value(sessions):
    session = sessions["overnight"]
    assert (session.data_date, session.landing_page, session.device) == (
        january(10),
        SITE + "/early",
        "mobile",
    )
    assert session.medium is None


def test_timestamp_ties_resolve_to_smallest_value(sessions):
    assert (sessions["tie"].landing_page, sessions["tie"].medium) == (
        SITE + "/a",
        "email",
    )


def test_session_start_medium_takes_precedence_even_when_late_and_empty(sessions):
    assert sessions["late start"].medium == ""


def test_sessions_exclude_events_outside_window(sessions):
    session = sessions["cut"]
    assert (session.landing_page, session.medium, session.revenue) == (
        SITE + "/inside",
        "organic",
        5.0,
    )


def test_session_date_uses_event_date_instead_of_timestamp(sessions):
    assert sessions["redated"].data_date == january(20)


def test_duplicate_conversions_are_counted_and_event_names_are_case_sensitive(sessions):
    assert (
        sessions["twice"].events,
        sessions["twice"].conversions,
        sessions["twice"].revenue,
    ) == (3, 2, 10.0)


def test_session_requires_session_id_but_allows_null_user(sessions):
    assert sessions[None].events == 2
    assert "no id" not in sessions


def test_country_signal_requires_lookup_table(spark):
    with pytest.raises(SettingsError, match="lookup"):
        window_outcomes(
            make_dataframe(spark, "analytics_export", EVENTS),
            replace(ACME, signals=["page", "country"]),
        )
