import json
from dataclasses import replace
from datetime import date

import pytest

from clickworth import AttributionConfig, DateWindow, SettingsError
from clickworth.plans.saved_settings import validate_run_settings
from tests.samples import ACME, make_dataframe, january, generate_edge_case_tables


def test_window_ends_three_days_before_run_date():
    assert ACME.window == DateWindow(date(2024, 1, 2), date(2024, 1, 29))
    assert len(ACME.window.days()) == 28


def test_lists_are_lowercased_and_deduplicated_but_event_names_preserve_case():
    config = replace(
        ACME,
        brand_tokens=["Wren", "wren"],
        conversion_events=["Purchase", "purchase", "purchase"],
    )
    assert config.brand_tokens == ("wren",)
    assert config.conversion_events == ("Purchase", "purchase")


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"brand_terms": []}, "no_brand_terms"),
        ({"brand_terms": "acme"}, "list of texts"),
        ({"brand_tokens": ["a", ""]}, "blank_entry"),
        ({"window_days": 0}, "bad_window"),
        ({"w_commercial": -1.0}, "negative_number"),
        ({"signals": ["device"]}, "bad_signals"),
        ({"signals": ["page", "browser"]}, "bad_signals"),
        ({"revenue_policy": "max"}, "unknown_revenue_policy"),
        ({"organic_rule": "all"}, "unknown_organic_rule"),
        (
            {"organic_channel_groups": ["Organic Search"]},
            "channel_groups_need_any_event",
        ),
    ],
)
def test_rejects_invalid_settings(change, message):
    with pytest.raises(SettingsError, match=message):
        replace(ACME, **change)


def test_only_settings_above_warning_thresholds_require_confirmation():
    assert replace(ACME, window_days=90, min_clicks=25).cautions == []
    assert replace(ACME, window_days=91, min_clicks=26).cautions == [
        "long_window",
        "high_min_clicks",
    ]


def test_settings_round_trip_through_json():
    assert AttributionConfig.from_dict(json.loads(json.dumps(ACME.to_dict()))) == ACME


def test_rejects_unknown_setting():
    with pytest.raises(SettingsError, match="min_click"):
        AttributionConfig.from_dict({"brand_terms": ["acme"], "min_click": 1})


def test_run_settings_validation_matches_config_validation(spark):
    oversized_window_row = {
        "settings_name": "endless",
        "run_date": january(32),
        "brand_terms": ["a"],
        "window_days": 2**62,
    }
    settings_rows = [*generate_edge_case_tables()["run_settings"], oversized_window_row]
    results = (
        validate_run_settings(make_dataframe(spark, "run_settings", settings_rows))
        .toArrow()
        .to_pylist()
    )
    for settings, result in zip(settings_rows, results, strict=True):
        values = {
            name: value for name, value in settings.items() if name != "settings_name"
        }
        if result["status"] == "rejected":
            with pytest.raises(SettingsError, match=result["findings"].split(",")[0]):
                AttributionConfig.from_dict(values)
        else:
            config = AttributionConfig.from_dict(values)
            assert result["findings"] == ",".join(config.cautions)
            assert DateWindow(result["start_date"], result["end_date"]) == config.window
