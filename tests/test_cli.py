import json
from pathlib import Path

import pytest

from clickworth.cli import main
from clickworth.queries.catalog import QUERIES
from tests.comparing import to_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sources(worked_exports):
    search_path, events_path = (
        f"{worked_exports}/{source}_export.parquet"
        for source in ("search", "analytics")
    )
    return ["--search", search_path, "--events", events_path]


def test_options_override_settings_file(spark, sources, tmp_path):
    settings_path = tmp_path / "site.json"
    output_path = str(tmp_path / "table")
    settings_path.write_text(
        json.dumps({"brand_terms": ["acme"], "run_date": "2024-02-01", "min_clicks": 1})
    )
    options = [
        "--settings",
        str(settings_path),
        "--min-clicks",
        "10",
        "--output",
        output_path,
        "--format",
        "csv",
    ]
    assert main(["attribute", *sources, *options]) == 0
    output_df = spark.read.csv(output_path, header=True).select("query", "att_revenue")
    assert to_sorted_rows(output_df) == [
        ("acme pricing", "120.0"),
        ("widget phone", "0.0"),
    ]


def test_brand_terms_are_required(sources, capsys):
    assert main(["attribute", *sources]) == 1
    assert "no_brand_terms" in capsys.readouterr().err


def test_unreadable_settings_error_includes_filename(sources, tmp_path, capsys):
    assert (
        main(["attribute", *sources, "--settings", str(tmp_path / "absent.json")]) == 1
    )
    assert "absent.json" in capsys.readouterr().err


def test_report_with_config_warnings_requires_confirmation(sources, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                *sources,
                "--brand-terms",
                "acme",
                "--min-clicks",
                "30",
                "--store",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "high_min_clicks" in capsys.readouterr().err


def test_named_query_prints_results(worked_exports, capsys):
    assert main(["query", "source_freshness", "--data", worked_exports]) == 0
    assert "2024-01-30" in capsys.readouterr().out


def test_named_query_falls_back_to_its_default_settings(worked_exports, capsys):
    assert main(["query", "lead_value_attribution", "--data", worked_exports]) == 0
    assert "499.0" in capsys.readouterr().out


def test_restate_requires_history_but_not_settings(
    worked_exports, sources, tmp_path, capsys
):
    revisions_path = f"{worked_exports}/search_revisions.parquet"
    assert (
        main(
            [
                "restate",
                *sources[:2],
                "--revisions",
                revisions_path,
                "--store",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "no attribution history" in capsys.readouterr().err


def test_attribute_requires_an_event_export(sources, capsys):
    assert main(["attribute", *sources[:2], "--brand-terms", "acme"]) == 1
    assert "the streamed one, or both" in capsys.readouterr().err


def test_existing_output_is_not_overwritten(worked_exports, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "source_freshness",
                "--data",
                worked_exports,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "PATH_ALREADY_EXISTS" in capsys.readouterr().err


def test_stream_reports_missing_source_option(tmp_path, capsys):
    assert (
        main(
            [
                "stream",
                "attribution",
                "--brand-terms",
                "acme",
                "--search",
                "x/y",
                "--store",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "--events" in capsys.readouterr().err


def test_query_docs_match_docstrings():
    documentation = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.replace('``', '`')} |" in documentation


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
