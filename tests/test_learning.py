"""Validate models and estimates against brute-force implementations, exact results and held-out data."""

import math
import statistics
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickworth import SourceError
from clickworth.config import INTENTS
from clickworth.learning import (
    bootstrap,
    conversion_values,
    intent_model,
    sketches,
    themes,
)
from clickworth.presets import COBALT_WREN
from clickworth.queries import learning
from clickworth.queries.sql import load_sql
from clickworth.sources.exports import ExportFolder
from tests.comparing import (
    assert_tables_equal,
    run_reference_sql,
    connect_duckdb,
    to_sorted_rows,
)
from tests.samples import ACME, make_event, make_dataframe, january, search_row


@pytest.fixture(params=["exports", "odd_exports"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_sql_records(name, folder):
    return run_reference_sql(name, folder).to_pylist()


def bucket_of(row):
    return row.get("page", row.get("landing_page")), row["data_date"], row["device"]


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def test_page_reach_approximates_exact_counts(spark, folder, open_store):
    def assert_close_to_exact(reach_df, start_date):
        exact_counts = connect_duckdb(folder).sql(f"""
            SELECT page, ifnull(sum(impressions), 0), count(event_name), count(DISTINCT nullif(query, '')),
                count(DISTINCT user_pseudo_id)
            FROM (FROM ({load_sql("keyed_search")}) WHERE is_web UNION ALL BY NAME FROM ({load_sql("daily_events")}))
            WHERE page IS NOT NULL AND data_date BETWEEN DATE '{start_date}' AND DATE '2024-01-29'
            GROUP BY page ORDER BY page""")
        for estimated, expected in zip(
            to_sorted_rows(reach_df), exact_counts.fetchall(), strict=True
        ):
            assert estimated[:3] == expected[:3]
            assert estimated[3:] == pytest.approx(expected[3:], rel=0.04)

    assert_close_to_exact(
        learning.approx_page_reach(spark, folder, output=open_store().root), january(2)
    )
    assert_close_to_exact(
        sketches.page_reach(open_store(), replace(ACME, window_days=7).window),
        january(23),
    )
    with pytest.raises(SourceError, match="28 days, from 2023-12-05 to 2024-01-01"):
        sketches.page_reach(open_store(), replace(ACME, window_days=56).window)


def test_conversion_value_quantiles_are_within_rank_tolerance(spark, folder):
    conversions_by_event = group_rows_by(
        (row for row in get_sql_records("window_events", folder) if row["converts"]),
        "event_name",
    )
    values = {
        name: [row["event_value"] for row in rows if row["event_value"] > 0]
        for name, rows in conversions_by_event.items()
    }
    quantiles = to_sorted_rows(
        learning.approx_conversion_value_quantiles(spark, folder)
    )
    assert len(quantiles) == 5 * sum(map(bool, values.values()))
    for name, percentile, count, amount in quantiles:
        assert count == len(values[name]) and amount in values[name]
        assert (
            sum(value < amount for value in values[name])
            <= count * percentile / 100 + 1
        )
        assert (
            sum(value <= amount for value in values[name])
            >= count * percentile / 100 - 1
        )


def test_revenue_intervals_match_brute_force_bootstrap(spark, folder):
    intervals = learning.bootstrap_revenue_intervals(spark, folder).toArrow()
    common_columns = ["query", "page", "att_revenue", "confidence"]
    assert_tables_equal(
        intervals.select(common_columns),
        run_reference_sql("keyword_attribution", folder).select(common_columns),
    )

    rng, n_resamples = np.random.default_rng(5), 4000
    revenue = defaultdict(lambda: np.zeros(n_resamples))
    for session in (
        row for row in get_sql_records("organic_sessions", folder) if row["revenue"]
    ):
        resampled_revenue = rng.poisson(1, n_resamples) * session["revenue"]
        revenue[bucket_of(session)] += resampled_revenue
        revenue[session["landing_page"]] += resampled_revenue
    shares = group_rows_by(
        get_sql_records("click_share", folder), lambda row: (row["query"], row["page"])
    )

    within_bounds = []
    for page, rows in group_rows_by(intervals.to_pylist(), "page").items():
        raw_revenues = [
            sum(
                share_row["share"] * revenue[bucket_of(share_row)]
                for share_row in shares[row["query"], page]
            )
            for row in rows
        ]
        scale_factor = np.divide(
            revenue[page],
            sum(raw_revenues),
            out=np.zeros(n_resamples),
            where=sum(raw_revenues) != 0,
        )
        for row, raw_revenue in zip(rows, raw_revenues):
            p1, p10, p90, p99 = np.percentile(
                np.maximum(raw_revenue * scale_factor, 0), [1, 10, 90, 99]
            )
            low = row["revenue_low"]
            high = row["revenue_high"]
            assert low <= high
            within_bounds.append(
                p1 - 0.01 <= low <= p10 + 0.01 and p90 - 0.01 <= high <= p99 + 0.01
            )
    assert np.mean(within_bounds) >= 0.98


def test_imputed_revenue_is_resampled_deterministically(spark):
    search_df = make_dataframe(spark, "search_export", [search_row("acme", "/a", 9)])
    events_df = make_dataframe(
        spark,
        "analytics_export",
        [make_event(f"u{n}", "form_submit", "/a", "organic") for n in range(100)],
    )
    config = replace(ACME, value_per_conversion=10.0)
    interval = bootstrap.revenue_intervals(search_df, events_df, config).first()
    assert (
        interval
        == bootstrap.revenue_intervals(
            search_df, events_df.repartition(5), config
        ).first()
    )
    assert (
        interval.att_revenue,
        interval.revenue_low,
        interval.revenue_high,
    ) == pytest.approx((1000, 840, 1170), abs=40)


def test_learned_intent_weights_minimise_the_loss(spark, folder):
    conversions = {
        bucket_of(row): row["conversions"]
        for row in get_sql_records("outcome_buckets", folder)
    }
    buckets = group_rows_by(get_sql_records("click_share", folder), bucket_of)
    clicks = np.array(
        [
            [
                sum(row["clicks"] for row in rows if row["intent"] == intent)
                for intent in INTENTS
            ]
            for rows in buckets.values()
        ]
    )
    observed = np.array([conversions.get(bucket, 0) for bucket in buckets])

    fitted = learning.learn_intent_weights(spark, folder).collect()
    assert [(row.intent, row.clicks) for row in fitted] == list(
        zip(INTENTS, clicks.sum(axis=0))
    )
    rates = np.array([row.conversion_rate for row in fitted])
    # The loss is convex, so the KKT conditions imply a minimum: the gradient is non-negative, and zero for positive rates.
    gradient = clicks.T @ ((clicks @ rates - observed) / clicks.sum(axis=1))
    assert (
        rates.min() >= 0
        and gradient.min() > -1e-7
        and np.abs(gradient * rates).max() < 1e-7
    )
    assert [row.learned_weight for row in fitted] == pytest.approx(
        3 * rates / rates.max()
    )


def test_query_conversion_rates_match_python_reference(spark, folder):
    rows = [
        row for row in get_sql_records("allocate_outcomes", folder) if row["matched"]
    ]
    conversions = {
        bucket_of(row): row["conversions"]
        for row in get_sql_records("outcome_buckets", folder)
    }
    buckets = group_rows_by(rows, bucket_of)
    clicks = {
        query: sum(row["clicks"] for row in query_rows)
        for query, query_rows in group_rows_by(rows, "query").items()
    }
    prior_rate = sum(conversions[bucket] for bucket in buckets) / sum(clicks.values())
    rates = {row["query"]: COBALT_WREN.weights[row["intent"]] for row in rows}
    for _ in range(10):
        allocated_conversions = Counter()
        for bucket, bucket_rows in buckets.items():
            weights = {
                row["query"]: row["clicks"] * rates[row["query"]] for row in bucket_rows
            }
            allocated_conversions.update(
                {
                    query: conversions[bucket] * weight / sum(weights.values())
                    for query, weight in weights.items()
                }
            )
        rates = {
            query: (allocated_conversions[query] + 10 * prior_rate)
            / (clicks[query] + 10)
            for query in rates
        }

    fitted = learning.fit_query_conversion_rates(spark, folder).collect()
    assert sorted((row.query, row.clicks) for row in fitted) == sorted(clicks.items())
    assert {row.query: row.conversions for row in fitted} == pytest.approx(
        dict(allocated_conversions), rel=1e-9
    )
    assert {row.query: row.conversion_rate for row in fitted} == pytest.approx(
        rates, rel=1e-9
    )


def test_brand_affinity_matches_python_reference(spark, folder):
    rows = [
        row
        for row in get_sql_records("search_buckets", folder)
        if row["page"] is not None
    ]
    seed_scores = {
        row["query"]: row["branded"]
        for row in get_sql_records("brand_match", folder)
        if row["branded"] or row["vetoed"]
    }

    def compute_weighted_means(group_key, score_key, scores):
        return {
            key: sum(row["clicks"] * scores.get(row[score_key], 0) for row in group)
            / sum(row["clicks"] for row in group)
            for key, group in group_rows_by(rows, group_key).items()
        }

    scores = seed_scores
    for _ in range(8):
        scores = (
            compute_weighted_means(
                "query", "page", compute_weighted_means("page", "query", scores)
            )
            | seed_scores
        )
    expected = {
        query: score for query, score in scores.items() if query not in seed_scores
    }
    actual = learning.brand_affinity_spread(spark, folder).collect()
    assert len(actual) == len(expected)
    assert {row.query: row.brand_affinity for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_page_clusters_match_python_reference(spark, folder):
    rows = [
        row
        for row in get_sql_records("weight_clicks", folder)
        if row["page"] is not None and row["intent"] != "branded"
    ]
    clusters = []
    for group in group_rows_by(rows, "query").values():
        pages = {row["page"] for row in group}
        merged_cluster = pages.union(
            *(cluster for cluster in clusters if cluster & pages)
        )
        clusters = [cluster for cluster in clusters if not cluster & pages] + [
            merged_cluster
        ]

    revenue_rows = [
        row
        for row in get_sql_records("zero_filled_table", folder)
        if row["intent"] != "branded"
    ]
    expected = []
    for pages in clusters:
        cluster_rows = [row for row in rows if row["page"] in pages]
        revenue = round(
            sum(row["att_revenue"] for row in revenue_rows if row["page"] in pages), 2
        )
        totals = (
            len(pages),
            len({row["query"] for row in cluster_rows}),
            sum(row["clicks"] for row in cluster_rows),
            revenue,
        )
        expected += [(page, min(pages), *totals) for page in pages]
    assert to_sorted_rows(learning.keyword_page_clusters(spark, folder)) == sorted(
        expected
    )


def test_intent_model_outperforms_rules_on_held_out_labels(spark, exports, open_store):
    predictions = learning.learn_intent_classifier(
        spark, exports, output=open_store().root
    ).collect()
    predictions_by_query = {row.query: row for row in predictions}
    labels = ExportFolder(spark, exports).query_labels().collect()
    assert len(predictions_by_query) == len(predictions)
    assert set(predictions_by_query) == {
        row["query"] for row in get_sql_records("all_queries", exports)
    } | {row.query.lower() for row in labels if row.query}
    assert all(
        row.predicted_intent in INTENTS and 0.2 <= row.probability <= 1
        for row in predictions
    )

    held_out = [
        row
        for row in labels
        if row.labelled_on >= january(20) and row.intent in INTENTS and row.query
    ]
    model_accuracy, rule_accuracy = (
        statistics.mean(
            predictions_by_query[row.query.lower()][prediction_column] == row.intent
            for row in held_out
        )
        for prediction_column in ("predicted_intent", "rule_intent")
    )
    metrics = open_store().read("intent_accuracy").first()
    assert (metrics.model_accuracy, metrics.rule_accuracy) == pytest.approx(
        (model_accuracy, rule_accuracy)
    )
    assert model_accuracy > rule_accuracy + 0.1 > metrics.commonest_label_accuracy


def test_intent_model_is_robust_to_heavily_duplicated_label(spark, exports):
    tables = ExportFolder(spark, exports)
    duplicate_label = {
        "label_id": 0,
        "query": "cobalt wren",
        "intent": "branded",
        "labelled_on": january(5),
    }
    baseline_metrics, skewed_metrics = (
        intent_model.learn_intent_classifier(
            tables.search(), labels_df, COBALT_WREN, january(20)
        ).evaluation.first()
        for labels_df in (
            tables.query_labels(),
            tables.query_labels().union(
                make_dataframe(spark, "query_labels", [duplicate_label] * 5000)
            ),
        )
    )
    assert skewed_metrics.model_accuracy == pytest.approx(
        baseline_metrics.model_accuracy, abs=0.01
    )


def test_held_out_labels_and_row_order_do_not_affect_predicted_intents(
    spark, odd_exports
):
    tables = ExportFolder(spark, odd_exports)
    cutoff = january(20)
    labels_df = tables.query_labels()
    altered_df = labels_df.withColumn(
        "intent",
        F.when(labels_df.labelled_on < cutoff, labels_df.intent).otherwise("branded"),
    )
    expected_df, actual_df = (
        intent_model.learn_intent_classifier(
            tables.search(), input_labels_df, COBALT_WREN, cutoff
        ).predictions
        for input_labels_df in (labels_df, altered_df.repartition(5))
    )
    assert to_sorted_rows(expected_df) == to_sorted_rows(actual_df)


def test_intent_model_falls_back_to_rules_without_training_labels(spark, odd_exports):
    tables = ExportFolder(spark, odd_exports)
    result = intent_model.learn_intent_classifier(
        tables.search(), tables.query_labels(), COBALT_WREN, january(1)
    )
    rows = result.predictions.collect()
    assert rows and all(
        row.predicted_intent == row.rule_intent and row.probability is None
        for row in rows
    )


def get_conversions_with_landing_page(folder):
    landing_pages = {
        (row["user_pseudo_id"], row["session_id"]): row["landing_page"]
        for row in get_sql_records("sessionize", folder)
    }
    rows = (
        row
        | {
            "landing_page": landing_pages.get(
                (row["user_pseudo_id"], row["session_id"])
            )
        }
        for row in get_sql_records("window_events", folder)
    )
    return [row for row in rows if row["converts"] and row["landing_page"] is not None]


def test_conversions_with_landing_page_get_positive_predicted_value(spark, folder):
    groups = group_rows_by(
        get_conversions_with_landing_page(folder),
        lambda row: (row["event_name"], row["landing_page"]),
    )
    expected = [
        (*key, len(rows), sum(row["event_value"] <= 0 for row in rows))
        for key, rows in groups.items()
    ]
    predictions = to_sorted_rows(learning.learn_conversion_values(spark, folder))
    assert [row[:4] for row in predictions] == sorted(expected)
    assert all(0 < row[4] < math.inf for row in predictions)


def test_value_model_outperforms_median_baseline_on_held_out_conversions(
    spark, exports, open_store
):
    predictions = learning.learn_conversion_values(
        spark, exports, output=open_store().root
    ).collect()
    predicted_values = {
        (row.event_name, row.landing_page): row.predicted_value for row in predictions
    }
    examples = [
        row
        for row in get_conversions_with_landing_page(exports)
        if row["event_value"] > 0
    ]
    held_out = [row for row in examples if row["data_date"] >= january(23)]
    training = group_rows_by(
        (row for row in examples if row["data_date"] < january(23)), "event_name"
    )
    medians = {
        name: statistics.median(row["event_value"] for row in rows)
        for name, rows in training.items()
    }

    def mean_absolute_log_error(predict):
        return statistics.mean(
            abs(math.log(predict(row) / row["event_value"])) for row in held_out
        )

    model_error = mean_absolute_log_error(
        lambda row: predicted_values[row["event_name"], row["landing_page"]]
    )
    baseline_error = mean_absolute_log_error(lambda row: medians[row["event_name"]])
    assert model_error < 0.9 * baseline_error
    metrics = open_store().read("conversion_value_error").first()
    assert tuple(metrics) == pytest.approx(
        (len(held_out), model_error, baseline_error), rel=0.01
    )


def test_held_out_values_do_not_affect_predicted_values(spark):
    def predict_values(held_out_value, cutoff=january(23)):
        rows = [
            make_event("u", "purchase", "/a", paid=10.0),
            make_event("v", "generate_lead", "/b", day=25, value=held_out_value),
        ]
        result = conversion_values.learn_conversion_values(
            make_dataframe(spark, "analytics_export", rows), ACME, cutoff
        )
        return [row[-1] for row in to_sorted_rows(result.predictions)]

    assert predict_values(1.0) == predict_values(1e6) == pytest.approx([10.0, 10.0])
    assert predict_values(1.0, cutoff=january(2)) == [None, None]


@pytest.mark.parametrize("n_topics", [2, 100, 1000])
def test_themes_recover_synthetic_topics(spark, n_topics):
    # Three synthetic product names per category. "manual" and "winter" appear in every category.
    products = {
        f"kind{n}": [f"zorbo{n}", f"quilla{n}", f"vantor{n}"] for n in range(n_topics)
    }
    templates = [
        "{model} {kind}",
        "buy {model} {kind}",
        "best {model} {kind} for winter",
        "{model} {kind} manual",
    ]
    expected_themes = {
        template.format(model=product, kind=category): category
        for category in products
        for product in products[category]
        for template in [*templates, "acme {model} login"]
    } | {"acme": themes.NO_THEME, "weather": themes.NO_THEME}
    queries_df = spark.range(1).select(
        F.explode(F.lit(list(expected_themes))).alias("query")
    )
    allocations_df = queries_df.selectExpr(
        "*", "1L AS clicks", "0D AS raw_conversions", "2D AS raw_revenue"
    )
    result = themes.discover_query_themes(allocations_df, ACME)
    assert (
        dict(to_sorted_rows(result.assignments.select("query", "theme")))
        == expected_themes
    )


def test_themes_preserve_query_click_and_revenue_totals(spark, folder):
    rows = get_sql_records("allocate_outcomes", folder)
    theme_rows = learning.discover_query_themes(spark, folder).collect()
    assert len({row.theme for row in theme_rows}) == len(theme_rows) > 1
    assert sum(row.queries for row in theme_rows) == len({row["query"] for row in rows})
    assert sum(row.clicks for row in theme_rows) == sum(row["clicks"] for row in rows)
    assert sum(row.revenue for row in theme_rows) == pytest.approx(
        sum(row["raw_revenue"] for row in rows)
    )
