from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from clickworth.llm import queries
from clickworth.llm.importance_resampling import (
    N_BUCKETS,
    gumbel_top_k,
    keep_resampled,
    resample_by_labels,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate text deliberately corrupted with junk characters."""
    return generate_text(seed, 200).replace(" ", "### ")


def plain_buckets(text):
    tokens = re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\x00-\x20]+",
        (text or "").encode().lower(),
    )
    unigram_hashes = list(map(xxhash.xxh3_64_intdigest, tokens))
    bigram_hashes = [
        (first * 0x9E3779B97F4A7C15 + second) % 2**64
        for first, second in pairwise(unigram_hashes)
    ]
    return Counter(
        ngram_hash % N_BUCKETS for ngram_hash in unigram_hashes + bigram_hashes
    )


def test_log_weights_equal_target_to_raw_log_ratio(spark):
    texts = [
        generate_text(1, 40_000),
        generate_text(2, 300),
        generate_low_quality_text(3),
        *EDGE_CASE_TEXTS,
    ]
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (0, None), (None, 1), (999, 1)], LABEL_SCHEMA
    )
    actual = collect_by_id(
        resample_by_labels(make_documents(spark, texts), labels, share=0.5)
    )
    counts = list(map(plain_buckets, texts))
    raw_counts = sum(counts, Counter(range(N_BUCKETS)))
    target_counts = counts[1]
    prior = 10 * N_BUCKETS
    n_raw = raw_counts.total()
    n_target = target_counts.total()

    def log_ratio(bucket):
        raw_prob = raw_counts[bucket] / n_raw
        return math.log(
            (target_counts[bucket] + prior * raw_prob) / (n_target + prior) / raw_prob
        )

    for doc_id, doc_counts in enumerate(counts):
        assert actual[doc_id]["log_weight"] == pytest.approx(
            sum(n * log_ratio(bucket) for bucket, n in doc_counts.items())
        )
    assert sorted((row["position"], row["selected"]) for row in actual.values()) == [
        (n, n <= 8) for n in range(1, 17)
    ]


def test_gumbel_top_k_samples_by_weight_and_is_deterministic(spark):
    weights = spark.range(40_000).selectExpr(
        "id AS key", "ln(1 + 2 * (id % 2)) AS log_weight"
    )

    def sample_keys(df, seed):
        return {
            row.key for row in gumbel_top_k(df, 1000, seed).filter("selected").collect()
        }

    sampled_keys = sample_keys(weights, 0)
    assert (
        len(sampled_keys) == 1000 and 700 < sum(key % 2 for key in sampled_keys) < 800
    )
    assert sampled_keys == sample_keys(weights.repartition(5), 0)
    assert len(sampled_keys & sample_keys(weights, 1)) < 100


def test_keep_resampled_keeps_clean_text_and_preserves_columns(spark):
    texts = [
        *(generate_text(seed, 2000) for seed in range(30)),
        *(generate_low_quality_text(seed) for seed in range(30, 40)),
    ]
    documents = make_documents(
        spark, texts + texts[-1:], [None, *range(1, 38), None, 39, 39]
    )
    labels = spark.createDataFrame([(doc_id, 1) for doc_id in range(25)], LABEL_SCHEMA)
    resampled_df = keep_resampled(
        documents, labels, share=30 / 41, max_target_documents=20
    )
    assert resampled_df.columns == documents.columns
    assert sorted(row.text for row in resampled_df.collect()) == sorted(texts[:30])


def test_handles_empty_documents_and_labels(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert resample_by_labels(make_documents(spark, []), empty_labels).isEmpty()
    unlabelled_rows = resample_by_labels(
        make_documents(spark, EDGE_CASE_TEXTS), empty_labels
    ).collect()
    assert {(row.log_weight, row.selected) for row in unlabelled_rows} == {(0, True)}


def test_selection_predicts_held_out_labels(spark, exports):
    labels = queries.table(spark, exports, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    resampled_df = resample_by_labels(
        queries.table(spark, exports, "documents"), labels.filter(~is_held_out)
    )
    selection_rates = (
        resampled_df.join(labels.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
    )
    selection_rates = dict(selection_rates.collect())
    assert selection_rates[1] >= 0.98 and selection_rates[0] <= 0.4
