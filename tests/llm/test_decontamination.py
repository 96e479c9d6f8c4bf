from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickworth.llm import queries
from clickworth.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from clickworth.llm.word_windows import find_ngram_matches, build_ngram_index
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    plain_words,
    generate_text,
)

QUESTION = generate_text(1, 30)
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Two SPACES"),
    (3, "?!"),
    (4, None),
    (None, "straße"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_text(2, 20)} {QUESTION.upper().replace(' ', ', ')}. {generate_text(3, 20)}",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[5:15] * 2),
    f"{QUESTION} {generate_text(4, 60_000)} {QUESTION}",
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def brute_force_contamination(text):
    words = plain_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = plain_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
        } - {()}
        for pos in range(len(words) - ngram_size + 1):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                item_ids.add(item_id)
    return (
        words,
        matched_positions,
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def test_find_contamination_matches_brute_force(spark, benchmark):
    actual = collect_by_id(find_contamination(make_documents(spark, TEXTS), benchmark))
    for doc_id, text in enumerate(TEXTS):
        words, matched_positions, item_ids = brute_force_contamination(text)
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(matched_positions),
            item_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(matched_positions)


def test_drop_contaminated_preserves_clean_documents_and_columns(spark, benchmark):
    documents = make_documents(spark, TEXTS)
    clean_ids = [
        doc_id
        for doc_id, text in enumerate(TEXTS)
        if not brute_force_contamination(text)[1]
    ]
    assert_tables_equal(
        drop_contaminated(documents, benchmark),
        documents.filter(F.col("doc_id").isin(clean_ids)),
    )


def test_remove_contaminated_spans_removes_only_matched_words(spark, benchmark):
    documents = make_documents(spark, TEXTS)
    cleaned = remove_contaminated_spans(documents, benchmark)
    assert cleaned.columns == documents.columns
    for doc_id, row in collect_by_id(cleaned).items():
        words, matched_positions, _ = brute_force_contamination(TEXTS[doc_id])
        assert plain_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in matched_positions
        ]
        assert matched_positions or row["text"] == TEXTS[doc_id]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr("clickworth.operators.skew.BROADCAST_BYTES", 0)
    documents = make_documents(
        spark, [QUESTION, QUESTION, "clean", QUESTION, "clean"], [1, 1, 1, None, None]
    )
    actual = [
        (row.doc_id, row.n_hit)
        for row in find_contamination(documents, benchmark).collect()
    ]
    assert sorted(actual, key=str) == [(1, 0), (1, 30), (1, 30), (None, 0), (None, 30)]


def test_empty_tables(spark, benchmark):
    assert find_contamination(make_documents(spark, []), benchmark).isEmpty()
    assert (
        find_contamination(make_documents(spark, [QUESTION]), benchmark.limit(0))
        .first()
        .n_hit
        == 0
    )


def test_matches_are_unchanged_when_benchmark_exceeds_broadcast_limit(spark, benchmark):
    documents = make_documents(spark, TEXTS)
    index = build_ngram_index(benchmark, 10, F.col("item_id"))
    actual = find_ngram_matches(documents, index, broadcast_bytes=1000)
    expected = find_ngram_matches(documents, index)
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_query_matches_reference_sql(spark, small_exports):
    with connect_duckdb(small_exports) as connection:
        expected = connection.sql(
            queries.get_reference_sql("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_contamination(spark, small_exports), expected)
