from __future__ import annotations

import pytest

from clickworth.llm import queries
from clickworth.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from clickworth.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    plain_words,
    generate_text,
    read_sample_texts,
)

NOTICE_BY_LABEL = {template.label: template.text for template in NOTICES}
# Notices that were deliberately altered for the test.
EDITED_MIT = (
    NOTICE_BY_LABEL["mit"]
    .replace("any person", "any natural or legal person")
    .replace("publish, ", "")
)
LGPL_NOTICE = NOTICE_BY_LABEL["gpl"].replace("GNU General", "GNU Lesser General")
TEXTS = {
    "edited": f"{generate_text(1, 40)} {EDITED_MIT} {generate_text(2, 40)}",
    "twice": f"{NOTICE_BY_LABEL['bsd']}\n{NOTICE_BY_LABEL['bsd']}",
    "fragment": " ".join(NOTICE_BY_LABEL["mit"].split()[:22])
    + " "
    + generate_text(3, 60),
    "cut short": " ".join(NOTICE_BY_LABEL["isc"].split()[2:-2]),
    "lesser": LGPL_NOTICE,
    "far in": f"{generate_text(4, 50_000)} Released under the MIT License.",
    "phrases": "CC-BY cc by_cc, by; all rights, RESERVED all rights not reserved general public licensed accby cc",
}


@pytest.fixture(scope="module")
def matches(spark):
    rows_by_id = collect_by_id(scan_licenses(make_documents(spark, TEXTS.values())))
    return {name: rows_by_id[doc_id]["matches"] for doc_id, name in enumerate(TEXTS)}


def match_spans(license_matches):
    return [(match["label"], match["start"], match["end"]) for match in license_matches]


def test_votes_on_adjacent_diagonals_merge_into_one_span(matches):
    assert match_spans(matches["edited"]) == [
        ("mit", 40, 40 + len(plain_words(EDITED_MIT)))
    ]
    assert 0.9 < matches["edited"][0]["similarity"] < 1


def test_matches_each_occurrence_of_repeated_notice(matches):
    length = len(plain_words(NOTICE_BY_LABEL["bsd"]))
    assert match_spans(matches["twice"]) == [
        ("bsd", 0, length),
        ("bsd", length, 2 * length),
    ]


def test_candidate_span_with_enough_votes_can_fail_verification(matches):
    assert matches["fragment"] == []


def test_spans_are_clipped_to_document_bounds(matches):
    assert match_spans(matches["cut short"]) == [
        ("isc", 0, len(plain_words(TEXTS["cut short"])))
    ]


def test_required_phrase_disambiguates_similar_notices(matches):
    assert [
        (label, end - start) for label, start, end in match_spans(matches["lesser"])
    ] == [("lgpl", 4), ("gpl", 3)]


def test_scans_long_texts_without_truncation(matches):
    assert match_spans(matches["far in"]) == [("mit", 50_003, 50_005)]


def test_base_phrases_match_brute_force_search(spark, small_exports, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS.values(),
        *read_sample_texts(small_exports).values(),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.license_scan(spark, str(tmp_path)))
    phrases = [(phrase.label, plain_words(phrase.text)) for phrase in BASE_PHRASES]
    for doc_id, words in enumerate(map(plain_words, texts)):
        hits = [
            (i, label)
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        starts = [start for start, _ in hits]
        labels = sorted({label for _, label in hits})
        row = actual[doc_id]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(hits),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row["labels"].split(","))
        assert 0.8 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_handles_duplicate_rows_null_ids_and_templates_without_words(spark):
    documents = make_documents(
        spark, ["my terms", "my terms", "other", "see my terms"], [1, 1, 1, None]
    )
    rows = scan_licenses(
        documents, [LicenseTemplate("own", "My Terms"), LicenseTemplate("none", "...")]
    ).collect()
    starts = sorted(
        ((row.doc_id, [match.start for match in row.matches]) for row in rows), key=str
    )
    assert starts == [(1, [0]), (1, [0]), (1, []), (None, [1])]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
