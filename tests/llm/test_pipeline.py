from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from clickworth.llm import queries
from clickworth.llm.sentencepiece_codec import decode
from clickworth.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, generate_text

QUESTION = generate_text(100, 20)
PASSAGE = generate_text(101, 60)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 20_000 if doc_id == 0 else 1500)
    for doc_id in range(20)
}
# Synthetic documents with deliberate defects, so that each stage has something to remove.
DIRTY_DOCS = {
    20: generate_text(20, 400).replace(" ", "$$$ "),
    21: CLEAN_DOCS[1],
    22: CLEAN_DOCS[0] + " the end",
    23: f"{generate_text(23, 1500)}({PASSAGE}){generate_text(24, 50)}",
    24: f"{generate_text(25, 1500)}[{PASSAGE}]",
    25: f"{generate_text(26, 1500)} {QUESTION.upper()}",
    26: None,
}
# Unless deduplicated, these rows would make repeated-span removal delete the entire text of their originals.
DUPLICATE_ROWS = [(2, CLEAN_DOCS[2]), (None, CLEAN_DOCS[3])]
EXPECTED_DOCS = CLEAN_DOCS | {
    23: DIRTY_DOCS[23].replace(PASSAGE, ""),
    24: DIRTY_DOCS[24].replace(PASSAGE, ""),
    26: None,
}


def write_tables(data_dir, rows):
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array([text and len(text) for _, text in rows], pa.int64()),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.nulls(len(rows), pa.string())),
    }
    # About 5% of the labels are low quality, which corresponds to roughly one of the test documents.
    labels = {
        "doc_id": range(2000),
        "quality": [int(doc_id != 20 and doc_id < 1900) for doc_id in range(2000)],
    }
    tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path, monkeypatch):
    stage_inputs = []

    def stage_spy(stage, session, docs, data_dir):
        assert docs.dtypes == queries.table(session, data_dir, "documents").dtypes
        stage_inputs.append(docs.collect())
        return stage(session, docs, data_dir)

    stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path, [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), *DUPLICATE_ROWS]
        ),
    )

    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_inputs]
    assert [before - after for before, after in pairwise(id_counts)] == [
        {20: 1},
        {21: 1, 22: 1, 2: 1, None: 1},
        {},
        {25: 1},
    ]
    assert all(after <= before for before, after in pairwise(id_counts))
    final_docs = {row.doc_id: (row.text, row.n_chars) for row in stage_inputs[-1]}
    assert final_docs == {
        doc_id: (text, text and len(text)) for doc_id, text in EXPECTED_DOCS.items()
    }
    assert tokens.filter("NOT (parity AND lossless)").isEmpty()
    decoded = collect_by_id(decode(tokens, resolve_tokenizer_path(queries.PIECE_MODEL)))
    assert {
        doc_id: row["text"] or None for doc_id, row in decoded.items()
    } == EXPECTED_DOCS


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
