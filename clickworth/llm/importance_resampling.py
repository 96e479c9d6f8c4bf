"""Select documents that resemble a target corpus by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models, one for the target and one for the raw corpus, each assign a probability to every bucket of
hashed unigrams and bigrams. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise
to the log weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.llm.documents import (
    KEY_TYPE,
    document_key,
    select_texts,
    texts_of,
    drop_by_key,
)
from clickworth.llm.ragged import RaggedArray, run_starts
from clickworth.llm.tasks import Batches, rebatch_by_bytes, map_batches
from clickworth.operators.ranking import with_global_row_number
from clickworth.sources.scratch import materialize

N_BUCKETS = 10_000
MAX_TARGET_DOCUMENTS = 200_000

# A token is a run of word bytes or of punctuation. All non-ASCII UTF-8 bytes are treated as word bytes.
_BLANK, _WORD, _MARK = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte <= ord(" ")
        else _WORD if byte > 127 or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)
# The n-gram arrays use about 30 times as much memory as the input text.
_TEXT_BYTES_PER_STEP = 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratio of the target probability to the raw corpus probability."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        n_buckets: int = N_BUCKETS,
        prior_per_bucket: float = 10.0,
    ) -> ImportanceModel:
        """Fit the model on all n-grams in the ``text`` column, with ``is_target`` flagging the target rows.

        The target model is smoothed towards the raw model with ``prior_per_bucket`` pseudo-counts per bucket. N-grams
        missing from a small target therefore keep a nonzero probability, and with no target rows all weights are 1.
        """

        def count_ngrams(batches: Batches) -> Batches:
            raw, target = np.zeros((2, n_buckets), np.int64)
            for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_STEP):
                rows, buckets = hashed_ngrams(batch["text"], n_buckets)
                raw += np.bincount(buckets, minlength=n_buckets)
                target += np.bincount(
                    buckets[np.asarray(batch["is_target"])[rows]], minlength=n_buckets
                )
            yield pa.record_batch(
                {"bucket": np.arange(n_buckets), "raw": raw, "target": target}
            ).filter(raw > 0)

        texts = texts.select(
            select_texts().alias("text"),
            F.col("is_target").eqNullSafe(True).alias("is_target"),
        )
        counts = (
            map_batches(texts, count_ngrams, "bucket long, raw long, target long")
            .groupBy("bucket")
            .sum("raw", "target")
        )
        raw = np.ones(n_buckets)
        target = np.zeros(n_buckets)
        for bucket, n_raw, n_target in counts.collect():
            raw[bucket] += n_raw
            target[bucket] = n_target
        prior = prior_per_bucket * n_buckets
        return cls(np.log((target * raw.sum() / raw + prior) / (target.sum() + prior)))

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``key`` and ``log_weight``, which is 0 for a text without tokens."""

        def compute_log_weights(batches: Batches) -> Batches:
            for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_STEP):
                rows, buckets = hashed_ngrams(batch["text"], len(self.log_ratios))
                log_weights = np.bincount(
                    rows, self.log_ratios[buckets], len(batch)
                ).astype(np.float64)
                yield pa.record_batch({"key": batch["key"], "log_weight": log_weights})

        keyed = documents.select(
            document_key().alias("key"), select_texts().alias("text")
        )
        return map_batches(
            keyed, compute_log_weights, f"key {KEY_TYPE}, log_weight double"
        )


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram. Only ASCII letters are lowercased."""
    values, offsets = RaggedArray.of_bytes(texts)
    lowered = values.tobytes().lower()
    byte_classes = np.frombuffer(lowered.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.append(run_starts(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    tokens = (
        RaggedArray(np.frombuffer(lowered, np.uint8), boundaries)
        .as_bytes()
        .filter(is_token)
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_pylist()), np.uint64
    )[tokens.indices]
    rows = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(boundaries[:-1][is_token], offsets)),
    )
    same_row = rows[1:] == rows[:-1]
    ngram_hashes = np.concatenate(
        [hashes, (hashes[:-1] * _HASH_MULTIPLIER + hashes[1:])[same_row]]
    )
    return np.concatenate([rows, rows[1:][same_row]]), (
        ngram_hashes % np.uint64(n_buckets)
    ).view(np.int64)


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add the sampling rank (``position``) and a top-``k`` flag (``selected``) to materialised weights.

    The noise is a hash of the key and the seed, so the sample is deterministic across clusters and task retries.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2**52
    perturbed = weights.withColumn(
        "score", F.col("log_weight") - F.log(-F.log(uniform))
    )
    ranked = with_global_row_number(perturbed, [F.desc("score"), F.asc("key")])
    return ranked.withColumn("selected", F.col("position") <= k).drop("score")


def resample_by_labels(
    documents: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``log_weight``, sampling rank (``position``) and ``selected`` flag.

    The target is the documents with a ``quality`` of 1 in ``labels``, pseudo-randomly downsampled to at most
    ``max_target_documents``. The raw model, weighting and sampling cover all documents. ``share`` is the fraction to
    select. It defaults to the positive label rate plus two standard errors, so that sampling error in the labels does
    not drop good documents. Labels with a null id or quality are ignored, and without labels everything is selected.
    Null and empty texts have the neutral weight 1. Duplicate rows get consecutive positions.
    """
    ranked = _score_and_sample(documents, labels, share, max_target_documents, seed)
    return ranked.select("key.doc_id", "log_weight", "position", "selected")


def keep_resampled(
    documents: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows selected by ``resample_by_labels``. Duplicates are all dropped if any copy is unselected."""
    return drop_by_key(
        documents,
        _score_and_sample(documents, labels, share, max_target_documents, seed).filter(
            "NOT selected"
        ),
    )


def _score_and_sample(
    documents: DataFrame,
    labels: DataFrame,
    share: float | None,
    max_targets: int,
    seed: int,
) -> DataFrame:
    if share is not None and not 0 <= share <= 1:
        raise ValueError("the share to select must lie between 0 and 1")
    labels = labels.select(
        "doc_id", (F.col("quality") == 1).alias("is_target")
    ).dropna()
    targets = (
        labels.filter("is_target")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_targets)
    )
    flagged_texts = texts_of(documents).join(F.broadcast(targets), "doc_id", "left")
    weights = materialize(ImportanceModel.fit(flagged_texts).weigh(documents))
    return gumbel_top_k(
        weights,
        round(
            weights.count()
            * (_positive_rate_upper_bound(labels) if share is None else share)
        ),
        seed,
    )


def _positive_rate_upper_bound(labels: DataFrame) -> float:
    n_labels, n_positive = labels.agg(F.count("*"), F.count_if("is_target")).first()
    if not n_labels:
        return 1.0
    positive_rate = n_positive / n_labels
    return min(
        1.0,
        positive_rate + 2 * math.sqrt(positive_rate * (1 - positive_rate) / n_labels),
    )
