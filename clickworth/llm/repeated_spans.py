"""Exact substring deduplication of a corpus using a distributed suffix array.

1. Pack the texts into blocks and parse them into phrases, roughly one per 30 bytes (``phrases``).
2. Discard each suffix whose core no other suffix starts with. The core is the sequence of phrases shared by all windows
   anchored at that suffix.
3. Sort the remaining suffixes across the corpus with the difference-cover algorithm (``difference_cover``).
4. Compare each suffix with its two neighbours in sorted order. If either matches on every byte of its anchored windows,
   those windows are duplicates. If neither shares its core, none of them is.
5. Verify the unresolved windows, which lie at the boundaries of repeats, individually so that the result is byte-exact.

Bytes are compared by fingerprint, so every step except the last needs only a few integers per phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.llm import difference_cover, exchange
from clickworth.llm import documents as docs
from clickworth.llm.fingerprints import hash_windows
from clickworth.llm.phrases import PhraseScheme
from clickworth.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from clickworth.llm.tasks import Batches, rebatch_by_bytes, iter_rows, map_batches
from clickworth.sources.scratch import materialize, materialize_with_cleanup

MIN_BYTES = 200
BLOCK_BYTES = 4 * 1024 * 1024

# Bit flags for the result of comparing a suffix with its neighbours; both can be set.
_REPEATED, _UNSETTLED = 1, 2
# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"
_LOCATIONS_SCHEMA = f"keys array<{docs.KEY_TYPE}>, origins array<int>, offsets binary"
_WINDOWS_SCHEMA = f"key {docs.KEY_TYPE}, start int, end int"


def find_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each document's UTF-8 ``n_bytes``, duplicate ``spans``, ``n_removed`` byte count and ``kept`` bytes.

    A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs at another position, in the
    same document or a different one. All occurrences are removed. Substrings never cross document boundaries, and
    spans are maximal and sorted. Duplicate rows count as repeats of each other. Nothing is removed from texts that
    are null, empty or shorter than ``min_bytes``.
    """
    joined, findings = docs.join_findings(
        docs.texts_of(documents), _find_repeated_spans(documents, min_bytes)
    )
    text = F.col("text").cast("binary")
    spans = docs.spans_or_empty(findings["spans"])
    return joined.select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        docs.total_span_length(spans).alias("n_removed"),
        docs.evaluate_once(
            text, lambda text_bytes: _remove_spans(text_bytes, spans)
        ).alias("kept"),
    )


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return all documents with the spans reported by ``find_repeats`` removed from ``text``.

    Texts without repeats, including nulls, are unchanged. A character partially covered by a span is removed entirely
    so that the text remains valid UTF-8.
    """
    joined, findings = docs.join_findings(
        documents, _find_repeated_spans(documents, min_bytes)
    )
    text = F.col("text").cast("binary")
    deduplicated = docs.evaluate_once(
        text,
        lambda text_bytes: _remove_spans(
            text_bytes, _align_to_char_boundaries(text_bytes, findings["spans"])
        ),
    )
    return joined.withColumn(
        "text",
        F.when(findings.isNull(), F.col("text")).otherwise(deduplicated.cast("string")),
    ).drop(findings)


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = (offset + direction * distance for distance in range(4))
        return F.coalesce(
            *(
                F.when(
                    ~F.substring(text, pos + 1, 1).between(*_UTF8_CONTINUATION_RANGE),
                    pos,
                )
                for pos in candidates
            ),
            offset,
        )

    def expand_span(span: Column) -> Column:
        return F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return F.transform(spans, expand_span)


def _remove_spans(text: Column, spans: Column) -> Column:
    parts = F.transform(
        docs.span_gaps(spans, F.length(text)),
        lambda gap: F.substring(text, gap["first"], gap["size"]),
    )
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _find_repeated_spans(documents: DataFrame, min_bytes: int) -> DataFrame:
    spark = documents.sparkSession
    scheme = PhraseScheme(min_bytes)

    def compute_spans() -> DataFrame:
        classified = materialize_with_cleanup(
            spark, lambda: _classify_windows_by_suffix(documents, scheme)
        )
        confirmed = _verify_unresolved_windows(
            documents, classified.filter(F.col("verdict") == _UNSETTLED), min_bytes
        )
        windows = (
            classified.filter(F.col("verdict") == _REPEATED)
            .drop("verdict")
            .union(confirmed)
        )
        spans = docs.merge_spans(
            windows.withColumn("end", F.col("end") + min_bytes - 1)
        )
        return spans.groupBy("key").agg(docs.collect_sorted_spans().alias("spans"))

    with exchange.short_lived_shuffles(spark):
        return materialize_with_cleanup(spark, compute_spans)


def _classify_windows_by_suffix(
    documents: DataFrame, scheme: PhraseScheme
) -> DataFrame:
    """Compare adjacent suffixes and return ranges of window starts with a repeated or unresolved ``verdict``."""
    blocks = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _discard_unique(_parse_phrases(documents, scheme), scheme),
    )
    n_blocks, n_symbols = blocks.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    symbol_blocks = difference_cover.SymbolBlocks(
        blocks, np.uint32, n_blocks, n_symbols
    )
    rank_type = difference_cover.rank_type_for(symbol_blocks)
    ranks_per_bucket = difference_cover.ranks_per_bucket()
    suffix_ranks = difference_cover.rank_suffixes(
        symbol_blocks, scheme.depth, rank_type
    )

    def extract_prefixes(row: dict) -> np.ndarray:
        suffixes = np.frombuffer(row["suffixes"], (np.uint32, 4))
        return np.column_stack(
            [np.frombuffer(row["ranks"], rank_type)[suffixes[:, 0]], suffixes[:, 1:]]
        )

    def assign_buckets(prefixes: np.ndarray) -> np.ndarray:
        return prefixes[:, 0] // ranks_per_bucket

    def emit_classified_windows(batches: Batches) -> Batches:
        for row in _iter_blocks(batches):
            starts, ends = np.frombuffer(row["windows"], np.int32).reshape(2, -1)
            for verdict in _REPEATED, _UNSETTLED:
                has_verdict = np.frombuffer(row["verdicts"], np.uint8) & verdict > 0
                windows = _to_document_ranges(
                    row, starts[has_verdict], ends[has_verdict]
                )
                yield windows.append_column("verdict", pa.repeat(verdict, len(windows)))

    ranked = blocks.select("block", "suffixes").join(suffix_ranks, "block")
    verdicts = exchange.exchange(
        ranked,
        extract_prefixes,
        assign_buckets,
        _compare_adjacent_suffixes,
        (rank_type, 4),
        "verdicts",
    )
    classified = blocks.drop("symbols", "suffixes").join(verdicts, "block")
    return map_batches(
        classified, emit_classified_windows, f"{_WINDOWS_SCHEMA}, verdict long"
    )


def _parse_phrases(documents: DataFrame, scheme: PhraseScheme) -> DataFrame:
    """Parse the texts into blocks of phrases, with a fingerprint of each anchor's windows in ``contents``."""

    def parse_block(texts: RaggedArray) -> dict:
        text = texts.values.tobytes()
        symbols, window_counts = scheme.parse(text)
        _, starts, ends = _anchored_windows(texts.offsets, window_counts, scheme.window)
        # An anchor has at most ``span`` windows, so the first window plus the last ``span`` bytes covers them all.
        head_hashes = hash_windows(text, starts, scheme.window)
        tail_hashes = hash_windows(
            text, ends - 1 + scheme.window - scheme.span, scheme.span
        )
        content_hashes = (
            head_hashes[:, :2]
            + tail_hashes[:, :2]
            + (ends - starts).astype(np.uint32)[:, None]
        )
        arrays = {
            "symbols": symbols,
            "anchored": window_counts,
            "contents": content_hashes,
        }
        return {"size": len(symbols)} | {
            name: array.tobytes() for name, array in arrays.items()
        }

    texts = documents.select(
        docs.document_key().alias("key"),
        docs.select_texts().cast("binary").alias("text"),
    )
    schema = "size long, symbols binary, anchored binary, contents binary"
    return _pack_blocks(
        texts.withColumn("origin", F.lit(0)),
        scheme.window,
        BLOCK_BYTES,
        parse_block,
        schema,
    )


def _discard_unique(blocks: DataFrame, scheme: PhraseScheme) -> DataFrame:
    """Filter each block's ``symbols`` to those in a core that occurs more than once in the corpus.

    Equal windows have equal cores, so no duplicate is lost, and one shuffle here keeps unique suffixes out of the
    eight sorts that build the suffix array. For each anchor of a duplicate core, ``suffixes`` holds its position in
    the remaining symbols, its core and its content hash, and ``windows`` holds the range of its window starts.
    """
    n_buckets = exchange.bucket_count(
        blocks.agg(F.zeroifnull(F.sum("size"))).first()[0]
    )

    def limit_to_two_copies(cores: np.ndarray) -> np.ndarray:
        cores = np.sort(cores)
        return np.delete(cores, np.flatnonzero(cores[2:] == cores[:-2]))

    def extract_cores(row: dict) -> np.ndarray:
        anchors, _, _ = _anchored_windows(
            row["offsets"], row["anchored"], scheme.window
        )
        return limit_to_two_copies(
            scheme.cores(np.frombuffer(row["symbols"], np.uint32))[anchors]
        )[:, None]

    def assign_buckets(cores: np.ndarray) -> np.ndarray:
        return (cores[:, 0] >> 32) * n_buckets >> 32

    def prune_blocks(batches: Batches) -> Batches:
        for block in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            (row,) = block.drop_columns(["keys", "origins"]).to_pylist()
            symbols = np.frombuffer(row["symbols"], np.uint32)
            anchors, starts, ends = _anchored_windows(
                row["offsets"], row["anchored"], scheme.window
            )
            cores = scheme.cores(symbols)[anchors]
            duplicate_cores = limit_to_two_copies(cores)[
                np.frombuffer(row["twins"], bool)
            ]
            if not len(duplicate_cores):
                continue
            candidates = np.flatnonzero(pc.is_in(cores, pa.array(duplicate_cores)))
            keep_mask = np.zeros(len(symbols), bool)
            keep_mask[
                concat_ranges(
                    anchors[candidates], scheme.core_ends(symbols, anchors[candidates])
                )
            ] = True
            positions = lengths_to_offsets(keep_mask)[anchors[candidates]]
            content_hashes = np.frombuffer(row["contents"], (np.uint32, 2))
            arrays = {
                "symbols": symbols[keep_mask],
                "suffixes": np.column_stack(
                    [
                        positions.astype(np.uint32),
                        cores[candidates].astype(np.uint32),
                        content_hashes[candidates],
                    ]
                ),
                "windows": np.stack([starts[candidates], ends[candidates]]).astype(
                    np.int32
                ),
            }
            columns = {
                name: block[name] for name in ("block", "keys", "origins", "offsets")
            } | {"size": [keep_mask.sum()]}
            yield pa.record_batch(
                columns | {name: [array.tobytes()] for name, array in arrays.items()}
            )

    phrases = blocks.select("block", "offsets", "anchored", "symbols")
    duplicate_flags = exchange.exchange(
        phrases,
        extract_cores,
        assign_buckets,
        lambda _, cores: _is_duplicate(cores),
        (np.uint64, 1),
        "twins",
    )
    schema = f"block long, {_LOCATIONS_SCHEMA}, size long, symbols binary, suffixes binary, windows binary"
    return map_batches(
        blocks.join(duplicate_flags.hint("merge"), "block"), prune_blocks, schema
    )


def _is_duplicate(records: np.ndarray) -> np.ndarray:
    group_ids = exchange.distinct_rows(records)[1]
    return np.bincount(group_ids)[group_ids] > 1


def _compare_adjacent_suffixes(_: int, prefixes: np.ndarray) -> np.ndarray:
    """Return verdict flags for one suffix array bucket, given each suffix's rank, core and two-part content hash."""
    suffix_array = np.argsort(prefixes[:, 0])
    sorted_prefixes = prefixes.take(suffix_array, axis=0)
    is_equal = sorted_prefixes[1:] == sorted_prefixes[:-1]
    pair_verdicts = np.where(
        is_equal[:, 1],
        np.where(is_equal[:, 2] & is_equal[:, 3], _REPEATED, _UNSETTLED),
        0,
    )
    # The first and last suffixes have a neighbour in another bucket, so mark them as unresolved.
    pair_verdicts = np.pad(pair_verdicts, 1, constant_values=_UNSETTLED)
    verdicts = np.empty(len(prefixes), np.uint8)
    verdicts[suffix_array] = pair_verdicts[:-1] | pair_verdicts[1:]
    return verdicts


def _verify_unresolved_windows(
    documents: DataFrame, unresolved: DataFrame, window_size: int
) -> DataFrame:
    """Return the ranges of unresolved windows that duplicate another unresolved window.

    This finds all remaining duplicates. Suffixes with equal cores are adjacent, and unless they are all identical,
    each run of identical suffixes has an unresolved suffix at its boundary that represents the run.
    """

    def serialize_block(texts: RaggedArray) -> dict:
        return {
            "size": (texts.lengths() - window_size + 1).sum(),
            "text": texts.values.tobytes(),
        }

    # Use smaller blocks because every byte can produce a record here.
    blocks = _pack_blocks(
        _extract_window_texts(documents, unresolved, window_size),
        window_size,
        BLOCK_BYTES // 2,
        serialize_block,
        "size long, text binary",
    )
    n_buckets = exchange.bucket_count(
        blocks.agg(F.zeroifnull(F.sum("size"))).first()[0]
    )

    def get_window_starts(row: dict) -> np.ndarray:
        offsets = np.frombuffer(row["offsets"], np.int64)
        return concat_ranges(offsets[:-1], offsets[1:] - window_size + 1)

    def hash_block_windows(row: dict) -> np.ndarray:
        starts = get_window_starts(row)
        hashes = hash_windows(row["text"], starts, window_size) | np.array(
            [0, 0, 1], np.uint32
        )
        # Clear the low bit on one copy, so that after deduplication a block shuffles a repeated window exactly twice.
        hashes[exchange.distinct_rows(hashes)[0], 2] -= 1
        return hashes

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return hashes[:, 0] % n_buckets

    def flag_duplicates(_: int, hashes: np.ndarray) -> np.ndarray:
        return _is_duplicate(hashes >> np.array([0, 0, 1], np.uint32))

    def emit_duplicate_windows(batches: Batches) -> Batches:
        for row in _iter_blocks(batches):
            starts = get_window_starts(row)[np.frombuffer(row["twins"], bool)]
            yield _to_document_ranges(row, starts, starts + 1)

    texts = blocks.select("block", "offsets", "text")
    duplicate_flags = exchange.exchange(
        texts,
        hash_block_windows,
        assign_buckets,
        flag_duplicates,
        (np.uint32, 3),
        "twins",
        distinct=True,
    )
    return map_batches(
        blocks.drop("text").join(duplicate_flags, "block"),
        emit_duplicate_windows,
        _WINDOWS_SCHEMA,
    )


def _extract_window_texts(
    documents: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``text`` covered by each range of windows, with its document ``key`` and byte offset (``origin``)."""
    document_spans = materialize(
        docs.merge_spans(windows)
        .groupBy("key")
        .agg(docs.collect_sorted_spans().alias("spans"))
    )
    joined, findings = docs.join_findings(
        docs.texts_of(documents), document_spans, "inner"
    )

    def extract_spans(text: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_text = F.substring(
                text, span["start"] + 1, span["end"] - span["start"] + window_size - 1
            )
            return F.struct(
                findings["key"].alias("key"),
                span["start"].alias("origin"),
                span_text.alias("text"),
            )

        return F.transform(findings["spans"], extract_span)

    return joined.select(
        F.inline(docs.evaluate_once(F.col("text").cast("binary"), extract_spans))
    )


def _pack_blocks(
    texts: DataFrame,
    window_size: int,
    block_bytes: int,
    process_block: Callable[[RaggedArray], dict],
    schema: str,
) -> DataFrame:
    """Concatenate texts into blocks and materialize the result of ``process_block`` for each block.

    Each text starts at byte offset ``origin`` in the document identified by ``key``. Long texts are split into
    overlapping chunks so that each window falls in exactly one chunk.
    """
    last_start = F.length("text") - window_size
    chunks = (
        texts.filter(last_start >= 0)
        .withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), last_start, F.lit(block_bytes)))
        )
        .withColumn(
            "text",
            F.substring("text", F.col("skipped") + 1, block_bytes + window_size - 1),
        )
        .withColumn("origin", F.col("origin") + F.col("skipped"))
    )

    def pack_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", block_bytes):
            block_texts, list_offsets = RaggedArray.of_bytes(batch["text"]), [
                0,
                len(batch),
            ]
            locations = {
                f"{name}s": pa.ListArray.from_arrays(list_offsets, batch[name])
                for name in ("key", "origin")
            }
            fields = {"offsets": block_texts.offsets.tobytes()} | process_block(
                block_texts
            )
            yield pa.record_batch(
                locations | {name: [value] for name, value in fields.items()}
            )

    blocks = map_batches(chunks, pack_batches, f"{_LOCATIONS_SCHEMA}, {schema}")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _iter_blocks(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row, keys in zip(iter_rows([batch.drop_columns("keys")]), batch["keys"]):
            yield row | {"keys": keys.values}


def _to_document_ranges(
    block: dict, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert sorted block-relative ranges to document-relative ranges, merging adjacent ones."""
    is_run_start = starts != np.roll(ends, 1)
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    offsets = np.frombuffer(block["offsets"], np.int64)
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    start, end = (
        np.stack([starts, ends])
        + np.array(block["origins"])[chunk_indices]
        - offsets[chunk_indices]
    ).astype(np.int32)
    return pa.record_batch(
        {"key": block["keys"].take(chunk_indices), "start": start, "end": end}
    )


def _anchored_windows(
    offsets: bytes, window_counts: bytes, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's anchors that have windows within a single text, and each anchor's range of window starts."""
    offsets = np.frombuffer(offsets, np.int64)
    bounds = lengths_to_offsets(np.frombuffer(window_counts, np.uint8))
    chunk_indices = np.searchsorted(offsets[:-1], bounds[1:]) - 1
    starts = np.maximum(bounds[:-1], offsets[chunk_indices])
    ends = np.minimum(bounds[1:], offsets[chunk_indices + 1] - window_size + 1)
    anchors = np.flatnonzero(starts < ends)
    return anchors, starts[anchors], ends[anchors]
