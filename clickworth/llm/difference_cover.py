"""Distributed suffix sorting with the DC3 difference-cover algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Suffixes at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and given lexicographic
   names.
2. The names form strings two thirds as long, whose suffixes are sorted recursively to rank the sample.
3. For any two suffixes, a common shift of at most two puts both in the sample. They can therefore be compared by at
   most two symbols and one rank, which is used to merge the remaining suffixes with the sample.

Steps 1 and 3 are sample sorts over all strings at once: splitters range-partition the records into buckets of bounded
size, Spark shuffles the records to their buckets, and the ranks are shuffled back to the source strings. A task
processes only one string or bucket at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickworth.llm import exchange
from clickworth.llm.tasks import Batches, iter_rows, map_batches
from clickworth.sources.scratch import materialize, materialize_with_cleanup

# The common shift that puts two positions in the sample, indexed by their remainders modulo 3.
_STEPS_TO_SAMPLE = ((1, 1, 2), (1, 0, 0), (2, 0, 0))
_SAMPLES_PER_BUCKET = 32
# Each bucket reserves ranks for this multiple of its expected size. The sample size above makes overflow very unlikely.
_RANK_HEADROOM = 16


class SymbolBlocks(NamedTuple):
    """A materialized table of ``block`` ids and packed positive ``symbols``. Each row must fit in a task's memory."""

    table: DataFrame
    symbol_type: type
    n_strings: int
    n_symbols: int


def ranks_per_bucket() -> int:
    """Return the size of a bucket's rank range. Ranks are sparse: each range holds about one bucket of records."""
    return _RANK_HEADROOM * exchange.RECORDS_PER_BUCKET


def rank_type_for(strings: SymbolBlocks) -> type:
    """Return a dtype that fits the symbols and each level's names and ranks, with six padding symbols per string."""
    n_ranks = (
        exchange.bucket_count(strings.n_symbols + 6 * strings.n_strings)
        * ranks_per_bucket()
    )
    return np.result_type(
        np.uint32, strings.symbol_type, np.min_scalar_type(n_ranks)
    ).type


def rank_suffixes(strings: SymbolBlocks, depth: int, rank_type: type) -> DataFrame:
    """Return a materialized table with the packed global suffix ``ranks`` of each ``block``.

    Suffixes are ordered by their first ``depth`` symbols, with a prefix sorting before any longer suffix. Ties are
    broken arbitrarily, so even if a third of all suffixes tie, they span many buckets. Empty strings produce no row.
    """

    def sort_suffixes() -> DataFrame:
        n_sampled = 2 * (strings.n_symbols // 3 + strings.n_strings)
        sample = materialize(
            _name_triples(strings, n_sampled, rank_type, break_ties=depth <= 3)
        )
        if depth > 3:
            names = SymbolBlocks(
                sample.withColumnRenamed("ranks", "symbols"),
                rank_type,
                strings.n_strings,
                n_sampled,
            )
            sample = rank_suffixes(names, math.ceil(depth / 3), rank_type)
        return _merge_suffixes(strings, sample, rank_type)

    return materialize_with_cleanup(strings.table.sparkSession, sort_suffixes)


def _name_triples(
    strings: SymbolBlocks, n_sampled: int, rank_type: type, break_ties: bool
) -> DataFrame:
    """Assign lexicographic names to each string's triples at positions 1, 4, 7, ..., followed by 2, 5, 8, ..."""
    symbol_type = strings.symbol_type

    def extract_triples(row: dict) -> np.ndarray:
        symbols = np.frombuffer(row["symbols"], symbol_type).astype(rank_type)
        # Both halves end in a triple that includes padding, so no comparison depends on what follows them.
        length = 3 * (len(symbols) // 3 + 1)
        padded = np.pad(symbols, (0, 5))
        triples = np.concatenate(
            [padded[1 : 1 + length], padded[2 : 2 + length]]
        ).reshape(-1, 3)
        if not break_ties:
            return triples
        tiebreakers = np.random.default_rng(row["block"]).integers(
            2**32, size=len(triples), dtype=rank_type
        )
        return np.column_stack([triples, tiebreakers])

    blocks = strings.table.select("block", "symbols")
    record_type = np.dtype((rank_type, 3 + break_ties))
    return _sample_sort(
        blocks,
        extract_triples,
        _count_smaller,
        record_type,
        n_sampled,
        distinct=not break_ties,
    )


def _merge_suffixes(
    strings: SymbolBlocks, sample: DataFrame, rank_type: type
) -> DataFrame:
    symbol_type = strings.symbol_type

    def build_records(row: dict) -> np.ndarray:
        """Build a record per suffix: its position modulo 3, two symbols, and the first two sample ranks from there."""
        symbols = np.frombuffer(row["symbols"], symbol_type)
        sample_ranks = np.frombuffer(row["ranks"], rank_type).reshape(2, -1).T.ravel()
        positions = np.arange(len(symbols))
        next_sample_index = 2 * positions // 3
        suffixes = np.zeros((len(symbols), 5), rank_type)
        suffixes[:, 0], suffixes[:, 1], suffixes[:-1, 2] = (
            positions % 3,
            symbols,
            symbols[1:],
        )
        suffixes[:, 3], suffixes[:, 4] = (
            sample_ranks[next_sample_index],
            sample_ranks[next_sample_index + 1],
        )
        return suffixes

    blocks = materialize(strings.table.select("block", "symbols").join(sample, "block"))
    return _sample_sort(
        blocks,
        build_records,
        _count_smaller_suffixes,
        np.dtype((rank_type, 5)),
        strings.n_symbols,
    )


def _sample_sort(
    blocks: DataFrame,
    extract_records: Callable[[dict], np.ndarray],
    count_smaller: Callable[[np.ndarray, np.ndarray], np.ndarray],
    record_type: np.dtype,
    n_records: int,
    distinct: bool = False,
) -> DataFrame:
    """Compute positive ``ranks`` for the records of all blocks, in the order defined by ``count_smaller``.

    As in Spark's own sort, a small sample of records per bucket is collected to the driver to choose the splitters.
    """
    n_buckets = exchange.bucket_count(n_records)
    stride = ranks_per_bucket()

    def subsample(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            records = extract_records(row)
            rng = np.random.default_rng([row["block"], n_records])
            n_samples = rng.binomial(
                len(records), min(1, _SAMPLES_PER_BUCKET * n_buckets / n_records)
            )
            yield pa.record_batch(
                {"packed": [rng.choice(records, n_samples).tobytes()]}
            )

    rows = (
        map_batches(blocks, subsample, "packed binary")
        .filter("length(packed) > 0")
        .collect()
        if n_buckets > 1
        else []
    )
    samples = np.frombuffer(b"".join(row.packed for row in rows), record_type)
    splitters = samples[
        np.argsort(count_smaller(samples, samples))[
            _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
        ]
    ]

    def rank_bucket(bucket: int, records: np.ndarray) -> np.ndarray:
        local_ranks = count_smaller(records, records) + 1
        if local_ranks.max() >= stride:
            raise RuntimeError(
                f"bucket {bucket} has over {_RANK_HEADROOM} times its share of the records"
            )
        return (bucket * stride + local_ranks).astype(record_type.base)

    assign_buckets = partial(count_smaller, others=splitters)
    return exchange.exchange(
        blocks,
        extract_records,
        assign_buckets,
        rank_bucket,
        record_type,
        "ranks",
        distinct,
    )


def _count_smaller(records: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each row of ``records``, count the lexicographically smaller rows of ``others``."""
    keys = exchange.row_keys(
        records if others is records else np.concatenate([records, others])
    )
    return np.searchsorted(
        np.sort(keys[len(keys) - len(others) :]), keys[: len(records)]
    )


def _count_smaller_suffixes(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
    def get_sort_keys(records: np.ndarray, remainder: int, shift: int) -> np.ndarray:
        """Return each suffix's first ``shift`` symbols and the sample rank at the shifted position."""
        is_second_rank = shift > (remainder == 0)
        return records[:, [*range(1, 1 + shift), 3 + is_second_rank]]

    counts = np.zeros(len(suffixes), np.int64)
    residue_classes = [
        others.compress(others[:, 0] == remainder, axis=0) for remainder in range(3)
    ]
    for remainder, shifts in enumerate(_STEPS_TO_SAMPLE):
        indices = np.flatnonzero(suffixes[:, 0] == remainder)
        subset = suffixes.take(indices, axis=0)
        counts[indices] = sum(
            _count_smaller(
                get_sort_keys(subset, remainder, shift),
                get_sort_keys(residue_classes[other], other, shift),
            )
            for other, shift in enumerate(shifts)
        )
    return counts
