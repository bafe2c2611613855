"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the corpus (Teh, 2006).

In the Chinese restaurant process representation, each context is a restaurant whose dishes are the
words that follow it. Each table contributes a customer to the parent restaurant, which is the
context without its earliest word. Seating arrangements are drawn by Gibbs sampling, and a token's
probability is averaged over several samples.

An n-gram (:mod:`.ngrams`) has *customer* and *table* counts as a dish in its prefix's restaurant;
its suffix is the same dish in the parent. It is also a context for the level above, with *context
customer* and *context table* totals. Sharding is by n-gram rather than by context, so even the most
frequent word's restaurant is distributed across all tasks. All n-grams of a level are resampled in
parallel, conditioned on the totals from the previous sweep.

An n-gram seen once always has one customer at one table. Only repeated n-grams are sampled. Their
seating counts are sent as shortfalls (raw count minus seating count), so singletons need no
messages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tidegate.arguments import require_non_negative, require_positive
from tidegate.llm.arrays import lengths_to_offsets, distinct, totals
from tidegate.llm.blocks import (
    BLOCK_WRITE_OPTIONS,
    PartitionBlocks,
    collect_column_sums,
    map_block_partitions,
    filter_by_kind,
    pack_blocks,
    estimate_shard_count,
)
from tidegate.llm.columns import nullable_id, non_null_id, text_bytes
from tidegate.llm.ngrams import NgramCounts, iter_chunk_ngrams
from tidegate.llm.seating import PitmanYor
from tidegate.storage import ScratchSpace, materialize

_SCORES_SCHEMA = (
    "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 2,
    prior: PitmanYor = PitmanYor(),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    chunk_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score every row.

    Tokens are the words, with A-Z lowercased, plus an end token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one unigrams), ``score`` (under the model) and ``perplexity``.
    All out-of-vocabulary words share one vocabulary entry. The sampler runs ``burn_in`` sweeps and
    then ``samples`` retained sweeps; the draws depend on ``seed`` and on the number of shards.

    A null or empty text has only the end token, and a null ``training`` means held out. Ids may be
    null, and duplicate rows are each counted. Without training rows every score is 0. Other columns
    are ignored, and empty input produces an empty result.
    """
    require_positive(order=order, samples=samples, chunk_bytes=chunk_bytes)
    require_non_negative(burn_in=burn_in, seed=seed)
    is_training = coalesce(training, lit(False)).alias("trains")
    corpus = docs.select(non_null_id(), is_training, text_bytes().alias("text"))
    with ScratchSpace(docs.sparkSession, "language-model") as scratch:
        counts = NgramCounts(
            corpus, order, estimate_shard_count(docs, chunk_bytes), chunk_bytes, scratch
        )
        sampler = _Sampler(counts, prior, seed, scratch)
        draws = [
            sampler.sweep(sweep, sweep > burn_in)
            for sweep in range(1 + burn_in + samples)
        ]
        scores = materialize(
            _compute_scores(counts, prior, draws[-samples:]), "document-scores"
        )
    perplexity = F.pow(10, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        nullable_id("id").alias("doc_id"), *scores.columns[1:], perplexity
    )


@dataclass(frozen=True)
class _RootRestaurant:
    """Uniform base probability and customer and table totals for the empty context."""

    parent: float
    guests: int
    guest_tables: int


@dataclass(frozen=True)
class _SeatingSample:
    """One Gibbs sample: the root restaurant and the blocks of seating counts for each level."""

    root: _RootRestaurant
    seats: list[DataFrame]


class _Sampler:
    """Gibbs sampler that tracks the latest seating counts and parent statistics for each level."""

    def __init__(
        self, counts: NgramCounts, prior: PitmanYor, seed: int, scratch: ScratchSpace
    ):
        self._shards = counts.shards
        self._tokens = counts.tokens
        self._prior = prior
        self._seed = seed
        self._scratch = scratch
        self._grams = {
            level: scratch.table(filter_by_kind(blocks, "grams"), BLOCK_WRITE_OPTIONS)
            for level, blocks in counts.levels.items()
        }
        self._root = _RootRestaurant(1 / (counts.words + 1), 0, 0)
        self._state: dict[int, list[DataFrame]] = {level: [] for level in self._grams}
        self._passing: list[DataFrame] = []

    def _apply(
        self, step_fn, level: int, shortfalls: list[DataFrame], *args
    ) -> DataFrame:
        inputs = [self._grams[level], *self._state[level], *shortfalls]
        partition_fn = partial(
            step_fn, level, self._shards, self._prior, self._root, *args
        )
        # Repeated n-grams are a small fraction of a shard, so one task can process several shards.
        parallelism = self._grams[level].sparkSession.sparkContext.defaultParallelism
        return map_block_partitions(
            inputs, max(parallelism, self._shards // 8), partition_fn
        )

    def sweep(self, iteration: int, keep_sample: bool) -> _SeatingSample:
        """Resample each level, longest contexts first. Sweep 0 only initialises the seating."""
        resampled, shortfalls = {}, {len(self._grams): []}
        for level in reversed(self._grams):
            draw_seed = (self._seed, iteration, level) if iteration else None
            blocks = self._apply(_resample_seating, level, shortfalls[level], draw_seed)
            resampled[level] = self._scratch.table(blocks, BLOCK_WRITE_OPTIONS)
            shortfalls[level - 1] = [filter_by_kind(resampled[level], "shortfalls")]
        *_, customer_shortfall, table_shortfall = collect_column_sums(
            resampled[1], "shortfalls", 4
        )
        self._root = _RootRestaurant(
            self._root.parent,
            self._tokens - customer_shortfall,
            self._tokens - table_shortfall,
        )
        self._scratch.release(*self._passing)
        self._passing = [] if keep_sample else list(resampled.values())

        parent_stats = []
        for level in self._grams:
            self._state[level] = [
                filter_by_kind(resampled[level], "seats"),
                *parent_stats,
            ]
            parent_stats = (
                [self._apply(_send_parent_stats, level, shortfalls[level])]
                if shortfalls[level]
                else []
            )
        return _SeatingSample(self._root, [state[0] for state in self._state.values()])


class _Dishes:
    """A shard's repeated n-grams at one level, with their distinct prefix and suffix ``ids``."""

    def __init__(
        self, level: int, shards: int, root: _RootRestaurant, shard: PartitionBlocks
    ):
        self._level = level
        self._root = root
        self._shard = shard
        *prefix_suffix_ids, self.counts = shard.rows("grams", 3)
        ids = np.concatenate(prefix_suffix_ids) * (level > 1)
        first_idx, inverse_idx = distinct(ids % shards << 32 | ids // shards)
        self.ids = ids[first_idx]
        self.of_prefix, self.of_suffix = np.split(inverse_idx, 2)

    def surroundings(self) -> tuple[np.ndarray, ...]:
        """Return each n-gram's context customer and table totals, and its parent probability."""
        if self._level == 1:
            root = self._root
            return (
                root.guests,
                root.guest_tables,
                np.full(len(self.counts), root.parent),
            )
        customers, tables, parent_probs = self._shard.rows("parents", 3)
        return (
            customers[self.of_prefix],
            tables[self.of_prefix],
            parent_probs.view(float)[self.of_suffix],
        )


def _resample_seating(
    level: int,
    shards: int,
    prior: PitmanYor,
    root: _RootRestaurant,
    draw: tuple | None,
    shard: PartitionBlocks,
) -> Iterator[pa.Table]:
    """Resample table counts and send the resulting shortfalls to the level below.

    Customer counts are derived from the table counts of the level above.
    """
    ngrams = _Dishes(level, shards, root, shard)
    counts, ids = ngrams.counts, ngrams.ids
    ranks, *shortfalls = shard.rows("shortfalls", 4)
    customers, context_customers, context_tables = (
        counts - totals(ranks, s, len(counts)) for s in shortfalls
    )
    if draw:
        _, total_tables, parent_probs = ngrams.surroundings()
        other_tables = total_tables - shard.rows("seats", 4)[1]
        rng = np.random.default_rng([*draw, shard.part])
        tables = prior.reseat(customers, other_tables, parent_probs, rng)
    else:
        tables = np.ceil(customers**prior.discount).astype(np.int64)
    yield shard.keep("seats", customers, tables, context_customers, context_tables)
    contributions = [
        (ngrams.of_suffix, tables),
        (ngrams.of_prefix, customers),
        (ngrams.of_prefix, tables),
    ]
    parent_shortfalls = [
        totals(indices, counts - seating_counts, len(ids))
        for indices, seating_counts in contributions
    ]
    yield pack_blocks(
        "shortfalls", shard.part, ids % shards, ids // shards, *parent_shortfalls
    )


def _send_parent_stats(
    level: int,
    shards: int,
    prior: PitmanYor,
    root: _RootRestaurant,
    shard: PartitionBlocks,
) -> Iterator[pa.Table]:
    """Reply to shortfalls from the level above with context totals and parent probabilities."""
    customers, tables, context_customers, context_tables = shard.rows("seats", 4)
    context_stats = _Dishes(level, shards, root, shard).surroundings()
    probabilities = prior.predict(customers, tables, *context_stats)
    ranks = shard.rows("shortfalls", 4)[0]
    parent_stats = context_customers[ranks], context_tables[ranks], probabilities[ranks]
    yield pack_blocks("parents", shard.part, shard.origins("shortfalls"), *parent_stats)


def _compute_scores(
    counts: NgramCounts, prior: PitmanYor, draws: list[_SeatingSample]
) -> DataFrame:
    """Send each chunk its n-grams' raw and seating counts, then score its documents locally."""
    ngram_stats = []
    for level, blocks in counts.levels.items():
        ranks = filter_by_kind(blocks, f"ranks{level}")
        requests = ranks.selectExpr(
            "kind", "origin AS part", "part AS origin", "size", "data"
        )
        seating_blocks = [
            draw.seats[level - 1].withColumn("kind", lit(f"seats{level}.{sample}"))
            for sample, draw in enumerate(draws)
        ]
        inputs = [requests, filter_by_kind(blocks, "grams", "seen"), *seating_blocks]
        ngram_stats.append(
            map_block_partitions(
                inputs, counts.shards, partial(_send_ngram_stats, level, len(draws))
            )
        )
    roots = [draw.root for draw in draws]
    score_fn = partial(
        _score_chunk,
        counts.order,
        counts.shards,
        prior,
        roots,
        counts.tokens,
        counts.words,
    )
    inputs = [*counts.chunk_blocks(counts.order), *ngram_stats]
    return map_block_partitions(inputs, counts.shards, score_fn, _SCORES_SCHEMA)


def _send_ngram_stats(
    level: int, samples: int, shard: PartitionBlocks
) -> Iterator[pa.Table]:
    """Send each chunk its n-gram counts, plus the seating shortfalls of its repeated n-grams."""
    (ranks,), requesters = shard.rows(f"ranks{level}", 1), shard.origins(
        f"ranks{level}"
    )
    _, _, shard_counts = shard.rows("grams", 3)
    repeated_idx = np.flatnonzero(ranks < len(shard_counts))
    counts = (ranks < shard.rows("seen", 1).item()).astype(np.int64)
    ranks = ranks[repeated_idx]
    counts[repeated_idx] = shard_counts[ranks]
    yield pack_blocks(f"counts{level}", shard.part, requesters, counts)
    for kind in (f"seats{level}.{sample}" for sample in range(samples)):
        shortfalls = shard_counts - shard.rows(kind, 4)
        yield pack_blocks(
            kind, shard.part, requesters[repeated_idx], *shortfalls.take(ranks, axis=1)
        )


def _score_chunk(
    order: int,
    shards: int,
    prior: PitmanYor,
    roots: list[_RootRestaurant],
    train_tokens: int,
    words: int,
    chunk: PartitionBlocks,
) -> Iterator[pa.Table]:
    ids, is_training, lengths = chunk.rows("docs", 3)
    ngram_indices = [
        ngrams.places for ngrams in islice(iter_chunk_ngrams(chunk, shards), order)
    ]
    counts = [chunk.rows(f"counts{level}", 1)[0] for level in range(1, order + 1)]
    log_probs = np.zeros(lengths.sum())
    for indices, mean_probs in zip(
        ngram_indices,
        _average_probabilities(chunk, ngram_indices, counts, prior, roots),
    ):
        log_probs[indices >= 0] = np.log10(mean_probs)[indices[indices >= 0]]
    starts = lengths_to_offsets(lengths)[:-1]
    unigram_log_probs = np.log10((counts[0] + 1) / (train_tokens + words + 1))
    yield pa.table(
        {
            "id": ids,
            "held_out": is_training == 0,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[ngram_indices[0]], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(ids), train_tokens),
            "base_score": np.add.reduceat(unigram_log_probs[ngram_indices[0]], starts),
            "score": np.add.reduceat(log_probs, starts),
        }
    )


def _average_probabilities(
    chunk: PartitionBlocks,
    ngram_indices: list[np.ndarray],
    counts: list[np.ndarray],
    prior: PitmanYor,
    roots: list[_RootRestaurant],
) -> list[np.ndarray]:
    """Return each distinct n-gram's predictive probability, averaged over the draws, per level."""
    prefix_suffix_indices = [(0, 0)]
    for lower_idx, upper_idx, upper_counts in zip(
        ngram_indices, ngram_indices[1:], counts[1:]
    ):
        positions = np.zeros(len(upper_counts) + 1, np.int32)
        positions[upper_idx] = np.arange(len(upper_idx), dtype=np.int32)
        prefix_suffix_indices.append(
            (lower_idx[positions[:-1] - 1], lower_idx[positions[:-1]])
        )

    averages = [np.zeros(len(level_counts)) for level_counts in counts]
    for sample, root in enumerate(roots):
        context_customers = [root.guests]
        context_tables = [root.guest_tables]
        probabilities = [root.parent]
        for level, (level_counts, (prefix, suffix), average) in enumerate(
            zip(counts, prefix_suffix_indices, averages), 1
        ):
            context_stats = (
                context_customers[prefix],
                context_tables[prefix],
                probabilities[suffix],
            )
            repeated_idx = np.flatnonzero(level_counts > 1)
            customers, tables, context_customers, context_tables = (
                _subtract_shortfalls(level_counts, repeated_idx, shortfalls)
                for shortfalls in chunk.rows(f"seats{level}.{sample}", 4)
            )
            probabilities = prior.predict(customers, tables, *context_stats)
            average += probabilities / len(roots)
    return averages


def _subtract_shortfalls(
    counts: np.ndarray, indices: np.ndarray, shortfalls: np.ndarray
) -> np.ndarray:
    if not shortfalls.any():
        return counts
    seating_counts = counts.copy()
    seating_counts[indices] -= shortfalls
    return seating_counts
