"""Lexicon-based toxicity scoring with fuzzy matching and down-weighting of quotations.

The lexicon combines a seed list with abusive terms mined from labelled documents. A Levenshtein
automaton matches each term and its misspellings, and the surrounding words and quotation marks
indicate whether a hit targets someone or is only a mention. The labels also provide a trust score
for each term and edit distance, since the near matches of some terms are ordinary words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lower

from tidegate.llm.arrays import lengths_to_offsets, distinct, to_list_array
from tidegate.llm.columns import with_text_columns
from tidegate.llm.fitting import sample_labelled_docs, minimise, sigmoid
from tidegate.llm.levenshtein import NO_MATCH, LexiconAutomaton
from tidegate.llm.texts import TextBatch
from tidegate.storage import ScratchSpace

# Common English insults that seed the lexicon before training.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)

# Cue words for reported speech or mentions, and for directly addressing the reader.
REPORTING_CUES = (
    "called",
    "insult",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
)
ADDRESSING_CUES = ("you", "your", "yours", "yourself")

_QUOTATION_MARKS = '"«»“”„'
_MASKING_SYMBOLS = "!$*@"

# Minimum term lengths for allowing an edit distance of one and two, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
_NUM_EDIT_DISTANCES = len(_EDIT_LENGTH_THRESHOLDS) + 1

# Priors for the trust score at each edit distance and for the evidence feature weights.
_PRIOR_TRUST = np.array([0.95, 0.85, 0.7])
_PRIOR_WEIGHTS = np.array([-3.5, 5.0, 1.0, 1.0, 1.0])

_SCORES_SCHEMA = "score double, predicted int, n_hits bigint, n_mentions bigint"
_EXAMPLES_SCHEMA = (
    "id bigint, label int, words bigint, forms array<bigint>, weights array<double>"
)


@dataclass(frozen=True)
class ContextConfig:
    """Context window size (words on each side of a hit) and weight multipliers per context type."""

    window: int = 4
    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 1.5


@dataclass(frozen=True)
class LexiconHits:
    """Lexicon hits for a batch of texts. A *form* is a (term, edit distance) pair."""

    word_counts: np.ndarray
    text_of: np.ndarray
    forms: np.ndarray
    weights: np.ndarray


class LexiconMatcher:
    """Matches lexicon terms in texts and weights each hit by its context."""

    def __init__(self, terms: Sequence[str], context: ContextConfig):
        self._context = context
        self._term_count = len(terms)
        max_edits = [
            sum(len(term) >= min_length for min_length in _EDIT_LENGTH_THRESHOLDS)
            for term in terms
        ]
        cues = [*REPORTING_CUES, *ADDRESSING_CUES]
        self._automaton = LexiconAutomaton([*terms, *cues], max_edits + [0] * len(cues))
        self._is_letter = np.strings.isalnum(
            np.arange(0x20000, dtype="<u4").view("<U1")
        )

    def find(self, texts: TextBatch) -> LexiconHits:
        """Return the lexicon hits in text order."""
        raw = texts.data.tobytes()
        strings = [
            raw[start:end].decode(errors="replace")
            for start, end in pairwise(texts.bounds.tolist())
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        is_word_char = self._is_letter.take(code_points, mode="clip")
        symbol_positions = _places(code_points, _MASKING_SYMBOLS)
        is_word_char[symbol_positions] = (
            is_word_char[symbol_positions - 1] & is_word_char[symbol_positions + 1]
        )
        word_boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) for text in strings])
        )

        term_ids, edit_distances = self._automaton.match(code_points, starts, ends)
        matched = np.flatnonzero(term_ids != NO_MATCH)
        match_types = np.digitize(
            term_ids[matched] - self._term_count, [0, len(REPORTING_CUES)]
        )
        hits, reporting_cues, addressing_cues = (
            matched[match_types == match_type] for match_type in range(3)
        )
        text_indices = np.searchsorted(word_offsets, hits, "right") - 1
        context_start = np.maximum(
            hits - self._context.window, word_offsets[text_indices]
        )
        context_stop = np.minimum(
            hits + self._context.window + 1, word_offsets[text_indices + 1]
        )

        is_quoted = _in_quotes(code_points, starts[hits])
        is_reported = np.searchsorted(reporting_cues, context_stop) > np.searchsorted(
            reporting_cues, context_start
        )
        is_addressed = np.searchsorted(addressing_cues, context_stop) > np.searchsorted(
            addressing_cues, context_start
        )
        weights = np.ones(len(hits))
        weights[is_quoted] *= self._context.quoted
        weights[is_reported] *= self._context.reported
        weights[is_addressed & ~is_quoted & ~is_reported] *= self._context.addressed

        # Ordinary words have no digits or symbols, so treat obfuscated spellings as exact matches.
        obfuscated_positions = np.union1d(
            symbol_positions, np.flatnonzero(code_points - ord("0") < 10)
        )
        is_plain = np.searchsorted(
            obfuscated_positions, starts[hits]
        ) == np.searchsorted(obfuscated_positions, ends[hits])
        forms = (
            term_ids[hits].astype(np.int64) * _NUM_EDIT_DISTANCES
            + edit_distances[hits] * is_plain
        )
        return LexiconHits(np.diff(word_offsets), text_indices, forms, weights)


def _places(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([code_points == ord(char) for char in characters])
    )


def _in_quotes(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is enclosed in quotation marks on the same line."""
    quote_positions = _places(code_points, _QUOTATION_MARKS)
    line_breaks = np.append(-1, _places(code_points, "\n"))
    line_numbers = np.searchsorted(line_breaks, positions)
    count_at_start, count_at_position, count_at_end = np.searchsorted(
        quote_positions,
        [line_breaks[line_numbers - 1], positions, line_breaks[line_numbers]],
    )
    return ((count_at_position - count_at_start) % 2 == 1) & (
        count_at_end > count_at_position
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the lexicon, per-form trust scores and evidence feature weights."""

    terms: tuple[str, ...]
    context: ContextConfig
    trust: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_hits`` and ``n_mentions``.

        Both counts include only trusted forms, and mentions are hits down-weighted by context. Null
        and empty texts score the same as a text with no hits. Each row is scored independently from
        its text alone, and other columns are passed through.
        """

        def create_scorer():
            matcher = LexiconMatcher(self.terms, self.context)
            return lambda texts: self._judge(matcher.find(texts))

        return with_text_columns(docs, _SCORES_SCHEMA, create_scorer)

    def _judge(self, hits: LexiconHits) -> dict[str, np.ndarray]:
        trust = self.trust[hits.forms]
        num_texts = len(hits.word_counts)
        scores = sigmoid(_build_evidence_features(hits, trust) @ self.weights)
        is_trusted = trust >= 0.5
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "n_hits": np.bincount(hits.text_of[is_trusted], minlength=num_texts),
            "n_mentions": np.bincount(
                hits.text_of[is_trusted & (hits.weights < 1)], minlength=num_texts
            ),
        }


def _build_evidence_features(hits: LexiconHits, trust: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, first, second and remaining weighted hits, and density."""
    weighted_hits = np.bincount(
        hits.text_of, hits.weights * trust**2, len(hits.word_counts)
    )
    density = np.minimum(100 * weighted_hits / np.maximum(hits.word_counts, 100), 1)
    hit_features = [
        np.clip(weighted_hits, 0, 1),
        np.clip(weighted_hits - 1, 0, 1),
        np.log(np.maximum(weighted_hits / 2, 1)),
    ]
    return np.column_stack([np.ones(len(weighted_hits)), *hit_features, density])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    context: ContextConfig = ContextConfig(),
    max_docs: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_docs`` rows of ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Up to ``max_terms`` mined words are added to ``seed_terms``. Null ids and labels are dropped,
    and ids are deduplicated. With no labels, the model uses the seed lexicon and prior weights.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
        sample = scratch.table(
            sample_labelled_docs(docs, valid_labels, "toxic", max_docs)
        )
        seeds = dict.fromkeys(term.lower() for term in seed_terms)
        terms = tuple(seeds | dict.fromkeys(_mine_toxic_terms(sample, max_terms)))
        hits, sample_labels = _collect_sample_hits(sample, terms, context)

    trust, leave_one_out_trust = _estimate_form_trust(
        hits, sample_labels, len(terms), len(seeds)
    )
    features = _build_evidence_features(hits, leave_one_out_trust)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        weight_delta = weights - _PRIOR_WEIGHTS
        loss = (
            np.logaddexp(0, logits) - sample_labels * logits
        ).sum() + weight_delta @ weight_delta / 2
        return loss, (sigmoid(logits) - sample_labels) @ features + weight_delta

    return ToxicityModel(terms, context, trust, minimise(objective, _PRIOR_WEIGHTS))


def _mine_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return words that occur mostly in toxic documents and pass a log-likelihood ratio test."""
    num_docs, num_toxic = sample.agg(count("*"), F.sum("label")).first()
    base_rate = ((num_toxic or 0) + 1) / (num_docs + 2)
    words = expr(r"array_distinct(split(string(text), r'[^\p{L}\p{N}]+'))")
    grouped_by_word = sample.select("label", explode(words).alias("word")).groupBy(
        "word"
    )
    word_stats = grouped_by_word.agg(
        F.sum("label").alias("toxic"), count("*").alias("seen")
    )
    word_stats = word_stats.groupBy(lower("word").alias("word")).agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    log_likelihood_ratio = expr(
        f"toxic * ln(toxic / seen / {base_rate}D)"
        f" + coalesce((seen - toxic) * ln((1 - toxic / seen) / {1 - base_rate}D), 0)"
    )
    candidates = word_stats.filter(
        f"length(word) BETWEEN 3 AND 40 AND toxic / seen >= {(1 + base_rate) / 2}D"
    )
    candidates = candidates.filter(
        log_likelihood_ratio >= float(np.log(num_docs + 100))
    )
    return [
        row.word
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_terms)
        .collect()
    ]


def _collect_sample_hits(
    sample: DataFrame, terms: Sequence[str], context: ContextConfig
) -> tuple[LexiconHits, np.ndarray]:
    """Collect the sample's hits, aggregated by document and form, along with its labels."""

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms, context)
        num_forms = len(terms) * _NUM_EDIT_DISTANCES
        for rows, texts in TextBatch.of_rows(batches):
            hits = matcher.find(texts)
            first_indices, group_ids = distinct(hits.text_of * num_forms + hits.forms)
            forms_per_text = np.bincount(
                hits.text_of[first_indices], minlength=len(texts)
            )
            weights = np.bincount(group_ids, hits.weights).astype(float)
            list_columns = [
                to_list_array(forms_per_text, hits.forms[first_indices]),
                to_list_array(forms_per_text, weights),
            ]
            column_names = ["id", "label", "words", "forms", "weights"]
            yield pa.record_batch(
                [rows["id"], rows["label"], hits.word_counts, *list_columns],
                column_names,
            )

    examples = (
        sample.mapInArrow(build_examples, _EXAMPLES_SCHEMA).toArrow().sort_by("id")
    )
    text_indices = pc.list_parent_indices(examples["forms"]).to_numpy()
    forms, weights = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("forms", "weights")
    )
    return (
        LexiconHits(examples["words"].to_numpy(), text_indices, forms, weights),
        examples["label"].to_numpy(),
    )


def _estimate_form_trust(
    hits: LexiconHits, labels: np.ndarray, num_terms: int, num_seeds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each form's lift over the base toxicity rate, from 0 (none) to 1 (always toxic).

    Rare forms are smoothed towards other rare forms with the same edit distance and source (seed or
    mined). Also returns each hit's leave-one-out trust, which excludes the hit's own document to
    match what an unseen document would get.
    """
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    num_forms = num_terms * _NUM_EDIT_DISTANCES
    hit_labels = labels[hits.text_of]
    doc_counts = np.bincount(hits.forms, minlength=num_forms)
    toxic_counts = np.bincount(hits.forms, hit_labels, num_forms)
    edit_distances = np.arange(num_forms) % _NUM_EDIT_DISTANCES
    pool_ids = edit_distances + _NUM_EDIT_DISTANCES * (
        np.arange(num_forms) >= num_seeds * _NUM_EDIT_DISTANCES
    )
    prior_rate = base_rate + (1 - base_rate) * _PRIOR_TRUST[edit_distances]
    rarity_weights = 1 / np.maximum(doc_counts, 1) ** 2
    pool_toxic_counts, pool_doc_counts = (
        np.bincount(pool_ids, counts * rarity_weights)[pool_ids]
        for counts in (toxic_counts, doc_counts)
    )
    pooled_rate = (pool_toxic_counts + 2 * prior_rate) / (pool_doc_counts + 2)
    smoothed_rate = (toxic_counts + 2 * pooled_rate) / (doc_counts + 2)
    leave_one_out_rate = ((toxic_counts + 2 * pooled_rate)[hits.forms] - hit_labels) / (
        doc_counts[hits.forms] + 1
    )
    return tuple(
        np.maximum(rate - base_rate, 0) / (1 - base_rate)
        for rate in (smoothed_rate, leave_one_out_rate)
    )
