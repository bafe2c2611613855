"""Quality filtering by weak supervision: rules vote or abstain, and a label model combines them.

Expectation-maximisation (Dawid and Skene, 1979) estimates how each rule votes on good and bad
documents, using only the votes across the corpus and no labels. Each document is then classified by
its posterior probability of being good, so rules that often flag good documents get little weight.

Bad documents vary: repetitive spam, for example, may contain no markup. Each *defect* is therefore
modelled as a separate latent class. With a single bad class, the model converges on the defect that
triggers the most rules and classifies documents with other defects as good.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, when

from tidegate.llm.arrays import lengths_to_offsets, owners, concat_ranges, totals
from tidegate.llm.columns import make_temp_column_name, with_text_columns
from tidegate.llm.texts import Spans, TextBatch, occurrences, hash_shingles

BAD, ABSTAIN, GOOD = 0, 1, 2

# Each rule has three possible votes, so this bounds the table of vote patterns at 531,441 rows.
MAX_RULES = 12

_SIGNALS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_distinct_words bigint, n_letters bigint, "
    "n_capitals bigint, n_sentence_ends bigint, n_odd_words bigint"
)
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes bad or good when the matching SQL condition holds, and otherwise abstains.

    ``bad_if`` takes precedence. Rules that target the same ``defect`` corroborate each other, so
    define several per defect.
    """

    name: str
    bad_if: str
    good_if: str
    defect: str = "junk"

    def vote(self) -> Column:
        """Return a column of ``BAD``, ``ABSTAIN`` or ``GOOD``. Null conditions count as false."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


def _make_ratio_rule(
    defect: str, name: str, numerator: str, denominator: str, bad_if: str, good_if: str
) -> LabelingRule:
    """Build a rule on a ratio. Texts under 10 words give too little evidence for a good vote."""
    ratio = f"try_divide({numerator}, {denominator})"
    return LabelingRule(
        name, f"{ratio} {bad_if}", f"{ratio} {good_if} AND n_words >= 10", defect
    )


# Heuristics for prose in writing systems that separate words with spaces.
STANDARD_RULES = (
    _make_ratio_rule("markup", "symbols", "n_symbols", "n_words", "> 0.1", "< 0.02"),
    _make_ratio_rule("markup", "odd_words", "n_odd_words", "n_words", "> 0.3", "< 0.1"),
    _make_ratio_rule("markup", "letters", "n_letters", "word_chars", "< 0.7", "> 0.85"),
    _make_ratio_rule(
        "markup",
        "word_length",
        "word_chars",
        "n_words",
        "NOT BETWEEN 3 AND 12",
        "<= 10",
    ),
    _make_ratio_rule(
        "shouting", "capitals", "n_capitals", "n_letters", "> 0.3", "< 0.1"
    ),
    _make_ratio_rule(
        "shouting",
        "sentences",
        "n_sentence_ends",
        "n_words",
        "> 0.5",
        "BETWEEN 0.02 AND 0.25",
    ),
    _make_ratio_rule(
        "filler", "repeated_lines", "n_dup_lines", "n_lines", "> 0.3", "< 0.1"
    ),
    _make_ratio_rule(
        "filler", "repeated_phrases", "n_repeat_words", "n_words", "> 0.2", "< 0.05"
    ),
    _make_ratio_rule(
        "filler", "vocabulary", "n_distinct_words", "pow(n_words, 0.8)", "< 0.5", "> 1"
    ),
    LabelingRule("length", "n_words < 10", "n_words >= 20", "filler"),
)


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the standard rules. Null and empty texts get zeros.

    ``word_chars`` counts code points in words. ``n_lines`` counts nonblank lines, and
    ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts words covered by
    five-word shingles that occur more than once in the text. ``n_odd_words`` counts words with no
    letter in their last two characters, treating all non-ASCII characters as letters. Rows are
    processed independently, so ids and duplicates have no effect. Other columns are passed through.
    """
    return with_text_columns(docs, _SIGNALS_SCHEMA, lambda: _compute_signals)


def _compute_signals(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words()
    word_hashes = texts.hashes(words)
    text_indices = owners(words.counts)
    lines = _find_nonblank_lines(texts, words)
    is_letter = texts.letters()
    has_nonalpha_suffix = ~(
        is_letter[words.ends - 1] | is_letter[np.maximum(words.ends - 2, words.starts)]
    )
    n_continuation_bytes = texts.count(texts.between("\x80", "\xbf"))
    return {
        "n_words": words.counts,
        "word_chars": totals(text_indices, words.ends - words.starts, len(texts))
        - n_continuation_bytes,
        "n_symbols": texts.count(texts.among(_SYMBOLS)),
        "n_dup_lines": lines.counts
        - _count_distinct(texts.hashes(lines), lines.counts),
        "n_repeat_words": totals(
            text_indices, _flag_repeated_words(word_hashes, words.counts), len(texts)
        ),
        "n_lines": lines.counts,
        "n_distinct_words": _count_distinct(word_hashes, words.counts),
        "n_letters": texts.count(is_letter) - n_continuation_bytes,
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_sentence_ends": totals(
            text_indices, texts.among(".!?")[words.ends - 1], len(texts)
        ),
        "n_odd_words": totals(text_indices, has_nonalpha_suffix, len(texts)),
    }


def _find_nonblank_lines(texts: TextBatch, words: Spans) -> Spans:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    counts = totals(owners(lines.counts), has_words, len(texts))
    return Spans(lines.starts[has_words], lines.ends[has_words], counts)


def _count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    distinct_counts = np.bincount(
        owners(counts), 1 / occurrences(hashes, counts), len(counts)
    )
    return np.rint(distinct_counts).astype(np.int64)


def _flag_repeated_words(word_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a shingle that occurs more than once in their text."""
    shingles, shingle_counts = hash_shingles(word_hashes, counts, _REPEAT_WINDOW)
    starts = concat_ranges(lengths_to_offsets(counts)[:-1], shingle_counts)[
        occurrences(shingles, shingle_counts) > 1
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and ``likelihoods[class, rule, vote]``. Class 0 is the good class.

    Likelihoods are conditional on the rule voting. Abstentions are uninformative and have factor 1.
    """

    rules: tuple[LabelingRule, ...]
    shares: np.ndarray
    likelihoods: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good, *p_defects = self.likelihoods * self.shares[:, None, None]
        p_bad = sum(p_defects)
        correct = p_bad[:, BAD] + p_good[:, GOOD]
        incorrect = p_bad[:, GOOD] + p_good[:, BAD]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the posterior ``p_good``, the ``kept`` flag and ``objections`` (rules voting bad)."""
        votes = {make_temp_column_name(): rule.vote() for rule in self.rules}
        odds_against = lit(0.0)
        for prior, likelihoods in zip(self.shares[1:], self.likelihoods[1:]):
            likelihood_ratios = (likelihoods / self.likelihoods[0]).tolist()
            factors = (
                lit(ratios)[col(vote_col)]
                for vote_col, ratios in zip(votes, likelihood_ratios)
            )
            odds_against += math.prod(factors, start=lit(float(prior / self.shares[0])))
        p_good = 1 / (1 + odds_against)
        failed_rules = [
            when(col(vote_col) == BAD, rule.name)
            for vote_col, rule in zip(votes, self.rules)
        ]
        output_columns = {
            "p_good": p_good,
            "kept": p_good >= min_probability,
            "objections": array_compact(array(*failed_rules)),
        }
        return signals.withColumns(votes).withColumns(output_columns).drop(*votes)


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[LabelingRule] = STANDARD_RULES,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit a label model to the rules' votes on every row of ``signals``.

    Spark counts the rows per vote pattern, which is a sufficient statistic for the fit. Duplicate
    rows are counted separately. A weak pseudo-count prior assumes that rules are more often right
    than wrong, and fully determines the model if the input is empty.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules, not {len(rules)}")
    vote_exprs = [rule.vote().alias(f"vote{index}") for index, rule in enumerate(rules)]
    patterns = signals.groupBy(*vote_exprs).count().toArrow()
    patterns = patterns.sort_by([(name, "ascending") for name in patterns.column_names])
    *votes, counts = (column.to_numpy() for column in patterns)
    return _estimate_label_model(tuple(rules), np.array(votes), counts, max_iterations)


def _estimate_label_model(
    rules: tuple[LabelingRule, ...],
    votes: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 200,
) -> LabelModel:
    defects = dict.fromkeys(rule.defect for rule in rules)
    targets_defect = np.array(
        [[rule.defect == defect for rule in rules] for defect in (None, *defects)]
    )
    vote_pseudocounts = np.where(
        targets_defect[:, :, None], [2.5, 0, 0.5], [0.1, 0, 2.9]
    )
    class_pseudocounts = np.array([len(defects)] + [1] * len(defects))

    # Initialise the posteriors by treating each bad vote as strong evidence for its rule's defect.
    posteriors = 100.0 ** (targets_defect @ (votes == BAD).astype(int) - 1)
    posteriors[0] = 1
    posteriors /= posteriors.sum(axis=0)
    for _ in range(max_iterations):
        soft_counts = posteriors * counts
        class_counts = class_pseudocounts + soft_counts.sum(axis=1)
        vote_counts = vote_pseudocounts + [
            [np.bincount(rule_votes, weights, 3) for rule_votes in votes]
            for weights in soft_counts
        ]
        likelihoods = vote_counts / vote_counts[:, :, [BAD, GOOD]].sum(
            axis=2, keepdims=True
        )
        likelihoods[:, :, ABSTAIN] = 1
        model = LabelModel(rules, class_counts / class_counts.sum(), likelihoods)

        pattern_likelihoods = np.take_along_axis(
            model.likelihoods, votes[None], axis=2
        ).prod(axis=1)
        joint = model.shares[:, None] * pattern_likelihoods
        prev_posteriors = posteriors
        posteriors = joint / joint.sum(axis=0)
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=1e-9):
            break
    return model
