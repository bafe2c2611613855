"""Pure-Python reference implementations of the corpus operators, used as test oracles."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def build_shingles(tokens: list[str], width: int = 5) -> set[tuple]:
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(
    texts: list[str | None], threshold: float = 0.8, width: int = 5
) -> list[int]:
    """Return the smallest index in each text's connected component, linked by Jaccard similarity."""
    shingle_sets = [build_shingles(words(lower(text)), width) for text in texts]
    doc_frequency = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    )
    inverted_index = defaultdict(list)
    parents = list(range(len(texts)))
    for index, shingles in enumerate(shingle_sets):
        if sum(doc_frequency[shingle] > 1 for shingle in shingles) >= int(
            threshold * len(shingles)
        ):
            for shingle in shingles:
                inverted_index[shingle].append(index)

    def find_root(index: int) -> int:
        while parents[index] != index:
            index = parents[index]
        return index

    posting_lists = set(map(tuple, inverted_index.values()))
    for left, right in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parents[max_root] = min_root
    return [find_root(index) for index in range(len(texts))]


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Return the (start, length) of each text's maximal spans covered by duplicate windows."""
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    spans_by_text = []
    for text in texts:
        covered = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                covered[pos : pos + length] = b"\1" * length
        spans_by_text.append(
            [(match.start(), len(match[0])) for match in re.finditer(b"\1+", covered)]
        )
    return spans_by_text


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, length in reversed(spans):
        text = text[:start] + text[start + length :]
    return text


def deduplicate_lines(
    texts: list[str | None], min_run: int, min_words: int = 50
) -> list[str | None]:
    """Remove duplicate runs of lines from the texts in order, keeping the first occurrence."""
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r")) for i, line in enumerate(lines) if words(line)
        ]
        for start, size in product(range(len(non_blank_lines)), range(1, min_run + 1)):
            indices, content = zip(*non_blank_lines[start : start + size])
            is_eligible = (
                size in (min_run, len(non_blank_lines))
                or len(words(" ".join(content))) >= min_words
            )
            if len(content) < size or not is_eligible:
                continue
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append(deduplicated if removed else text)
    return results


def compute_containments(
    texts: list[str | None], items: list[tuple], min_containment: float = 0.8
) -> list[list]:
    """Return the sorted (item ID, containment) pairs of the items found in each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower(text))

    def compute_containment(
        item: list[str],
        item_shingles: set,
        text: list[str],
        text_shingles: set,
        text_vocab: set,
    ) -> float:
        size = len(item)
        shingle_containment = len(item_shingles & text_shingles) / len(item_shingles)
        if (
            shingle_containment >= min_containment
            or sum(word not in text_vocab for word in item) > 1
        ):
            return shingle_containment
        lengths = (size - 1, size, size + 1)
        item_vocab = set(item)
        passages = (
            text[pos : pos + length] for pos in range(len(text)) for length in lengths
        )
        candidates = (
            passage for passage in passages if len(set(passage) - item_vocab) <= 1
        )
        min_distance = min(
            (edit_distance(item, passage) for passage in candidates), default=2
        )
        return (
            (size - min_distance) / size if min_distance <= 1 else shingle_containment
        )

    item_features = [
        (item_id, tokens, build_shingles(tokens))
        for item_id, text in items
        if (tokens := tokenize(text))
    ]
    text_features = (
        (tokens, build_shingles(tokens), set(tokens)) for tokens in map(tokenize, texts)
    )
    containments = (
        {
            (item_id, compute_containment(item, item_shingles, *features))
            for item_id, item, item_shingles in item_features
        }
        for features in text_features
    )
    return [
        sorted(match for match in scores if match[1] >= min_containment)
        for scores in containments
    ]


def compute_unigram_scores(
    texts: list[str | None], train_mask: list[bool]
) -> list[tuple]:
    """Return each text's (token count, in-vocabulary count, training token count, add-one score)."""
    tokenized_texts = [[*words(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_texts, train_mask)
        if is_train
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            denominator - len(counts) - 1,
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for tokens in tokenized_texts
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
