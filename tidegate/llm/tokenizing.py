"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidegate.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from tidegate.llm.texts import Spans, TextBatch

_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1_000_000

# A raw text and its normalised form. If both encode to the same ids, words can be normalised first.
_PROBE_TEXTS = b"The end. Of, Zyx, qa. It's a.", b"the end . of , zyx , qa . it's a ."


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Disable parallelism: a task has one core, and each pool thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, column: pa.ChunkedArray) -> Iterator[pa.ListArray]:
        """Encode a binary text column in batches. Invalid UTF-8 is replaced with U+FFFD."""
        return (self._encode_each(chunk.to_pylist()) for chunk in column.chunks)

    def _encode_each(self, texts: list[bytes]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        token_ids = [
            encode([text.decode(errors="replace")], add_special_tokens=False)[0].ids
            for text in texts
        ]
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return to_list_array(
            lengths, np.fromiter(chain.from_iterable(token_ids), np.uint32)
        )


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, which is several times faster than encoding whole texts.

    The output matches :class:`TextEncoder` as long as the tokenizer discards whitespace and encodes
    whitespace-separated words independently.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._separator = self._encode_each([_SEPARATOR]).values.to_pylist()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        raw_ids, normalised_ids = self._encode_each(list(_PROBE_TEXTS)).to_pylist()
        self._split = (
            _normalise_words
            if raw_ids == normalised_ids
            else lambda texts: (texts, texts.words())
        )
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.ChunkedArray) -> Iterator[pa.ListArray]:
        if len(self._hashes) > _MAX_CACHED_WORDS:
            self._forget()
        batches, word_spans = zip(*map(self._split, TextBatch.pieces(column)))
        hashes = [batch.hashes(spans) for batch, spans in zip(batches, word_spans)]

        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_encoded = pc.dictionary_encode(
            pa.array(np.concatenate([self._hashes, *hashes]))
        )
        split_points = np.cumsum([len(self._hashes), *map(len, hashes)])
        indices_by_batch = np.split(dict_encoded.indices.to_numpy(), split_points)[1:-1]
        cache_size, new_words = len(self._hashes), []
        for batch, spans, cache_indices in zip(batches, word_spans, indices_by_batch):
            running_max = np.maximum.accumulate(
                np.append(cache_size - 1, cache_indices)
            )
            cache_misses, data = (
                np.flatnonzero(np.diff(running_max)),
                batch.data.tobytes(),
            )
            byte_ranges = zip(
                spans.starts[cache_misses].tolist(), spans.ends[cache_misses].tolist()
            )
            new_words += [data[start:end] for start, end in byte_ranges]
            cache_size += len(cache_misses)
        self._hashes = dict_encoded.dictionary.to_numpy()
        self._learn(new_words)

        cache_offsets = lengths_to_offsets(self._lengths)
        for spans, cache_indices in zip(word_spans, indices_by_batch):
            lengths = self._lengths[cache_indices]
            tokens_per_text = np.diff(
                lengths_to_offsets(lengths)[lengths_to_offsets(spans.counts)]
            )
            yield to_list_array(
                tokens_per_text,
                self._ids[concat_ranges(cache_offsets[cache_indices], lengths)],
            )

    def _learn(self, words: list[bytes]) -> None:
        is_alpha = np.array(
            [word.decode(errors="replace").isalpha() for word in words], bool
        )
        masks_by_encoder = {
            self._encode_letters: is_alpha,
            self._encode_together: ~is_alpha,
        }
        encoded_chunks = [(self._lengths[:0], self._ids[:0])]
        for encode, mask in masks_by_encoder.items():
            selected_words = compress(words, mask.tolist())
            while chunk := list(islice(selected_words, _WORDS_PER_CALL)):
                encoded_chunks.append(encode(chunk))
        lengths, token_ids = map(np.concatenate, zip(*encoded_chunks))
        inverse_order = np.argsort(np.argsort(~is_alpha, kind="stable"))
        self._ids = np.append(
            self._ids,
            token_ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[inverse_order], lengths[inverse_order]
                )
            ],
        )
        self._lengths = np.append(self._lengths, lengths[inverse_order])

    def _encode_letters(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words, with no separator if each has exactly one end-of-word token."""
        if not self._ends_word.any():
            return self._encode_together(words)
        token_ids = self._encode_each([b" ".join(words)]).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[token_ids])
        if len(word_ends) != len(words):
            return self._encode_together(words)
        return np.diff(word_ends, prepend=-1), token_ids

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, or individually if the separator id occurs inside a word."""
        token_ids = self._encode_each(
            [_SEPARATOR.join([*words, b""])]
        ).values.to_numpy()
        word_ends = (
            np.flatnonzero(token_ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(word_ends) == len(words):
            return np.diff(word_ends, prepend=-1) - 1, np.delete(token_ids, word_ends)
        ids_per_word = self._encode_each(words)
        return np.diff(ids_per_word.offsets.to_numpy()), ids_per_word.values.to_numpy()


def _normalise_words(texts: TextBatch) -> tuple[TextBatch, Spans]:
    """Lowercase leading capitals and split off trailing commas and periods to reduce cardinality.

    Both apply only next to a lowercase ASCII letter, so accents and special tokens are unaffected.
    """
    (starts, ends, _), data, is_lower = (
        texts.words(),
        texts.data.copy(),
        texts.between("a", "z"),
    )
    data[starts[texts.between("A", "Z")[starts] & is_lower[starts + 1]]] += ord(
        "a"
    ) - ord("A")
    punctuated_words = np.flatnonzero(texts.among(",.")[ends - 1] & is_lower[ends - 2])
    punct_offsets = ends[punctuated_words] - 1
    starts = np.insert(starts, punctuated_words + 1, punct_offsets)
    ends = np.insert(ends, punctuated_words, punct_offsets)
    word_counts = np.diff(np.searchsorted(starts, texts.bounds))
    return TextBatch(data, texts.bounds), Spans(starts, ends, word_counts)
