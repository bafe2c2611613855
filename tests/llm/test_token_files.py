"""Test that token files round-trip the tokenizer's exact IDs in document order."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset
from tidegate.llm import pfor
from tidegate.llm.queries import TOKENIZER_FILE
from tidegate.llm.token_files import read_documents, read_range, write_tokens
from tidegate.llm.tokenizing import WordEncoder


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None)
@given(st.integers(0, 1500), st.integers(0, 32), st.integers(1, 100), st.randoms())
def test_pfor_round_trips_any_segment_range(size, bits, percentile, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    ids = np_rng.integers(0, 2**bits, size)
    ids = np.where(np_rng.random(size) < 0.05, np_rng.integers(0, 2**32, size), ids)
    segment = pfor.encode(ids, percentile)
    start, stop = sorted(rng.randint(0, size + 9) for _ in range(2))
    assert pfor.decode(segment).tolist() == ids.tolist()
    assert pfor.decode(segment, start, stop).tolist() == ids[start:stop].tolist()


def test_outliers_and_large_minimum_do_not_increase_block_bit_width():
    ids = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 16
    ids[[3, 77]] = 2**31
    (entry,) = np.frombuffer(pfor.encode(ids), pfor.INDEX_DTYPE, 1, 4)
    assert (entry["minimum"], entry["width"], entry["exceptions"]) == (1_000_000, 4, 2)


def test_word_encoder_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = WordEncoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*" \n\x01\x1c.,Jj\u030c", "́", "Σ", "'s", "<|endoftext|>", "ab"]
    )

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        (actual,) = encoder.encode(
            pa.chunked_array([[text.encode() for text in texts]])
        )
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert actual.to_pylist() == [encoding.ids for encoding in expected]

    assert_encodings_match()


@pytest.mark.concurrent
@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_round_trip_with_edge_case_rows(spark, new_folder, name):
    rng = random.Random(8)
    path = str(new_folder() / "tokens")
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randint(1, 300))) for doc_id in range(60)
    ]
    options = {"word_by_word": name == TOKENIZER_FILE, "end_id": 2**32 - 1}
    write_tokens(documents(spark, rows), path, get_tokenizer_path(name), **options)

    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    stored_rows = read_documents(spark, path).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2**32 - 1])
        for doc_id, text in rows
    )
    sort_keys = [
        float("inf") if row.doc_id is None else row.doc_id for row in stored_rows
    ]
    assert sort_keys == sorted(sort_keys)
    all_token_ids = []
    for row in stored_rows:
        checksum = zlib.crc32(np.array(row.ids, "<u4"))
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            len(all_token_ids),
            len(row.ids),
            checksum,
        )
        all_token_ids += row.ids
    chunks = read_range(spark, path, 777, 20_000).orderBy("start").collect()
    assert [token_id for chunk in chunks for token_id in chunk.ids] == all_token_ids[
        777:20_000
    ]


@pytest.mark.concurrent
def test_write_tokens_handles_empty_input_and_rejects_overwrite(spark, new_folder):
    path = str(new_folder() / "tokens")
    write_tokens(documents(spark, []), path, get_tokenizer_path(), 1)
    assert (
        read_documents(spark, path).collect()
        == read_range(spark, path, 0, 9).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), path, get_tokenizer_path(), 1)
