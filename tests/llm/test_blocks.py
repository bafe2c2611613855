"""Test that rows round-trip through blocks of any size and are returned in origin order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import models
from tests.llm.corpora import as_texts
from tidegate.llm.arrays import owners
from tidegate.llm.blocks import PartitionBlocks, pack_blocks


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 150), min_size=3, max_size=3), min_size=1, max_size=5
    )
)
def test_rows_reach_target_partition_for_any_block_size(block_sizes):
    rng, sent, tables = np.random.default_rng(0), [], []
    for origin, partition_ids in enumerate(map(owners, np.array(block_sizes))):
        n_rows = len(partition_ids)
        columns = (
            rng.integers(-(2**63), 2**63, n_rows),
            rng.integers(0, 300, n_rows),
            partition_ids * 0,
        )
        tables += [
            pack_blocks("wanted", origin, partition_ids, *columns),
            pack_blocks("other", origin, partition_ids, partition_ids),
        ]
        sent += zip(partition_ids, [origin] * n_rows, *columns)
    blocks = pa.concat_tables(reversed(tables))
    for partition_id in range(3):
        partition_blocks = PartitionBlocks(
            partition_id, blocks.filter(pc.equal(blocks["part"], partition_id))
        )
        received = list(
            zip(partition_blocks.origins("wanted"), *partition_blocks.rows("wanted", 3))
        )
        assert received == [row[1:] for row in sent if row[0] == partition_id]


@settings(deadline=None)
@given(st.lists(st.text("aé\x00 \t\n", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    batch = as_texts(strings)
    words = [word for text in strings for word in models.words(text)]
    hashes = batch.hashes(batch.words()).tolist()
    assert batch.words().counts.tolist() == [
        len(models.words(text)) for text in strings
    ]
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words, strict=True)))
    )
