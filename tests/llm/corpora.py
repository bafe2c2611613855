"""Small synthetic test corpora, with text generated from random syllables."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from tidegate.llm.texts import TextBatch

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "si", "to", "vü", "wa", "ze")

# Names that the operators use for intermediate and output columns.
_CLASHING_NAMES = (
    *(
        "id",
        "digest",
        "size",
        "key",
        "label",
        "score",
        "kept",
        "start",
        "count",
        "node",
    ),
    *(
        "lines",
        "matches",
        "taken",
        "epoch",
        "n_words",
        "selected",
        "spans",
        "first",
        "a.b",
    ),
)


def vocabulary(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, split into sentences and lines."""
    words = vocabulary(rng, n_words)
    text = ""
    separator = "\n"
    for word in words:
        text += word if separator in (" ", ", ") else word.capitalize()
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])
        text += separator
    return text.rstrip(" ,.\n") + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = vocabulary(rng, rng.randint(0, 1))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null or duplicate IDs and rows, and null, blank, unusual or long texts."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 150)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\v\f \n"),
        (-2, "one"),
        (-1, "ONE"),
        (1001, duplicate_text),
        (1001, duplicate_text),
        (1002, generate_text(rng, 90)),
        (1002, generate_text(rng, 95)),
        (1003, "İ ΣΑΣ ß é ́ a b   😀 中文 \x00 \x01 x\x01 <|endoftext|> it's #|"),
        (1004, f"{generate_text(rng, 90_000)}\n{shared_passage}"),
        (1005, "x" * 3000),
        (2**62, "again " * 400),
        (None, shared_passage),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in _CLASHING_NAMES}
    return create_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def as_texts(strings: Sequence[str]) -> TextBatch:
    (batch,) = TextBatch.pieces(
        pa.array([text.encode() for text in strings], pa.binary())
    )
    return batch
