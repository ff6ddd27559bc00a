"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.sources.workspace import create_small_dataframe

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "?! ... 42",
    "Tabs\tand\x0bform\x0cfeeds\r\nand\x00nul\x1cand\x85next line  ",
    "İstanbul STRASSE Straße Kelvin Été \U0001f600 中文 é",
    "it's they're  <|endoftext|> 'll  \n \n  a1b2 ",
    "w" * 30_000,
    "again " * 3_000,
    "tick tock " * 500,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score features label verdict found digest shard part sender doc cleaned dropped rank checksum node other group"
    " block band sketch class_id n_rows piece length start offset sequence_id n_words matches lowered sequence"
    " licenses id cell bucket copy row order"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with an extra column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents(first_id: int = 10_000) -> list[Document]:
    """Return `EDGE_CASE_TEXTS` as documents with sequential IDs."""
    return list(enumerate(EDGE_CASE_TEXTS, start=first_id))


def generate_vocabulary(
    syllables: str = "ba ke mi no pu ra se ti vo zu lé gö",
) -> list[str]:
    """Generate all words made of one to three of the given syllables."""
    return [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(syllables.split(), repeat=size)
    ]


def sample_words(
    rng: random.Random,
    n_words: int,
    vocabulary: Sequence[str] = tuple(generate_vocabulary()),
) -> list[str]:
    """Sample `n_words` words from the vocabulary with replacement."""
    return rng.choices(vocabulary, k=n_words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
