"""Synthetic documents and simple reference implementations for the operator tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key bucket page entry row shard class_id kept score features start end value seed at first "
    "copies words pieces index probability n_bytes text_sha256 margin_0 starts"
).split()


def make_documents(texts: Mapping[int, str | None] | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    records = texts.items() if isinstance(texts, Mapping) else texts
    return with_clashing_columns(table("doc_id long, text string", *records))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def words(count: int, seed: int) -> list[str]:
    """Generate random words, with almost no overlap between seeds."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopé"
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(count)]


def make_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with placeholders prefixed by ``mark``."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
