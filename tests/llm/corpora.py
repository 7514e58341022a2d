"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.relational import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "\x00 nul",
    "Ünï ÇODE İ ß",
    "a\u00a0b\u2003c\x1fd",
    "漢字 😀 ▁",
    " edge ",
]
# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = [
    "n",
    "a",
    "node",
    "start",
    "words",
    "score",
    "kept",
    "n_words",
    "n_removed",
    "carried",
    "row",
    "copies",
    "seed",
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence[int | None] = ()
) -> DataFrame:
    """Build a three-partition documents DataFrame with conflicting columns. Ids default to each text's index."""
    texts = list(texts)
    df = create_local_df(
        spark,
        list(zip(ids or range(len(texts)), texts)),
        {"doc_id": "bigint", "text": "string"},
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def generate_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
