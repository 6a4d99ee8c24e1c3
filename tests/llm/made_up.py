"""Synthetic test data: random text, near duplicates and edge-case rows."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two   WORDS\n",
    "İstanbul ǅ ẞ no break space \x00 \x1c \x85",
    "😀 日本語のテキスト ▁mark <s> </s> <unk> <0x41> �",
    "again " * 300,
    "x" * 5_000,
    "123 456 !!! ###",
]

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "row document variant words position count score features label fingerprint ids paths cut"
    " n_words start end bucket prediction probability matches kept"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that rarely repeat within a text or across seeds."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(n_words))


def mutate_text(text: str, interval: int, seed: int = 0) -> str:
    """Replace, delete or insert one word every ``interval`` words."""
    rng, words = random.Random(seed), text.split()
    for i in range(interval - 1, len(words), interval):
        words[i] = rng.choice(["changed", "", f"{words[i]} added"])
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1_000) -> list[tuple]:
    """Return each edge-case text twice, a very long text, duplicate rows and ids, and null ids."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(-1, 30_000)],
            start=first_id,
        )
    )
    duplicate_row_id = first_id + 100
    shared_id = first_id + 101
    rows += [(duplicate_row_id, generate_text(-2, 60))] * 3 + [
        (shared_id, generate_text(-3, 60)),
        (shared_id, generate_text(-4, 60)),
    ]
    return [
        *rows,
        (None, generate_text(-5, 60)),
        (None, generate_text(-2, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame of ``doc_id``, ``text`` and columns with conflicting names."""
    extra_schema = "".join(f", {name} string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    return create_df(
        spark, f"doc_id long, text string{extra_schema}", padded_rows
    ).repartition(partitions)


def table(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
