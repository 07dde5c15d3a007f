"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "words position start size score label row document spans offset count seed".split()
)


def generate_words(
    seed: int, n_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a long word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with multiple partitions."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    table = pa.table(
        {
            "doc_id": ids,
            "text": pa.array([doc_text for _, doc_text in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3)


# The canonical text for each document id in :func:`make_edge_case_documents`.
EDGE_CASE_TEXTS = {
    -(2**63): text(1, 30),
    -1: "",
    0: None,
    1: " \t\n\v\f\r",
    2: text(1, 30),
    3: "one",
    4: "Ünï\0code\N{NO-BREAK SPACE}spaced \N{KELVIN SIGN} 😀 ",
    5: text(5, 120_000),
    6: "x" * 100_000,
    7: "same " * 3_000,
    8: text(8, 25),
    9: "zz " + text(9, 25),
    2**63 - 1: text(1, 30),
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from :data:`EDGE_CASE_TEXTS`.

    Also includes a duplicate row, a duplicate id, a null id and conflicting column names.
    """
    extra_rows = [
        (8, EDGE_CASE_TEXTS[8]),
        (9, "a lesser text"),
        (9, None),
        (None, text(10, 30)),
    ]
    conflicting_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return documents(spark, [*EDGE_CASE_TEXTS.items(), *extra_rows]).withColumns(
        conflicting_cols
    )


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
