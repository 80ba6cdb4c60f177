"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi nu pe ra si to vé wü ба 語".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "😀 e\u0301\x00\ufeff\u00a0\u2028 İß",
    "a" * 300,
    "echo " * 200,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which repeated n-grams are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to ``texts``, then append edge-case texts, a duplicate row and a row with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, generate_text(-1, 40))]


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    *extra_cols: str,
    names=("doc_id", "text"),
) -> DataFrame:
    """Build a two-partition DataFrame of (id, text) rows, adding string ``extra_cols`` to test name collisions."""
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    columns += [pa.array(["extra"] * len(rows), pa.string())] * len(extra_cols)
    return spark.createDataFrame(
        pa.table(columns, names=[*names, *extra_cols])
    ).repartition(2)


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))
