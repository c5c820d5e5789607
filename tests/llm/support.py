"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " naïve\u00a0café  𝔘nicode\x1c\u2003ÀB \n",
    "x" * 200_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    row old new identity fingerprint component_id first leaks counts group limits kept n_words spans size words origin
    lot start block weight version offset holder anchor host path rule verdict site payload content message runs lines
""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate a random word sequence unique to the seed, with twenty words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeiouklmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, num_words, 20)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` tuples, adding columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*_CONFLICTING_COLUMNS, "dotted.name"]}
    )


@contextmanager
def without_python_tasks() -> Iterator[list[str]]:
    """Assert that writes in this context, and plans added to the yielded list, use no Python UDFs or keyless joins."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
