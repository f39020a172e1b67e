"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row row_id row_key note text_key salt _salt digest kept count key rank fingerprint verdict lines cut
              place start length score a.b""".split()

Rows = Iterable[tuple[int | None, str | None]]


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_unique_text(n_words: int, seed: object) -> str:
    """Generate random seven-letter words that are unlikely to appear in text from any other seed."""
    letters = "".join(Random(repr(seed)).choices(ascii_lowercase, k=7 * n_words))
    return " ".join(letters[start : start + 7] for start in range(0, len(letters), 7))


def make_repetitive_text(
    n_words: int,
    seed: int,
    vocabulary: str = "a A b é c# the longer-than-eight-bytes 語",
) -> str:
    """Generate text with mixed whitespace from a small vocabulary, so repeated sequences are common."""
    rng = Random(seed)
    separators = [" ", " ", " ", "\n", "\n", "\t ", "\r\n", "\x0b", "\xa0"]
    return "".join(
        rng.choice(vocabulary.split()) + rng.choice(separators) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\n "),
    (903, "one"),
    (904, "İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \U0001f469\u200d\U0001f52c \x00 nul\xa0byte\x1c"),
    (905, make_unique_text(70, "twin")),
    (905, make_unique_text(70, "twin")),
    (906, make_unique_text(60, "first under this id")),
    (906, make_unique_text(60, "second under this id")),
    (None, make_unique_text(55, "no id")),
    (None, None),
    (-(2**63), "x" * 20_000),
    (2**63 - 1, make_unique_text(150_000, "longer than a slice")),
]


def make_documents_df(
    spark: SparkSession, rows: Rows, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, a null ``source`` and the ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}),
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
