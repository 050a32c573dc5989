"""Small test corpora. All words, names, addresses and numbers are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from repeatlens.llm.support.words import UNICODE_SPACES
from repeatlens.operators.bounded import create_local_dataframe

SYLLABLES = "ka lo mi ne ru sa té vo zü pi da ge".split()
COMMON_WORDS = "the of and to in is".split()
CONFLICTING_COLUMNS = (
    "key digest kept piece _pieces row change copy row_name spans score predicted label shard count pool n_tokens "
    "token_ids decoded fingerprint host path rule verdict outcome tokens point rank query_id with.dot"
).split()

# Characters that tokenizers are most likely to handle differently, and a strategy that builds texts from them.
EDGE_CASE_CHARS = (
    "ab eEé'stll12.,!\n\t\r\x00\x0b\x1c\x1f中🙂Σİ\N{COMBINING ACUTE ACCENT}"
    + UNICODE_SPACES
)
edge_case_texts = st.lists(
    st.sampled_from([*EDGE_CASE_CHARS, "  ", " the"]), max_size=40
).map("".join)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate deterministic synthetic text from a seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        return word + rng.choices(["", ",", "."], [16, 1, 2])[0]

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return typical documents plus nulls, blanks, duplicate rows and IDs, a very long text and a very long word."""
    return [
        *((doc_id, generate_text(doc_id)) for doc_id in range(20, 50)),
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "One"),
        (5, "Ünï çödé 中文 🙂 don't <|endoftext|> nul\x00byte"),
        (6, generate_text(6, 60_000)),
        (7, "ab" * 3_000),
        (8, generate_text(8)),
        (8, generate_text(8)),
        (9, generate_text(9)),
        (9, generate_text(10)),
        (-3, generate_text(20)),
        (None, generate_text(21)),
        (None, generate_text(11)),
        (None, generate_text(11)),
        (None, None),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    return create_local_dataframe(spark, rows, DataType.fromDDL(schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.select(
        "*",
        *(
            lit("theirs").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
