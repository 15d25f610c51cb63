"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import llm
from tests.support import make_df, read_rows

Texts = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "doc count start end text_1 extra_2 rank _slice spans hits kind unit kept shard score a.b`c".split()


def generate_prose(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "su", "ta", "vö", "xi", "ry", "pu"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def edge_case_texts() -> Texts:
    """Return null, empty, blank and very long texts, unusual characters, null and duplicate IDs, and duplicate rows."""
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c "),
        (1003, "one"),
        (1004, "  ÀB İ x 😀 \x00 ß y\x1f <|endoftext|>\n\n\n it's  \n"),
        (1005, generate_prose(1005, 40_000)),
        (1006, generate_prose(1006, 90)),
        (1006, generate_prose(1006, 90)),
        (1007, generate_prose(1007, 70)),
        (1007, generate_prose(1008, 70)),
        (None, generate_prose(1009, 60)),
        (None, generate_prose(1007, 70)),
        (None, None),
        (2**63 - 1, "z" * 3000),
    ]


def documents(texts: Texts) -> DataFrame:
    """Build a documents DataFrame with extra columns, including an all-null column and a map column."""
    conflicting_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    edge_case_cols = [
        F.lit(None).cast("string").alias("lang"),
        F.create_map(F.lit("k"), F.lit(1)).alias("tags"),
    ]
    return make_df("doc_id bigint, text string", *texts).select(
        "*", *conflicting_cols, *edge_case_cols
    )


def load_sample_texts(corpus_dir: str) -> Texts:
    return [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]


def run_reference_query(query_name: str, **tables: DataFrame) -> list[tuple]:
    """Run the library's named reference SQL query in DuckDB and return its rows."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(
        Path(llm.__file__).with_name("sql").joinpath(f"{query_name}.sql").read_text()
    ).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
