"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgelake.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """row key score predicted set_id label shard slot size count position topic n_tokens window text_hash block
    paragraph probability lang_pred part group target weight""".split()

LONG_TEXT = " ".join(f"w{n * n % 50_021}" for n in range(250_000))

EDGE_CASE_ROWS = [
    (900, None, "en", "a"),
    (901, "", None, "a"),
    (902, " \t\r\n", "en", None),
    (None, "a text that has no id at all", "en", "b"),
    (904, "the very same row comes twice here", "de", "b"),
    (904, "the very same row comes twice here", "de", "b"),
    (905, "one id", "de", "a"),
    (905, "with two different texts", "fr", "a"),
    (906, "Ünï 漢字 🚀 x  y \x00 <|endoftext|> it's 1,5 €", "fr", "b"),
    (907, "z" * 70_000, "en", "a"),
    (908, LONG_TEXT, "en", "a"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def generate_text(
    rng: random.Random,
    num_words: int,
    alphabet: str = "abcdefghij",
    vocab_size: int = 3000,
) -> str:
    """Generate random text over ``alphabet`` with Zipf-like word frequencies."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(alphabet[int(digit)] for digit in str(rank * 7)) for rank in ranks
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
