"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

# Temporary column names that the operators use internally.
TEMP_COLUMN_NAMES = (
    "row_key text_key note found best dropped repeats place draw count row lines tree set block key "
    "place_key _salt _salts _hot_key"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï 😀 çödé\r\nx\0y", "z" * 100_000]


def generate_words(seed, length):
    """Generate a list of random words. Lists from different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(length)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def replace_every_nth_word(words, interval, seed=0):
    """Return a copy of ``words`` with every ``interval``-th word replaced."""
    return [
        f"new{seed}x{n}" if n % interval == interval - 1 else word
        for n, word in enumerate(words)
    ]


def tokenize_text(content):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (content or "").translate(ASCII_LOWERCASE_MAP)
    )


def make_docs_df(spark, texts):
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in TEMP_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df):
    assert result_df.select(*TEMP_COLUMN_NAMES).distinct().collect() == [
        tuple(TEMP_COLUMN_NAMES)
    ]
