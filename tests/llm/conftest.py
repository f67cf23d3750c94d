"""Small made-up documents with nulls, repeats, ties, an empty text and a very long one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

DOC_SCHEMA = "doc_id long, text string, lang string, shard string, _size string, threshold string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdelnorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents whose extra columns have names that operators use themselves."""
    long = words(1, 30_000)
    texts = [(1, words(2, 120)), (2, words(2, 120)), (3, words(2, 118) + " other end"), (4, ""), (5, None), (6, "One two"),
             (7, "one  TWO"), (8, long), (9, words(3, 300)), (9, words(3, 300)), (None, words(4, 50)), (10, " \n\t ")]
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, "x", "y", "z") for i, t in texts], DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where(F.lit(False))
