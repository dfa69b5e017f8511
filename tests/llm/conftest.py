"""Small document tables that the tests build, with nulls, repeats, ties and clashing column names."""

from __future__ import annotations

import os

import pytest
from made_up import SCHEMA, words
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text) with copies, near copies, shared passages, junk, nulls and a very long text."""
    base, passage = words(1, 120), words(2, 60)
    return [
        (1, base),
        (2, base.upper()),
        (3, base),
        (4, base + " one more"),
        (5, None),
        (6, ""),
        (7, "   \n\t "),
        (8, "three short words"),
        (9, "Three SHORT words"),
        (10, words(3, 50) + " " + passage),
        (11, passage + "\n" + words(4, 50)),
        (12, "repeat me " * 40),
        (13, "été 日本  double  spaces\n\nand lines " + words(5, 30)),
        (14, words(6, 30_000)),
        (15, "x" * 5_000),
        (None, words(7, 25)),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows as a documents table in several partitions."""
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in odd_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(odd_documents):
    """The same documents with extra columns named like those that the operators make."""
    from pyspark.sql import functions as F

    names = ["row", "row_key", "n_words", "kept_text", "others", "starts", "quality", "words", "node", "fingerprint"]
    return odd_documents.select("*", *(F.lit(1).alias(n) for n in names))


@pytest.fixture(scope="session")
def library(tokenizers):
    """Token ids of a text by the tokenizers library."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
