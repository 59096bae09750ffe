import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and blank texts, ties, a repeated row, a very long text, and columns with clashing names."""
    sentence = "the quick brown fox jumps over the lazy dog and runs away. "
    rows = [
        (5, sentence * 3), (3, sentence * 3), (4, None), (6, ""), (7, " "), (8, "\n\t "), (9, "a  b\nc"), (9, "a  b\nc"),
        (None, "no id"), (None, None), (10, "Ünïcode 日本語 😀 <|endoftext|> don't stop"), (11, sentence * 3000), (12, "one two"),
    ]
    rows = [(i, t, "en" if k % 2 else None, k, k) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, content int, length int").repartition(3)
