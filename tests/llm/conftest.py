"""The folder of tokenizer files, and a small table of odd documents."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    # Texts made up for the tests: nulls, empty ones, odd spaces, repeats, a long one, and clashing column names.
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "  \t\n ", "one", "Two words", passage, passage.upper(), f"before it {passage} after it", passage,
             "a\x0bb\x0cc  d\r\ne ", "x " * 30, "tail ▁▁ of  text ", f"{passage} changed", "é日本 語 <|endoftext|> <s>", "long " * 30_000]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id at all", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id long, n long")


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs):
    return spark.createDataFrame([], odd_docs.schema)
