import os
import tempfile

import pytest


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark):
    """Operators cut lineage with checkpoints, which need a folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-llm-"))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up rows with odd ones among them, and a column that clashes with names the operators use."""
    rows = [
        (1, "The cat sat on the mat."), (2, None), (3, ""), (4, "  two  spaces\n\nand lines \t"), (5, "The cat sat on the mat."),
        (6, "é漢😀 ▁ <|endoftext|> don't x"), (7, "word " * 3000), (None, "no id"), (8, "1234 !!"),
    ]
    return spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, ids string")
