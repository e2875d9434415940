import pytest
from pyspark.sql import DataFrame

from widthwise.llm.bpe import Tokenizer
from widthwise.llm.tables import read_table


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir) -> DataFrame:
    return read_table(spark, sample_dir, "documents")
