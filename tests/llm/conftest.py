import pytest
from marquee.llm.corpus import read_table


@pytest.fixture(scope="session")
def documents(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")
