import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
