import pytest

from loadwright.session import temporary_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_corpus(sample_hub) -> str:
    return sample_hub
