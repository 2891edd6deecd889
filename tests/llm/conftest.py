import pytest


@pytest.fixture(scope="session")
def table(spark, root):
    return lambda name: spark.read.parquet(f"{root}/{name}.parquet")
