import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shelfrank.plans import named_queries
from shelfrank.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to directories: bundled tables at two scale factors, edge-case tables and empty tables."""
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(test_data_dir / "sf0.001"),
        "small": str(test_data_dir / "sf0.01"),
        "awkward": awkward.write_input_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
        ),
        "empty": awkward.write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def result(
    spark: SparkSession, datasets: dict[str, str]
) -> Callable[[str, str], pd.DataFrame]:
    """Return a function that runs a named query on a dataset and caches the result for the test session."""

    @cache
    def run_query(query: str, dataset: str) -> pd.DataFrame:
        return named_queries()[query](spark, datasets[dataset]).toArrow().to_pandas()

    return run_query
