import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_plan_is_distributed,
    start_spark,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_spark()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, awkward_dir, empty_dir
) -> Iterator[dict[Callable, list[Future]]]:
    """Map each selected ``query`` to futures that compare it with the reference SQL in the module's ``STATEMENTS``.

    Each query runs on the sample, edge-case and empty tables. Small jobs spend most of their time waiting, so they
    run concurrently. Content keys of ``FINGERPRINTED`` queries are excluded because SQL cannot reproduce them.
    """

    def assert_matches_reference(
        query: Callable[[SparkSession, str], DataFrame], input_dir: str
    ) -> None:
        result_df = query(spark, input_dir)
        assert_plan_is_distributed(result_df)
        if query in request.module.FINGERPRINTED:
            assert result_df.filter("file_content_key IS NULL").isEmpty()
            result_df = result_df.drop("file_content_key")
        assert_matches_sql(result_df, request.module.STATEMENTS[query], input_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [
        item.callspec.params["query"]
        for item in selected_tests
        if "query" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        input_dirs = [data_dir, awkward_dir, empty_dir]
        yield {
            query: [
                pool.submit(assert_matches_reference, query, input_dir)
                for input_dir in input_dirs
            ]
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale inputs."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, original_threshold)
