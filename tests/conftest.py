from __future__ import annotations

import os
import re
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest

from barriolens.session import build_session
from barriolens.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Disable partition coalescing and broadcast joins so that small inputs run like large ones.
MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow|\bpercentile\("
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Thousands of tiny queries run faster in a small fixed heap and without checksum files.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-Xms2g -Xmn512m -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder with the sample tables to run this test."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(seed=1), []),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request, spark):
    """Parametrize a test over the sample, edge-case and empty datasets.

    The edge-case dataset also runs with many tasks, a daylight saving time zone and physical plan checks.
    """
    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(
                settings(
                    spark,
                    MANY_TASKS_SETTINGS
                    | {"spark.sql.session.timeZone": "America/Chicago"},
                )
            )
            stack.enter_context(scalable_plans_only(spark))
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda values: stack.enter_context(settings(spark, values))


@pytest.fixture
def many_tasks(configure):
    configure(MANY_TASKS_SETTINGS)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_values.items()):
            spark.conf.set(name, value)


@contextmanager
def scalable_plans_only(spark):
    """Fail if a checkpointed, published or collected DataFrame has an unscalable operator in its physical plan."""

    def add_plan_check(cls, method, get_dfs):
        original = getattr(cls, method)

        def wrapper(*args, **kwargs):
            for df in get_dfs(*args):
                assert not UNSCALABLE_PLAN_PATTERN.findall(
                    df._jdf.queryExecution().executedPlan().toString()
                )
            return original(*args, **kwargs)

        patch.setattr(cls, method, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        for method in ("checkpoint", "collect"):
            add_plan_check(type(spark.range(0)), method, lambda df: [df])
        add_plan_check(
            Warehouse,
            "publish",
            lambda _, *outputs: [output.rows for output in outputs],
        )
        yield
