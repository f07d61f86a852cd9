"""Shared fixtures: a local Spark session, test data and factories for small inputs."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from graphlake.operators import blocks, bloom, frames, joins, key_sets, traversal
from graphlake.session import build_session
from graphlake.sources.tables import Archive
from graphlake.storage import scratch
from graphlake.storage.output import OutputFolder
from tests.awkward_archive import EdgeCaseArchive
from tests.builders import make_arrow_table, write_tables

# Disable automatic broadcasts and AQE coalescing so Spark plans small inputs like large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseArchive(seed=1).tables()
    )


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: no broadcasts, many partitions and blocks, salted keys."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(key_sets, "MAX_PUSHED_KEYS", 2)
    monkeypatch.setattr(frames, "SMALLEST_SPLIT_BYTES", 1)
    monkeypatch.setattr(bloom, "MIN_FILTERED_BYTES", 0)
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", 20)
    monkeypatch.setattr(traversal, "SMALL_FRONTIER_ROWS", 0)
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture
def scratch_sizes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the size in bytes of each scratch table written, even if it is later dropped."""
    sizes, original_write = [], scratch._write

    def write_and_record_size(*args):
        result, path = original_write(*args)
        part_files = Path(path.removeprefix("file:")).rglob("part-*")
        sizes.append(sum(part_file.stat().st_size for part_file in part_files))
        return result, path

    monkeypatch.setattr(scratch, "_write", write_and_record_size)
    return sizes


@pytest.fixture
def scans_of(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], int]:
    """Return a function that counts the writes so far whose input paths contain a substring."""
    input_paths = []
    original_init = DataFrameWriter.__init__

    def init_and_record_inputs(writer: DataFrameWriter, df: DataFrame) -> None:
        input_paths.append(" ".join(df.inputFiles()))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_record_inputs)
    return lambda substring: sum(substring in paths for paths in input_paths)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a flat schema."""
    return lambda rows, schema: spark.createDataFrame(make_arrow_table(rows, schema))


@pytest.fixture
def data_dir(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes a data directory from ``table=rows``. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data{next(counter)}", tables)


@pytest.fixture
def archive(
    spark: SparkSession, data_dir: Callable[..., str]
) -> Callable[..., Archive]:
    """Return a factory that builds an archive from ``table=rows``. Omitted tables are empty."""
    return lambda **tables: Archive.from_parquet(spark, data_dir(**tables))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder.claim(spark, str(tmp_path / "output"), "test")
