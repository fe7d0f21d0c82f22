"""Spark session utilities: configuration, shared storage, concurrent job submission and small report DataFrames."""

from __future__ import annotations

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.filesystem import FileSystem

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark delete its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target lower and upper bounds on the input size per task.
MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 256 << 20

_LIBRARY_ARCHIVE_NAME = "quayside-modules.zip"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("quayside")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``. The clone shares the catalog; the original's config is unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quayside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_token() -> str:
    """Return a short random token that keeps names unique across runs."""
    return uuid.uuid4().hex[:12]


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once, so that Python workers can import it without installing it."""
    if any(
        file.endswith(_LIBRARY_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
    ):
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = (
        f"{get_shared_dir(spark)}/{generate_unique_token()}/{_LIBRARY_ARCHIVE_NAME}"
    )
    fs = FileSystem(spark, archive_path)
    fs.write(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(archive_path))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and truncate the lineage, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def read_json_column(reader: DataFrameReader, texts: DataFrame) -> DataFrame:
    """Parse a string column with the JVM's ``DataFrameReader.json``.

    PySpark's version only accepts in-memory data as an RDD, which would serialize every row through Python.
    """
    spark = texts.sparkSession
    jvm_sql = spark.sparkContext._jvm.org.apache.spark.sql
    # The last step of schema inference uses the config of the thread's active session.
    previous_session = jvm_sql.SparkSession.getActiveSession()
    jvm_sql.SparkSession.setActiveSession(spark._jsparkSession)
    try:
        return DataFrame(
            reader._jreader.json(getattr(texts._jdf, "as")(jvm_sql.Encoders.STRING())),
            spark,
        )
    finally:
        jvm_sql.SparkSession.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def estimate_task_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the task count for an input: one per core, unless that would make tasks too small or too large."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes // MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(input_bytes / MAX_TASK_BYTES))


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, workers: int) -> None:
        super().__init__(max_workers=workers, thread_name_prefix="quayside")
        self._spark = spark

    def submit(self, fn: Callable[..., T], /, *args: Any, **kwargs: Any) -> Future[T]:
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run a few independent actions concurrently, wait for all of them, and return their results in order."""
    with JobPool(spark, max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a driver-side report (one row per table, batch or column) without running a task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
