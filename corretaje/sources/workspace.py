"""Shared storage for intermediate tables, so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from corretaje.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_ID = uuid4().hex[:12]

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to Spark's warehouse directory if all executors can access it."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get(_WAREHOUSE_SETTING)
    if Folder(
        spark, warehouse_dir
    ).is_local and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{warehouse_dir} is on this machine only; set {CHECKPOINT_SETTING} to a shared folder"
        )
    return warehouse_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage. Its contents are deleted when the application exits."""
    app_dir = Folder(
        spark,
        f"{_get_shared_root(spark).rstrip('/')}/corretaje-{spark.sparkContext.applicationId}-{_RUN_ID}",
    )
    app_dir.make_until_exit()
    return f"{app_dir.path}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables that `materialize` writes in this block on exit, so that a stream does not accumulate them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a temporary Parquet table and return a DataFrame that reads it.

    Unlike a checkpoint, the table supports column and partition pruning and gives Spark accurate size statistics.
    It is deleted when the application exits, or at the end of the enclosing `short_lived_tables` block.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    if stack := _cleanup_stack.get():
        stack.callback(Folder(spark, path).remove)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def materialize_step(df: DataFrame) -> DataFrame:
    """Run `materialize` with shuffle cleanup enabled, so Spark deletes the step's shuffle files once it is written.

    A job with many large steps then needs only enough local disk for its largest step, not for all of them combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete the intermediate tables it created."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as stack:
            token = _cleanup_stack.set(stack)
            try:
                df = build(*args, **kwargs)
            finally:
                _cleanup_stack.reset(token)
            return materialize_step(df)

    return wrapper
