"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import session_settings
from gridlens.storage.files import StoragePath

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Read tasks cannot split a row group, and an uncapped one could hold millions of narrow rows.
ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "250000"}

_scopes: ContextVar[tuple[list[Callable], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and
    deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="gridlens-")
        StoragePath(spark, shared_dir).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/gridlens/{prefix}-{uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, requested_dir: str | None, prefix: str
) -> str:
    """Return the requested output directory, defaulting to a new shared path."""
    output_dir = requested_dir or new_shared_path(spark, prefix)
    log.info("%s: %s", prefix, output_dir)
    return output_dir


def new_scratch_path(
    spark: SparkSession,
    prefix: str,
    outlive_scope: bool = False,
    parts: str | None = None,
) -> str:
    """Return a new path that is deleted when the enclosing ``scratch_scope`` exits.

    With ``outlive_scope``, the parent scope deletes it instead. If there is no such scope, it is
    deleted on application exit. ``parts`` is a pattern for subdirectories that will hold many
    files, which the scope deletes in parallel.
    """
    scratch_dir = new_shared_path(spark, prefix)
    scopes = _scopes.get()[:-1] if outlive_scope else _scopes.get()
    parent = StoragePath(spark, scratch_dir)
    parent.make_folder()
    if scopes:
        scopes[-1].append(partial(parent.remove, parts and f"files/{parts}"))
    else:
        parent.remove_at_exit()
    return f"{scratch_dir}/files"


def materialize(
    df: DataFrame, outlive_scope: bool = False, rows_per_file: int | None = None
) -> DataFrame:
    """Write a DataFrame to a path from ``new_scratch_path`` and read it back.

    The copy is computed once, survives executor loss, and gives readers column pruning and accurate
    size statistics. Upstream shuffle files are released as soon as it is written.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch", outlive_scope)
    file_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**ROW_GROUP_OPTIONS, **file_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    cleanup_callbacks: list[Callable] = []
    token = _scopes.set((*_scopes.get(), cleanup_callbacks))
    try:
        yield
    finally:
        _scopes.reset(token)
        for cleanup in cleanup_callbacks:
            cleanup()


def releasing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its small result and delete its large intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope():
            return materialize(job(*args, **kwargs), outlive_scope=True)

    return wrapper
