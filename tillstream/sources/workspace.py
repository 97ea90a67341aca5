"""Work folders on the shared storage that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local_mode
from tillstream.sources.files import join_path, create_temp_folder, remove_owned_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created so far by the current step of a `MaterializationChain`.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = join_path(
        get_shared_folder(spark), "tillstream", f"{label}-{uuid.uuid4().hex}"
    )
    create_temp_folder(spark, folder)
    _step_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    The result has no lineage, survives executor loss and has a known size.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, label))


class MaterializationChain:
    """Materializes steps that each depend only on the previous result, keeping just the latest on disk."""

    def __init__(self) -> None:
        self._newest: list[str] = []

    def advance(self, step: Callable[[], DataFrame], label: str) -> DataFrame:
        """Materialize the result of `step`, then delete its intermediate scratch tables and the previous result."""
        created_folders: list[str] = []
        token = _step_folders.set(created_folders)
        try:
            df = step()
        finally:
            _step_folders.reset(token)
        folder = create_scratch_folder(df.sparkSession, label)
        result = _write_and_read_back(df, folder)
        for stale_folder in (*created_folders, *self._newest):
            remove_owned_folder(df.sparkSession, stale_folder)
        self._newest = [folder]
        return result


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillstream-")
