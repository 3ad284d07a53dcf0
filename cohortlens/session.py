"""Spark session settings suited to the cohort jobs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every cohort job relies on: wall-clock times in UTC; adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions at run time; and the
# RocksDB state store, which keeps streaming de-duplication and aggregation state on local disk
# (checkpointed to the shared folder) instead of in executor memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlens", conf: dict | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` applied, plus any ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it. On a cluster it must be set: a folder
    only one machine can see would lose work when executors move. A ``local[...]`` session, whose
    executors all live in this one process, gets a fresh folder of its own when it is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="cohortlens-checkpoints-"))
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session has none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that ``path`` names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in storage.listStatus(place)]


# Folders whose files get their names at the same time.
PUBLISHERS = 8


def publish_files(spark: SparkSession, staged: str, folder: str) -> None:
    """Gives files that Spark wrote by partition the names of their partitions.

    Below ``staged``, a folder this run wrote, each folder ``<column>=<name>`` that holds one file becomes the
    file ``<name>`` in ``folder``, in the same subfolders. A file of that name is replaced in one step. Only
    names pass through the driver, a few for each report.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = hadoop.Path(staged)
    storage = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = storage.makeQualified(source)
    context = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE

    def files_in(place) -> Iterator:
        for entry in storage.listStatus(place):
            if entry.isDirectory():
                yield from files_in(entry.getPath())
            else:
                yield entry.getPath()

    def publish(part) -> None:
        made = set()
        for path in files_in(part):
            place, _, file = path.toString()[len(source.toString()) :].strip("/").rpartition("/")
            if not place or file.startswith(("_", ".")):
                continue
            parents, name = place.rpartition("/")[::2]
            target = f"{folder.rstrip('/')}/{parents}".rstrip("/")
            if target not in made:
                storage.mkdirs(hadoop.Path(target))
                made.add(target)
            named = storage.makeQualified(hadoop.Path(target, name.partition("=")[2]))
            # A plain rename is much cheaper than one that may overwrite.
            if storage.exists(named) or not storage.rename(path, named):
                context.rename(path, named, overwrite)

    parts = [entry.getPath() for entry in storage.listStatus(source) if entry.isDirectory()]
    with ThreadPoolExecutor(PUBLISHERS) as pool:
        for _ in pool.map(publish, parts):
            pass
    storage.delete(source, True)
