"""Session helpers and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.chargelens.output.dir"


def build_session(master: str | None = None, app_name: str = "chargelens", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffles coalesce and skewed join
    partitions (one station holds a tenth of the log) are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts.

    Uses ``spark.chargelens.output.dir`` if set, else the folder named by
    ``spark.checkpoint.dir``.  When neither is set, a fresh folder is made
    only for a local master (tests); a cluster must name a shared folder.
    """
    out = spark.conf.get(OUTPUT_DIR_KEY, None)
    if out:
        return out.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/chargelens"
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.chargelens.output.dir) to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="chargelens-")
    spark.conf.set(OUTPUT_DIR_KEY, local)
    return local


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def source_key(data_dir: str) -> str:
    """A short stable key for an input location, so outputs of different inputs never collide."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def output_path(spark: SparkSession, data_dir: str, area: str, *parts: str) -> str:
    """Path of a table published from the input at ``data_dir``: ``<shared>/<area>/<key>/<parts>``."""
    return table_path(spark, area, source_key(data_dir), *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's scratch output."""
    return "/".join([shared_dir(spark), "runs", uuid.uuid4().hex, *parts])


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, resolved as Spark's readers and writers do."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file, not a folder, on the file system that Spark uses for it."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none if it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Make an empty file in one step; fails if it exists already."""
    hpath, fs = _hadoop_path(spark, path)
    fs.create(hpath, False).close()


def remove_run_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder made by ``run_path`` in the same job; other paths are refused."""
    if "/runs/" not in path or not path.startswith(shared_dir(spark)):
        raise ValueError(f"not a run folder of this session: {path}")
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
