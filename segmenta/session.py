"""Session settings and the shared work folder.

Jobs write their tables and checkpoints under the folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session; only a local session
without one gets a fresh private folder (as in tests), because a
machine-local folder is wrong on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "segmenta") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Work folder picked per application when the session names none (local sessions only).
_CHOSEN: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` wins; otherwise the SparkContext's checkpoint
    folder, if one was set; otherwise (local sessions only) a fresh private
    folder, chosen once per application so every call returns the same path.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        app = sc.applicationId
        if app not in _CHOSEN:
            current = sc._jsc.sc().getCheckpointDir()
            if current.isDefined():
                _CHOSEN[app] = current.get()
            elif sc.master.startswith("local"):
                _CHOSEN[app] = tempfile.mkdtemp(prefix="segmenta-")
            else:
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = _CHOSEN[app]
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A path for a job's table under the work folder (``unique`` adds a run id)."""
    base = os.path.join(work_dir(spark), "tables")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}" if unique else name)


def _on_file_system(spark: SparkSession, path: str):
    """``path`` and its file system (local, HDFS or object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _on_file_system(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it does not exist."""
    hpath, fs = _on_file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []
