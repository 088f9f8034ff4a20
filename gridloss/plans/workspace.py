"""Where jobs that write tables put them.

Writes go under a work area on shared storage.  The area is the session setting
``spark.gridloss.work.dir`` when given, else the session's checkpoint folder
(``spark.checkpoint.dir``).  Only a local-mode session with neither set gets a fresh
local temporary folder, which is then also registered as its checkpoint folder.
Every run takes its own new sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.gridloss.work.dir"


def work_area(spark: SparkSession) -> str:
    """The shared folder for this session's written tables."""
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder for written tables")
    local = tempfile.mkdtemp(prefix="gridloss-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(WORK_DIR_CONF, local)
    return local


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work area for one run of job ``name``."""
    return f"{work_area(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
