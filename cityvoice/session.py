"""Where jobs keep the tables they write.

Jobs that must write (a curated table, an archive, a stream checkpoint) put it
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a local one only where it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cityvoice-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
