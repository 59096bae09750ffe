"""Where jobs keep the tables, checkpoints and stream state they write.

Everything lives under the session's ``spark.checkpoint.dir``: on a cluster
that is a shared, fault-tolerant folder that every executor can reach, so a
table written there survives the loss of any executor and cuts long lineage.
Only a local-mode session without that setting gets a fresh temporary
folder, and the setting is then recorded on the session.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables and state"
        )
    root = tempfile.mkdtemp(prefix="flightdeck-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's outputs, e.g. ``work_dir(spark, "reports")``."""
    return os.path.join(checkpoint_root(spark), "flightdeck", *parts)
