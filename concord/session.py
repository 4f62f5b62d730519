"""Spark session settings and the shared scratch location for lineage cuts.

Adaptive query execution is on so Spark re-plans at runtime: it coalesces
small shuffle partitions, splits skewed join partitions (a hot customer key),
and turns a sort-merge join into a broadcast only when the measured side is
below `spark.sql.autoBroadcastJoinThreshold`. No operator in this package
forces a broadcast of data whose size grows with the input.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Private folders of local sessions without the setting, by application (a running session refuses to change it).
_private_dirs: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "concord", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a fresh private folder, so a cluster job never writes
    lineage cuts to a machine-local disk.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or _private_dirs.get(context.applicationId)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master or ""):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = _private_dirs[context.applicationId] = tempfile.mkdtemp(prefix="concord-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not created)."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
