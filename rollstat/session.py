"""Spark session defaults and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock formatting and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rollstat", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named in the session but not yet given to the context: adopt it, so
        # Dataset.checkpoint() writes there too.
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rollstat-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint folder; ``fresh`` appends a unique run id."""
    pieces = [checkpoint_root(spark), "rollstat", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    path = "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(pieces))
    if path.startswith("file:"):
        return path
    return path if "://" in path else os.path.abspath(path)


def ship_package(spark: SparkSession) -> None:
    """Make the ``rollstat`` package importable in executor Python workers.

    Python data sources and pandas functions are pickled by reference, so the
    workers import this package.  When it is installed on the cluster nothing
    is needed; otherwise the package is zipped once per application and sent
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_rollstat_shipped", False):
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="rollstat-package-")
    archive = shutil.make_archive(os.path.join(staging, "rollstat"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="rollstat")
    sc.addPyFile(archive)
    sc._rollstat_shipped = True
