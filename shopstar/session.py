"""Session settings and the shared working folder.

Jobs that stage data or write a warehouse need a folder every executor can
reach. It is taken from the session's `spark.checkpoint.dir`, the shared
folder a cluster names for checkpoints. Only when that is unset and Spark
runs in local mode does a local temporary folder stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that dates never shift with the
# session time zone, and adaptive execution for runtime coalescing,
# broadcast conversion and skewed-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopstar", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates are UTC calendar days)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for staging data, from `spark.checkpoint.dir`."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="shopstar-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/shopstar/{purpose}-{uuid.uuid4().hex[:12]}"


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions as concurrent jobs; return their results.

    Each action is submitted from its own thread, so Spark schedules the
    jobs side by side and small jobs share the cores instead of queueing.
    The first failure is raised after all actions end.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
