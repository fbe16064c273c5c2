"""Where jobs put their outputs when the caller gives no location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output location")
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "panelcast", job, uuid.uuid4().hex)


def ship_by_value(*modules) -> None:
    """Send these modules' code with Python tasks, so workers need not have the package installed."""
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def stable(df):
    """Materialise a table reused by several passes into the shared checkpoint folder.

    This cuts the lineage, so a lost executor re-reads the checkpoint instead
    of recomputing ingest and joins.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
