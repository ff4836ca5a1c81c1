"""Where jobs write their tables.

Job outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session.  Only a local session with
no such setting gets a private temporary folder (a single machine, as in
tests); on a cluster an unset checkpoint folder is an error rather than a
silent machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="meteolake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_output(spark: SparkSession, job: str) -> str:
    """New output folder for one run of a job: a run neither changes nor removes
    what an earlier one wrote, and tables read from there stay readable."""
    return f"{checkpoint_root(spark)}/meteolake/{job}/{uuid.uuid4().hex}"


def stream_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of a stream over one input folder, the same in every run,
    so that a restart resumes."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/meteolake/{job}/{digest}"
