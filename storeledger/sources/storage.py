"""Where jobs keep their tables, checkpoints and quarantine.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; every executor and a restarted driver can reach it,
unlike a machine-local temporary folder. The setting is read from the
session. Only when it is unset (a laptop or a test) does the library choose a
folder itself and register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)
_CONF = "spark.checkpoint.dir"
# Version of the on-disk layout of job tables and stream checkpoints; a new
# layout starts from fresh folders instead of reading incompatible state.
STATE_LAYOUT = "state-v3"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing."""
    folder = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF} to a folder on shared storage; jobs keep tables and "
                "stream checkpoints there"
            )
        folder = tempfile.mkdtemp(prefix="storeledger-")
        _log.warning("%s is unset; using local folder %s (local mode only)", _CONF, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over the tables in ``source``.

    The same job over the same source always maps to the same folder, which
    is what makes reruns overwrite and restarts resume.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "storeledger", STATE_LAYOUT, job, tag)
