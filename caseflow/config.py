"""Domain constants and session-derived locations.

The constants are defaults; every job that uses one takes it as a
parameter as well.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# The free-text form question whose answers join the request details.
INQUIRY_QUESTION = "What is the nature of your inquiry?"

# Date the encampment category was introduced; earlier requests were filed
# under other types.
CUTOVER = dt.datetime(2022, 6, 27)
# The corpus export keeps post rows strictly after this instant, so a row
# created on 26 June after midnight is on both sides.
POST_EXPORT_AFTER = dt.datetime(2022, 6, 26)

# Name of the category the back-fill may assign, and the suffix that finds
# it under any department prefix.
TARGET_CATEGORY = "HSG-Unauthorized Encampment"
TARGET_SUFFIX = "Unauthorized Encampment"

# Dictionary version of the current model.
CURRENT_MODEL_VERSION = "v2"

TRAIN_FRACTION = 0.8
SPLIT_SEED = 42
BLOCK_SIZE = 5000
MAX_TOKENS = 512

# Key under which callers may name the folder for exports and stored tables.
OUTPUT_DIR_CONF = "spark.caseflow.outputDir"


def output_root(spark: SparkSession) -> str:
    """Folder for exports, block stores and run logs.

    Uses ``spark.caseflow.outputDir`` when set, otherwise a folder beside the
    session's warehouse, which on a cluster is shared storage.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/caseflow_output"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Falls back to a folder under :func:`output_root` only when the session
    names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/checkpoints")
    sc.setCheckpointDir(target)
    return target


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`output_root`."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
