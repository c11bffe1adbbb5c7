"""Session settings the jobs rely on, and where they cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job assumes: UTC session clock, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Records vary in length; a Python worker holds a batch several times over.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str | None = None, app_name: str = "shelfsync", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of a running session cannot change
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; the session's value is used as is. Only a
    session on a single machine that names none gets a temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="shelfsync-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for state")
    return value


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    A lost executor then never recomputes the steps behind it, and later plans start from a
    plain scan (with column pruning and filter pushdown) instead of the whole lineage.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result that several later steps read exactly once.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the result is written there as
    a table and read back: its lineage is cut, so a lost executor never recomputes the steps
    behind it, and later plans start from a plain scan. Without one (a single machine) it is persisted in
    memory and on disk, which gives later plans the same short start.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return cut_lineage(df)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)



# Copies of a lookup table made by ``salted_lookup``. One is enough where adaptive execution splits hot keys.
SALT_CONF = "spark.shelfsync.lookupSalts"
DEFAULT_SALTS = 1


def salted_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: list[str],
                  how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``lookup`` that holds few rows per key, so that a hot key doesn't stay in one task.

    One key may carry a large share of ``rows`` (an authority linked from a tenth of all
    records, a symbol on many documents). Adaptive execution splits such a key's rows over
    several tasks, but only if the join shuffles both sides itself. The salt in the join key
    makes it do so, even for a lookup that was just grouped by ``keys``. Lookups grow with the
    catalogue and unfold to many times their size in storage, by which Spark would judge whether
    to broadcast them, so a merge join is asked for: no task then holds a whole lookup.

    A session may set SALT_CONF to split every key from the start: each row then gets a salt
    from a hash of ``spread_by`` (deterministic, so a retried task sees the same rows), and the
    lookup is copied once per salt, which multiplies what it takes in shuffles and broadcasts.
    """
    salts = int(rows.sparkSession.conf.get(SALT_CONF, str(DEFAULT_SALTS)))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")
    return salted.join(copies, keys + ["_salt"], how).drop("_salt")
