"""Session helpers: the shared work folder and small action utilities."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "encore"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be shared storage; the library never invents
    one there. In local mode, when the setting is absent, a fresh folder is
    made and registered so that checkpoints and job state have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and state on a cluster"
        )
    root = tempfile.mkdtemp(prefix="encore-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    checkpoint_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared work area for one job run."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/run-{uuid.uuid4().hex}"


def job_state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder in which a job resumes, as long as its input files stay the same.

    The name holds a hash of the path, size and time of every input file, so
    changed or added files start the job afresh. Only file listings are read.
    """
    files = spark.read.format("binaryFile").load(list(inputs)).select("path", "length", "modificationTime")
    row = files.agg(F.count("path").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/state-{row['n']}-{(row['h'] or 0) % 2**64:016x}"


_SHIPPED: set = set()


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Ship this package to the Python workers when they cannot import it.

    Jobs with pandas UDFs run package code on the executors. When the package
    is installed there (the normal case) this is one tiny job per session;
    otherwise the package is zipped once and added with ``addPyFile``, the
    same as ``--py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    # The probe is a self-contained lambda, shipped by value.
    probe = sc.parallelize([0], 1).map(lambda _: __import__("importlib.util").util.find_spec("encore") is not None)
    if not probe.first():
        import os
        import zipfile

        pkg = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="encore-pyfiles-"), "encore.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(pkg):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        sc.addPyFile(target)
    _SHIPPED.add(key)


def scale_settings(cores: int, input_bytes: int | None = None) -> dict:
    """Session settings for large inputs, sized from the core count.

    - Adaptive execution re-plans joins from measured sizes, splits skewed
      join partitions (hot artists, busy users) and coalesces small ones.
    - Shuffle partitions start at 4 per core (or about 256 MB of input per
      partition when the input size is known) and AQE coalesces from there.
    - Scan splits stay at 128 MB so one task's rows fit executor memory.
    """
    partitions = 4 * cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (256 * 1024 * 1024))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        # Streams remember every submission id, so their state belongs on disk.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
