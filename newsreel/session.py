"""Session helpers: a tuned builder and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant file
system on a real cluster).  The library never invents a machine-local
folder; callers that run without that setting (unit tests, a laptop) set it
themselves before calling a job.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing, and Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "newsreel", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable SQL settings on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is required, so a job never falls back to a
    folder that only one machine can see; tests set one of their own.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder "
            "before running jobs that write tables")
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    The pandas UDFs refer to functions of this package, so the workers must
    import it.  The package is zipped once per application and added with
    ``addPyFile``, which copies it to every executor.  Deployments that pass
    the package with ``--py-files`` need nothing more.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="newsreel-pkg-"), "newsreel.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def set_work_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as checkpoint dir unless the session already names one."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        spark.conf.set(CHECKPOINT_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    return current


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_dir(spark), "newsreel", *parts])


def input_tag(tables_dir: str) -> str:
    """Short stable tag of an input folder, to keep outputs of inputs apart."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]


def run_tag() -> str:
    """Unique tag of one run, for folders that must not collide."""
    return uuid.uuid4().hex[:12]
