"""Where jobs that publish tables put them when no layout is given.

On a cluster that is the shared folder the session names as its checkpoint
directory (``spark.checkpoint.dir``), never a machine-local temporary folder.
Each call returns a fresh subfolder, so runs never meet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from vaxlake.config import Layout, RunContext


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir``. Only a local-mode session without
    one (a test or a laptop run) gets a fresh temporary folder of its own; any other
    session without one is an error, since executors on other machines could not
    reach a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder is set: start the session with spark.checkpoint.dir "
                "pointing at shared storage"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    return f"{checkpoint_root(spark)}/vaxlake-{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_context(spark: SparkSession, purpose: str) -> RunContext:
    """A run context with its own databases and folder under the checkpoint root."""
    return RunContext(layout=Layout.unique(fresh_folder(spark, purpose)))


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed.

    Only the per-group pandas operators run Python on executors. Where the package is
    installed cluster-wide (or shipped with ``--py-files``) this is not needed; otherwise
    it zips the package once per application into the checkpoint folder and adds it to
    the executors' Python path, as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    try:
        target = fresh_folder(spark, "pyfiles")
    except RuntimeError:
        return
    if "://" in target.replace("file://", "", 1) or (":" in target.split("/")[0] and not target.startswith("file:")):
        # Not a local folder: the package is expected to be installed on the executors.
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "vaxlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
