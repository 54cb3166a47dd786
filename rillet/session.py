"""Session-level helpers: shared work folders and the UTC time zone."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_FALLBACK_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names durable storage that every executor can reach; stream
    checkpoints and landed tables go below it, and it must be set.  Only a local session
    without it gets a folder made once per process under the local temporary directory.
    """
    global _FALLBACK_ROOT
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for stream checkpoints and tables")
    if _FALLBACK_ROOT is None:
        _FALLBACK_ROOT = tempfile.mkdtemp(prefix="rillet-")
    return _FALLBACK_ROOT


def fresh_name(name: str) -> str:
    """``name`` with a random ending, for a folder that no other run uses."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def make_dir(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` on whatever file system its address names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root, for one run of ``name``."""
    return make_dir(spark, f"{checkpoint_root(spark)}/rillet/{fresh_name(name)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(hadoop_path) if entry.isDirectory()] if files.exists(hadoop_path) else []


def publish_dir(spark: SparkSession, written: str, target: str) -> None:
    """Give the folder ``written`` its final name in one step, so readers see all of it or nothing."""
    source, dest = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (written, target))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, dest):
        raise OSError(f"{written} could not be renamed to {target}")


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove the folder ``path``, which the caller must have made itself in the same run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so shown and written times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rillet`` importable in Python workers (once per application).

    Operators that run Python on executors (keyed state, HTTP connectors) need it there;
    a cluster that installs the package on every node needs nothing shipped, and
    ``addPyFile`` of a zip of the package covers the rest.
    """
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    # Stateful processors are also loaded by a Python process beside the driver, which knows no added files.
    known = spark.sparkContext.environment.get("PYTHONPATH")
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([str(root.parent), *([known] if known else [])])
    if spark.sparkContext.master.startswith("local"):
        folder = Path(tempfile.mkdtemp(prefix="rillet-pyfiles-"))
    else:
        shared = checkpoint_root(spark)
        if "://" in shared and not shared.startswith("file:"):
            # A remote folder cannot be written from here; the nodes must have the package.
            _SHIPPED.add(app)
            return
        folder = Path(shared.removeprefix("file:")) / "rillet" / f"pyfiles-{app}"
        folder.mkdir(parents=True, exist_ok=True)
    target = folder / "rillet.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for path in root.rglob("*.py"):
            z.write(path, Path("rillet") / path.relative_to(root))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
