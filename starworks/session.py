"""SparkSession builders and utilities for the CLI and local development.

Jobs can run in any session. They rely on adaptive query execution (enabled by default) to
handle skewed joins, and their results do not depend on the session time zone.
"""

import io
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from starworks.sources.scratch import create_scratch_folder

_ARCHIVE = "starworks-workers.zip"
_SHIP_LIBRARY_LOCK = Lock()
_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2000 shuffle partitions Spark averages block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs several hundred distinct stages; cache their generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("starworks")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned to spread even small files across all cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(512 * 1024),
        # With a class loader per session, every stream would recompile its generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps before raising the first failure, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it even where it is not installed.

    Skipped if it was imported from an archive, which ``spark-submit`` has already distributed.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = create_scratch_folder(spark)
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE}")
