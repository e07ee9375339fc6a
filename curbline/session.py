"""SparkSession builders with the library's default configuration.

Results do not depend on these settings, so any other SparkSession can be used instead.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, making them far slower than non-codegen plans.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let a task write to a few partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``spark-submit`` sets master, resources and storage credentials."""
    builder = SparkSession.builder.appName("curbline")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, tuned so that files of a few megabytes use every core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": str(1024 * 1024),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
