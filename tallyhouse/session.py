"""Spark session setup shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Lookups rely on adaptive query execution to broadcast small tables and handle skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A build has more stages than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_SETTINGS = {
    # With a large heap, every small task would otherwise zero out 64 MB memory pages.
    "spark.buffer.pageSize": "2m",
    # Share generated code across all sessions and streams.
    "spark.sql.artifact.isolation.enabled": "false",
    # On a local disk, the default manager spawns several processes for each state file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. ``master`` defaults to spark-submit's."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("tallyhouse").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
