"""Following links between the builds of tracking records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.sources.staging import StagingArea

ARTIFACT = ["store_key", "path"]


def builds_behind(records: DataFrame, build: str, work: StagingArea) -> DataFrame:
    """``tracking_key`` and ``distance`` of a build and of all those it was made
    from: each downloaded something that the next one uploaded.

    Every round finds the builds one use further away, so there are as many rounds
    as the longest shortest way.  Uploads and downloads are reduced to distinct
    ones first, and each round goes from builds to artifacts and on to builds, so
    a popular artifact never pairs all its users with all its makers.  Rounds are
    staged in ``work``, which keeps plans short and survives lost executors.
    """
    known = records.where(F.col("tracking_key").isNotNull() & F.col("store_key").isNotNull() & F.col("path").isNotNull())
    for effect in ("DOWNLOAD", "UPLOAD"):
        work.write_snapshot(known.where(F.col("effect") == effect).select("tracking_key", *ARTIFACT).distinct(), effect)
    used, made = work.read_snapshot("DOWNLOAD"), work.read_snapshot("UPLOAD")
    found = work.snapshot("builds")
    first = records.where(F.col("tracking_key") == build).select("tracking_key").limit(1)
    latest = found.write_run(first.withColumn("distance", F.lit(0)))
    while latest.rows:
        distance = len(found.complete_runs())
        artifacts = used.join(found.read_runs([latest]), "tracking_key", "left_semi").select(*ARTIFACT).distinct()
        next_builds = made.join(artifacts, ARTIFACT, "left_semi").select("tracking_key").distinct()
        new = next_builds.join(found.read_all(), "tracking_key", "left_anti")
        latest = found.write_run(new.withColumn("distance", F.lit(distance)))
    return found.read_all()
