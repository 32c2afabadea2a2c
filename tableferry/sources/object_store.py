"""Session settings for staging in an object-store bucket through S3A."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tableferry.spec import ObjectStore


def configure_object_store(spark: SparkSession, store: ObjectStore) -> str:
    """Set the S3A options of ``store`` for its bucket only and return the
    bucket's root URI.

    Options are set per bucket (``fs.s3a.bucket.<name>.*``) on the session's
    Hadoop configuration, so credentials of one job do not leak into reads
    of other buckets; nothing is logged.
    """
    if not store.bucket:
        raise ValueError("object store needs a bucket name")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in store.hadoop_options().items():
        suffix = key[len("fs.s3a."):]
        conf.set(f"fs.s3a.bucket.{store.bucket}.{suffix}", value)
    return store.root()
