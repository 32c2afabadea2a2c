"""Database and object-store endpoints: the options they hand to the
connector and to S3A.  No database or bucket is reached here."""

import pytest

from tableferry.sinks.targets import CassandraTable
from tableferry.sources.endpoints import CassandraSource, ParquetSource, TableNotFound
from tableferry.sources.object_store import configure_object_store
from tableferry.spec import Connection, ObjectStore, WriteTuning

# made-up credentials for the test
CONNECTION = Connection("db.example", " 9042 ", "svc", "dummy-password")
STORE = ObjectStore("bucket-x", "region-9", "dummy-key", "dummy-secret")


def test_source_and_target_options(spark):
    opts = CONNECTION.connector_options()
    assert opts["spark.cassandra.connection.host"] == "db.example"
    assert opts["spark.cassandra.connection.port"] == "9042"
    assert opts["spark.cassandra.connection.timeoutMS"] == "30000"
    assert opts["spark.cassandra.input.consistency.level"] == "QUORUM"
    target = CassandraTable(spark, "storage", "path_map", ["filesystem"], opts)
    w = target.writer_options(WriteTuning.from_text("one", "500", None, "5"))
    assert (w["keyspace"], w["table"]) == ("storage", "path_map")
    assert w["spark.cassandra.output.batch.size.bytes"] == "10485760"
    assert w["spark.cassandra.output.concurrent.writes"] == "5"
    assert "dummy-password" not in repr(CassandraSource(spark, CONNECTION)) + repr(CONNECTION)


def test_object_store_settings_are_per_bucket(spark):
    root = configure_object_store(spark, STORE)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert root == "s3a://bucket-x"
    assert conf.get("fs.s3a.bucket.bucket-x.endpoint") == "s3.region-9.amazonaws.com"
    assert conf.get("fs.s3a.bucket.bucket-x.threads.max") == "16"
    assert conf.get("fs.s3a.secret.key") is None


def test_unknown_table(spark):
    with pytest.raises(TableNotFound):
        ParquetSource(spark, {}).read("ks", "t")


def test_native_upsert_targets_get_one_run_per_load(spark, sf0001):
    from tableferry.plans.load import import_runs

    class Recording:
        """A made-up target that records what it is asked to load."""

        appends_in_order = True

        def __init__(self):
            self.loads = []

        def load(self, rows, tuning=None, order_by=(), quarantine=None, note=None):
            self.loads.append(note["runs"])
            from tableferry.sinks.targets import LoadResult

            return LoadResult(rows.count(), 0)

    staged = spark.read.parquet(f"{sf0001}/staged_path_map.parquet")
    target = Recording()
    applied, _ = import_runs(target, staged)
    complete = sorted(r[0] for r in staged.where("run_complete").select("run_id").distinct().collect())
    assert list(applied) == complete
    assert target.loads == [[r] for r in complete]
