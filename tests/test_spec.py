"""Job specs: defaults, validation rules, secrets."""

import logging

import pytest

from tableferry.plans.validate import validate_jobs
from tableferry.spec import TransferJob, WriteTuning, resolve_count, resolve_filter, resolve_format

# made-up secrets for the test
SPEC = {
    "host": "db.example",
    "port": "9042",
    "user": "svc",
    "password": "dummy-password-123",
    "sharedStorage": True,
    "fileFormat": "CSV",
    "awsAccessKeyID": "dummy-key-id",
    "awsSecretAccessKey": "dummy-secret-456",
    "bucketRegion": "region-1",
    "bucketName": "bucket-1",
    "tables": [
        {"keyspace": "ks", "table": "a", "tempView": "a", "filter": "  ", "id": "a1"},
        {"keyspace": "ks", "table": "a", "tempView": None, "outputBatchSizeRows": "5OO"},
        {"keyspace": "ks", "table": "b", "tempView": "b", "outputConsistencyLevel": "local_quorum"},
    ],
}


def test_from_mapping_and_problems():
    job = TransferJob.from_mapping(SPEC)
    assert job.file_format == "csv" and job.shared_storage
    assert job.tables[0].filter is None
    assert job.tables[2].tuning.consistency == "LOCAL_QUORUM"
    assert job.entry_problems() == [["destination"], ["destination", "tuning", "view"], []]
    with pytest.raises(ValueError):
        job.validate()


def test_secrets_never_shown(caplog):
    job = TransferJob.from_mapping(SPEC)
    text = repr(job) + str(job.describe())
    logging.getLogger("t").info("%s", job.describe())
    for secret in ("dummy-password-123", "dummy-key-id", "dummy-secret-456"):
        assert secret not in text
        assert secret not in caplog.text


def test_rules():
    assert resolve_format(None) == "parquet"
    assert resolve_format("Csv") == "csv"
    assert resolve_format(" parquet ") is None and resolve_format("cvs") is None
    assert resolve_count(None, 7, 100) == 7 and resolve_count("", 7, 100) == 7
    assert resolve_count("0042", 7, 100) == 42
    for bad in ("5OO", " 500", "-1", "1M", "0", "101"):
        assert resolve_count(bad, 7, 100) is None
    assert resolve_filter(" \t\n") is None and resolve_filter(" x > 1 ") == " x > 1 "
    opts = WriteTuning.from_text("one", None, "1048576", "5").connector_options()
    assert opts["spark.cassandra.output.consistency.level"] == "ONE"
    assert opts["spark.cassandra.output.batch.size.rows"] == "2000"
    with pytest.raises(ValueError):
        WriteTuning.from_text(" one").connector_options()


def test_object_store_options():
    job = TransferJob.from_mapping(SPEC)
    opts = job.object_store.hadoop_options()
    assert opts["fs.s3a.endpoint"] == "s3.region-1.amazonaws.com"
    assert opts["fs.s3a.multipart.size"] == "10485760"
    assert job.object_store.root("stage") == "s3a://bucket-1/stage"
    assert "dummy-secret-456" not in repr(job.object_store)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_table_rules_agree_with_python_rules(spark, data_root, sample):
    jobs = spark.read.parquet(f"{data_root}/{sample}/transfer_jobs.parquet")
    resolved = {(r.job_id, r.position): r for r in validate_jobs(jobs).collect()}
    for row in jobs.collect():
        job = TransferJob.from_mapping(row.asDict(recursive=True))
        for pos, (entry, problems) in enumerate(zip(job.tables, job.entry_problems()), start=1):
            got = resolved[(row.job_id, pos)]
            assert got.problems == problems, (row.job_id, pos)
            assert got.file_format == job.file_format
            assert got.filter == entry.filter
            assert (got.consistency, got.batch_rows, got.batch_bytes, got.concurrent_writes) == (
                entry.tuning.consistency,
                entry.tuning.batch_rows,
                entry.tuning.batch_bytes,
                entry.tuning.concurrent_writes,
            )


def test_validation_reads_no_secret(spark, sf001):
    jobs = spark.read.parquet(f"{sf001}/transfer_jobs.parquet")
    plan = validate_jobs(jobs)._jdf.queryExecution().executedPlan().toString()
    for column in ("password", "aws_secret_access_key", "aws_access_key_id"):
        assert column not in plan
