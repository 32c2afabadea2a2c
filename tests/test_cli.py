"""YAML job files and the command line, over Parquet tables."""

import json

from tableferry.__main__ import main
from tableferry.session import new_work_dir
from tableferry.sinks.targets import FileTable
from tableferry.spec import TransferJob

# made-up connection values for the test
YAML = """
host: db.example
port: 9042
user: svc
password: dummy-password
tables:
  - keyspace: registry
    table: stores
    tempView: stores
    filter: "store_type = 'hosted'"
    id: 0123
    key: [store_key]
    outputConsistencyLevel: no
    outputBatchSizeRows: 500
sharedStorage: false
fileFormat: parquet
"""


def test_yaml_scalars_stay_text():
    job = TransferJob.from_yaml(YAML)
    assert job.tables[0].id == "0123"
    assert job.tables[0].tuning.consistency == "NO"
    assert job.tables[0].tuning.batch_rows == 500
    assert job.shared_storage is False
    assert job.tables[0].key == ("store_key",)


def test_export_then_import_from_the_command_line(spark, sf001, tmp_path, capsys):
    src = new_work_dir(spark, "t-cli-source")
    spark.read.parquet(f"{sf001}/store_registry.parquet").write.parquet(f"{src}/registry/stores")
    job_file = tmp_path / "job.yaml"
    job_file.write_text(YAML.replace("outputConsistencyLevel: no", "outputConsistencyLevel: one"))
    stage = new_work_dir(spark, "t-cli-stage")
    targets = new_work_dir(spark, "t-cli-target")
    assert main(["export", str(job_file), "--staging", stage, "--source", f"parquet:{src}"]) == 0
    out = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    hosted = spark.read.parquet(f"{sf001}/store_registry.parquet").where("store_type = 'hosted'")
    assert out[0]["rows_staged"] == hosted.count()
    FileTable.create_empty(spark, f"{targets}/registry/stores", ["store_key"], hosted.schema)
    assert main(["import", str(job_file), "--staging", stage, "--target", f"file:{targets}"]) == 0
    loaded = FileTable(spark, f"{targets}/registry/stores", ["store_key"]).read()
    assert loaded.exceptAll(hosted).count() == 0 and hosted.exceptAll(loaded).count() == 0
    assert "dummy-password" not in capsys.readouterr().out


def test_validate_inventory_and_copy_commands(spark, sf001, tmp_path, capsys):
    from tableferry.sources.staging import StagedDataset

    job_file = tmp_path / "bad.yaml"
    job_file.write_text(YAML.replace("tempView: stores", "tempView: null").replace("outputBatchSizeRows: 500", "outputBatchSizeRows: 5OO"))
    assert main(["validate", str(job_file)]) == 1
    out = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert out[0]["problems"] == ["consistency", "tuning", "view"]
    stage = new_work_dir(spark, "t-cli-inv")
    src = StagedDataset(spark, f"{stage}/registry")
    src.write_run(spark.read.parquet(f"{sf001}/store_registry.parquet"), "csv")
    assert main(["copy", src.path, f"{stage}/registry_copy", "--format", "parquet"]) == 0
    assert main(["inventory", stage]) == 0
    rows = {r["dataset"]: r for r in (json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith('{"dataset"'))}
    assert rows["registry"]["rows"] == rows["registry_copy"]["rows"] == 593


def test_preview_command(spark, sf001, capsys):
    from tableferry.sources.staging import StagedDataset

    stage = new_work_dir(spark, "t-cli-preview")
    ds = StagedDataset(spark, f"{stage}/path_map")
    pm = spark.read.parquet(f"{sf001}/path_map.parquet")
    ds.write_run(pm, "parquet")
    assert main(["preview", ds.path, "-n", "3", "--order-by", "filesystem,parent_path,filename"]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    want = [r.filename for r in pm.orderBy("filesystem", "parent_path", "filename").limit(3).collect()]
    assert [r["filename"] for r in rows] == want
