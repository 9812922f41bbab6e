"""Bronze tables are stored in well-compressed files."""

import json
from tierflow.sources import file_copy


def _land(folder, name, **fields):
    """One made-up order in a landing file of its own."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(json.dumps({"order_id": name, "total_amount": 5.0, **fields}) + "\n")


def test_copied_orders_are_compressed(spark, tmp_path):
    _land(tmp_path / "orders", "a.json")
    assert file_copy.copy_new_files(spark, "orders", str(tmp_path / "orders"), str(tmp_path / "bronze")) == 1
    bronze = spark.read.parquet(str(tmp_path / "bronze" / "raw_orders"))
    assert bronze.count() == 1 and all(f.endswith(".zstd.parquet") for f in bronze.inputFiles())
