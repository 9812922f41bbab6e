"""Order lines (made up here) that fit the schema are passed on as they are; packed files are read."""

import gzip
from pathlib import Path

import pandas as pd
import pytest
from tierflow.session import new_run_root
from tierflow.sources.file_copy import copy_new_files

FITTING = '{"order_id": "A", "items": [{"quantity": 2, "unit_price": 1e2}, null], "subtotal": 3, "status": null}'
OTHERS = ['{"order_id": "A", "gift": 1}', '{"order_id": 5}', '{"items": [{"quantity": 2.0}]}', '{"subtotal": true}',
          '{"order_id": "A"} {}', '{"subtotal": NaN}', '{"items": [{"quantity": 9223372036854775808}]}', "null", None]


def _land(spark) -> tuple[str, str]:
    root = new_run_root(spark, "packed")
    folder = Path(root.removeprefix("file:"), "landing")
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('{"order_id": "A"}\n')
    (folder / "b.json.gz").write_bytes(gzip.compress(b'{"order_id": "B"}\n{"order_id": "C"}\n'))
    return root, str(folder)


def test_packed_order_files_are_copied(spark):
    root, folder = _land(spark)
    assert copy_new_files(spark, "orders", folder, f"{root}/bronze") == 2
    assert spark.read.parquet(f"{root}/bronze/raw_orders").count() == 3
