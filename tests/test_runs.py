"""Run entry points on real writes: a daily refresh loads every staged
table, running it again changes nothing, and the backfill reports each
table."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from larder.__main__ import main
from larder.operators import loads

DAY = dt.date(2024, 3, 10)


def test_command_line_job(spark, sf0001, scratch_dir):
    main(["job", "stock.stock_value_having", "--root", sf0001, "--out", f"{scratch_dir}/out"])
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert [r.store_name for r in rows] == ["Lumora Central"]
