import os
import subprocess
import sys
from pathlib import Path

import pytest
from daybook.functions.vendor import INTEGER
from daybook.operators.frames import create_local_dataframe
from daybook.plans.snapshots.models import KYC
from daybook.storage import versions
from daybook.storage.scratch import materialize, scratch_scope
from tests.support import timestamp_at, bronze, rows

TABLE = "silver.things"


def make_test_df(spark, *records):
    return create_local_dataframe(spark, records, "day date, n int")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        path, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path
    assert not os.path.exists(path.removeprefix("file:"))
    assert outer_df.count() == 3
