"""Predefined queries that export a data folder to a sink and compute statistics on the data read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.defaults import CUTOVER
from matchlake.operators.joins import with_totals
from matchlake.operators.keys import with_label
from matchlake.plans.screening import OnViolation
from matchlake.quality.profiling import compute_column_stats
from matchlake.sinks.csv_dump import read_dump, write_dump
from matchlake.sinks.script import write_script
from matchlake.sources.data_folder import DataFolder
from matchlake.storage.scratch import materialize, new_scratch_path


def dump_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the stored tables to CSV, read them back, and compute statistics for every column.

    Any difference from the source table's statistics indicates data loss in the dump.
    """
    data = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "dump")
    write_dump(spark, data, folder)
    return compute_column_stats(
        {name: read_dump(spark, folder, name) for name in data.stored_names()}
    )
