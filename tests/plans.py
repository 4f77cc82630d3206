"""Helpers for inspecting Spark query plans."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_files_read(df):
    """Return the number of files scanned after partition pruning. Assumes a single scan."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written to Parquet within the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
