"""Write an intermediate result once when two branches of a plan read it.

Spark re-runs a shared subtree for each branch that reads it unless the
subtrees are identical. Where a branch point sits above an expensive step
(parsing JSON bodies), the narrow rows below it are written as a table in the
cluster's shared folder, so a lost executor re-reads them instead of parsing
the raw log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeloom.session import shared_work_dir


def materialize(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """`df` written to the shared folder and read back."""
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
