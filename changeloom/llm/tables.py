"""Staged tables and stable row identities shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.session import shared_work_dir


def stage(df: DataFrame, purpose: str, compression: str = "zstd", level: int = 3) -> DataFrame:
    """`df` written once into the cluster's shared folder and read back.

    Later steps then start from committed files: a lost executor re-reads them
    instead of repeating the work above, and every reader sees the same rows.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).option("parquet.compression.codec.zstd.level", level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores in front until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted in taken:
        wanted = f"_{wanted}"
    return wanted


def with_row_id(df: DataFrame, key: str) -> tuple[DataFrame, str]:
    """Add a struct column that identifies each row and orders rows by `key`, nulls last; returns its name too.

    The identity is the row's place in its Parquet file, so rows that repeat
    each other (or carry a null or repeated key) stay distinct, and a re-run
    of a task gives the same values. A DataFrame that isn't read straight from
    Parquet is staged first.
    """
    name = free_name(df, "_row")

    def keyed(source: DataFrame) -> DataFrame:
        return source.select(
            "*",
            F.struct(
                F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"),
            ).alias(name),
        )

    try:
        return keyed(df), name
    except AnalysisException:
        return keyed(stage(df, "rows")), name


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
