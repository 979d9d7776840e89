"""Full-table overwrites through a staging directory."""

from pyspark.sql import DataFrame

from candleflow import files


def replace_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Stage ``df`` as Parquet and replace the table at ``path`` once the write completes."""
    with files.staged(df.sparkSession, path) as staging:
        df.write.parquet(staging, partitionBy=list(partition_by))


def replace_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table with :func:`replace_table` and read it back."""
    replace_table(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
