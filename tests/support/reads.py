"""Helper for counting how often a job reads its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def spy_on_reads(monkeypatch) -> Callable[[str], int]:
    """Return a function that counts the subsequent collects and Parquet writes that read from a given folder."""
    input_files = []
    original_collect = DataFrame.collect
    original_write = DataFrameWriter.parquet

    def collect_spy(df: DataFrame):
        input_files.append(df.inputFiles())
        return original_collect(df)

    def write_spy(writer: DataFrameWriter, path: str):
        input_files.append(writer._df.inputFiles())
        return original_write(writer, path)

    monkeypatch.setattr(DataFrame, "collect", collect_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return lambda folder: sum(
        any(f"/{folder}/" in path for path in paths) for paths in input_files
    )
