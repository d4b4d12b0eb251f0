"""Where jobs keep the tables they write: a new folder for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.session import run_folder
from keelson.sinks import write_table


def store(job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table into a folder of this run and return them as read from there."""
    out = {}
    for name, df in tables.items():
        path = f"{run_folder(df.sparkSession, job)}/{name}"
        write_table(df, path)
        out[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return out
