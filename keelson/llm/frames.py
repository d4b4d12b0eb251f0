"""DataFrame helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keelson.session import run_folder


#: Rows whose new values are held at once.
STEP = 1_000


#: Folders written by ``materialize`` inside the innermost ``scratch`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written, on any storage that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it ends.

    Jobs return results that still read them, so write the result inside the block as well.
    """
    token = _written.set([])
    try:
        yield
    finally:
        for path in _written.get():
            delete_folder(spark, path)
        _written.reset(token)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back, so that a lost
    executor costs a re-read and not a recomputation of everything before it."""
    path = run_folder(df.sparkSession, purpose)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column_index(df: DataFrame, name: str) -> int:
    """Position of a column; an exact name wins over one in another case."""
    if name in df.columns:
        return df.columns.index(name)
    return [c.lower() for c in df.columns].index(name.lower())


def add_from_column(
    df: DataFrame,
    column: str | list[str],
    compute: Callable[..., list],
    fields: list[T.StructField],
) -> DataFrame:
    """Append columns computed in Python from one or more columns, Arrow batch by batch.

    ``compute`` gets the column's values as a list (one list per column) and returns one array or
    list per field. All other columns pass through unread; an input column with the name of a new one
    (in any case) is replaced.
    """
    new = {f.name.lower() for f in fields}
    at = [column_index(df, c) for c in ([column] if isinstance(column, str) else column)]
    keep = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    schema = T.StructType([df.schema.fields[i] for i in keep] + fields)
    kinds = [f.type for f in to_arrow_schema(T.StructType(fields))]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, STEP) for whole in batches for i in range(0, whole.num_rows, STEP)):
            made = compute(*[batch.column(i).to_pylist() for i in at])
            made = [pa.array(x, type=kind) for x, kind in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), *made], names=names)

    return df.mapInArrow(run, schema)
