"""Shared steps of the corpus operators: Arrow batches in bounded slices, and written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from poststream.session import new_work_dir

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``most`` bytes of ``column`` each, one row at least."""
    n = batch.num_rows
    rows = max(1, int(n * most / max(1, batch.column(column).nbytes)))
    for start in range(0, n, rows):
        yield batch.slice(start, rows)


def with_arrow_columns(df: DataFrame, source: Column, types: dict[str, DataType],
                       compute: Callable[[pa.Array], dict[str, pa.Array]], drop: str | None = None, most: int = SLICE_BYTES) -> DataFrame:
    """``df`` without the column ``drop`` and with the columns ``types``, computed by ``compute`` from slices of ``source``.

    Existing columns of the same names (case ignored, as Spark does) are replaced.
    """
    new = {name.lower() for name in [*types, *([drop] if drop else [])]}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in types.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(kept), most):
                made = compute(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(kept))), *(made[name] for name in types)],
                    names=[*(f.name for f in kept), *types])

    return df.select(*(df[f"`{f.name}`"] for f in kept), source.alias("__source")).mapInArrow(run, schema)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder, so that later steps start from files."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(df: DataFrame, text: str) -> Column:
    """The column ``text`` as a string, null as the empty string."""
    return F.coalesce(df[f"`{text}`"].cast("string"), F.lit(""))
