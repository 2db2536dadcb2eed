"""Arrow batch helpers shared by the text operators.

``map_batches`` runs a function over slices of bounded text volume, so a task's
memory follows its longest text and not the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarry.session import fresh_path

SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], text_cols: str | Sequence[str],
           slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``slice_bytes`` of text, or one row."""
    columns = [text_cols] if isinstance(text_cols, str) else text_cols
    for batch in batches:
        sizes = [pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False)
                 for c in columns]
        ends = np.cumsum(np.sum(sizes, axis=0, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + slice_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, text_col: str | Sequence[str], added: str,
                start: Callable[[], Callable[[pa.RecordBatch], Sequence]],
                drop: Sequence[str] = (), slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append the columns of the DDL string ``added``, computed from whole rows.

    ``start`` runs once per task and returns the function that maps a batch to
    one sequence of values per added column. Columns in ``drop`` are read but not
    returned; an existing column named like an added one is replaced.
    """
    fields = StructType.fromDDL(added).fields
    gone = {name.lower() for name in (*drop, *(f.name for f in fields))}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in (*kept, *fields)]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for part in slices(batches, text_col, slice_bytes):
            made = [pa.array(values, kind) for values, kind in zip(apply(part), types)]
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + made, names)

    return df.mapInArrow(run, StructType([*kept, *fields]))


def set_aside(df: DataFrame, gone: Collection[str], read: Mapping[str, str] | None = None) -> tuple[Column, list[Column]]:
    """The columns of ``df`` as one column ``row``, so that no name of theirs can clash with an
    operator's own, and the columns that restore them. Those in ``gone`` (lower case) are left out;
    ``read`` maps names that the operator uses to columns that it takes beside ``row``."""
    own = {column: name for name, column in (read or {}).items()}
    names = [c for c in df.columns if c.lower() not in gone]
    held = [c for c in names if c not in own]
    row = F.struct(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(held)])
    return row.alias("row"), [(F.col(own[c]) if c in own else F.col(f"row.c{held.index(c)}")).alias(c) for c in names]


def apart(df: DataFrame, read: Mapping[str, str], added: Sequence[str],
          operator: Callable[[DataFrame, tuple[str, ...]], DataFrame], drop: Sequence[str] = ()) -> DataFrame:
    """Run ``operator`` on the columns in ``read`` under its own names, with all others set aside, and
    append the columns ``added`` that it makes; existing ones of these names are replaced. It is also
    told which of its columns ``drop`` leaves out."""
    gone = {name.lower() for name in (*drop, *added)}
    row, kept = set_aside(df, gone, read)
    unused = tuple(name for name, column in read.items() if column.lower() in gone)
    inner = df.select(row, *[F.col(f"`{column}`").alias(name) for name, column in read.items()])
    return operator(inner, unused).select(*kept, *added)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's strings, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's strings as UTF-8 bytes, null as empty."""
    return pc.fill_null(batch.column(column), "").cast(pa.binary()).to_pylist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This computes it once and cuts its lineage; every executor can read the files.
    """
    path = fresh_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
