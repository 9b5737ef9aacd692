"""Shared helpers: per-row work over Arrow batches and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pitchside.session import new_run_dir, use_small_batches

#: Bytes of one input column that a task turns into Python values at a time.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``most`` bytes; a
    longer value gets a slice of its own."""
    start = held = 0
    for i, value in enumerate(batch.column(column)):
        size = value.as_buffer().size if value.is_valid else 0
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def free_memory() -> None:
    """Give back what a task's batches took; the worker process stays for other tasks."""
    pa.default_memory_pool().release_unused()


def utf8_bytes(column: pa.Array) -> list[bytes | None]:
    """The values of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def append_columns(
    df: DataFrame,
    text: str,
    fields: list[tuple[str, str, pa.DataType]],
    make: Callable[[], Callable[[pa.RecordBatch], list[list]]],
) -> DataFrame:
    """``df`` with columns computed in Arrow batches, sliced by string column ``text``.

    ``fields`` lists (name, Spark type, Arrow type).  ``make`` runs once per
    task and returns the function that turns a slice of rows into one list of
    values per field.  The other columns pass through untouched; an existing
    column named as a new one is replaced.
    """
    use_small_batches(df.sparkSession)
    new = {name.lower() for name, _, _ in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind, _ in fields))
    schema = T.StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                found = compute(part)
                arrays = [part.column(f.name) for f in kept]
                arrays += [pa.array(v, kind) for v, (_, _, kind) in zip(found, fields, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
        free_memory()

    return df.mapInArrow(run, schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage, so later stages read one fixed set of rows and survive the
    loss of an executor.  The file system deletes the folder when the
    application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
