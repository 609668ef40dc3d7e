"""Helpers for running this package's Python code in Spark tasks on size-bounded blocks of rows."""

from __future__ import annotations

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.runtime import scratch_folder
from wardlake.sources.location import Location

BLOCK_BYTES = 6 << 20
OUTPUT_BATCH_ROWS = 1024


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per application, so they do not need it installed."""
    _add_library_archive(spark.sparkContext)


@functools.cache
def _add_library_archive(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("wardlake"), "wardlake"):
            archive.writestr(name, source)
    spark = SparkSession.active()
    archive_file = Location(spark, scratch_folder(spark, "library") + ".zip")
    archive_file.write_bytes(buffer.getvalue())
    context.addPyFile(quote(archive_file.uri, safe="/:@"))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def blocks(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split batches into slices of at most ``BLOCK_BYTES``. A row above that limit is yielded on its own."""
    for batch in batches:
        if batch.nbytes > BLOCK_BYTES and len(batch) > 1:
            yield from blocks([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
        elif len(batch):
            yield batch
            # Without this, the worker retains the memory allocated for its largest block indefinitely.
            pa.default_memory_pool().release_unused()


def map_blocks(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of size-bounded Arrow record batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: transform(blocks(batches)), schema)


def map_tuples(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of tuples. Input and output are serialized with Arrow."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = iter(transform(rows))
        while output_rows := list(itertools.islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return map_blocks(df, transform_blocks, schema)
