"""Utilities for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.session import resolve_hadoop_path, get_shared_folder

Columns = Sequence[pa.Array | np.ndarray | list]

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTOR_SEGMENTS = 256


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured.

    At Spark's default size, text batches use several hundred megabytes of off-heap executor memory.
    """
    _ship_package_once(spark.sparkContext, get_shared_folder(spark))
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


@lru_cache(maxsize=1)
def _ship_package_once(context: SparkContext, folder: str) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive that ``--py-files`` has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file_system, path = resolve_hadoop_path(
        SparkSession.active(), f"{folder}/{package_dir.name}_{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path)
    context.addPyFile(file_system.makeQualified(path).toString())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    build_batch = _make_batch_builder(df, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each contain about ``slice_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose grouping keys that bound the group size."""
    build_batch = _make_batch_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_group_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each left group and its matching right group, which may be empty."""
    build_batch = _make_batch_builder(left_df, schema)
    empty_columns = [[] for _ in StructType.fromDDL(schema)]
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda a, b: pa.table(build_batch(func(a, b) if a.num_rows else empty_columns)),
        schema,
    )


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(
        column: pa.Array | pa.ChunkedArray | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return lambda columns: pa.record_batch(
        list(map(to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column."""
    prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays(results or [func(texts)])

    return F.arrow_udf(apply, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of text. A text that exceeds this size is not split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        num_slices = max(1, round(byte_offsets[-1] / slice_bytes))
        bounds = run_offsets(byte_offsets[:-1] * num_slices // max(byte_offsets[-1], 1))
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def sum_vectors(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` computes for each partition.

    The vectors are split into segments that are summed by separate tasks; only the total is collected to the driver.
    """
    bounds = np.linspace(0, size, _VECTOR_SEGMENTS + 1).astype(int)

    def compute_partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        yield pack_segments(func(batches).astype(dtype, copy=False))

    def pack_segments(vector: np.ndarray) -> Columns:
        segments = {
            i: segment
            for i, segment in enumerate(np.split(vector, bounds[1:-1]))
            if segment.any()
        }
        return [
            list(segments),
            [zstandard.compress(segment.tobytes(), 1) for segment in segments.values()],
        ]

    def sum_segments(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        vector = np.zeros(size, dtype)
        for batch in batches:
            for i, compressed in zip(batch["segment"].to_pylist(), batch["part"]):
                vector[bounds[i] : bounds[i + 1]] += np.frombuffer(
                    zstandard.decompress(compressed.as_py()), dtype
                )
        return vector

    schema = "segment int, part binary"
    segments_df = map_partitions(df, compute_partition_segments, schema).repartition(
        "segment"
    )
    return sum_segments(
        map_partitions(
            segments_df, lambda batches: [pack_segments(sum_segments(batches))], schema
        )
        .toArrow()
        .to_batches()
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into its bytes and offsets. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Invert ``flatten_binary_array`` without copying. ``data_type`` must be large binary or large string."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten_list_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into its elements and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return pc.list_flatten(values).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def build_list_array(
    elements: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from elements and offsets; the inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)
