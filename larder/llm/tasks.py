"""Run NumPy code inside Spark tasks, on batches small enough to bound worker memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import run_offsets
from larder.storage import Folder, scratch_folder

BATCH_BYTES = 1 << 20

# The executor and each Python worker hold several copies of a batch, which is costly at Spark's 64 MB default.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 * BATCH_BYTES


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    _ship_package(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as a scalar Arrow UDF that processes its input in size-limited chunks."""
    prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays([func(*chunk.columns) for chunk in split_batch(batch)])

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``. It must yield sequences of columns in ``schema`` order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                for columns in func(chunk):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``BATCH_BYTES``. A row that exceeds the limit is yielded on its own."""
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from split_batch(batch.slice(0, batch.num_rows // 2))
        yield from split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (group key, batches) pairs from a partition sorted by ``keys``. Groups are streamed regardless of size."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(run_offsets(*key_columns)):
                yield tuple(column[start] for column in key_columns), batch[start:end]

    return (
        (group_key, map(itemgetter(1), group))
        for group_key, group in groupby(iter_keyed_slices(), key=itemgetter(0))
    )


@cache
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    target = Folder(spark, f"{scratch_folder(spark, package_dir.name)}.zip")
    target.write_bytes(zip_buffer.getvalue())
    context.addPyFile(target.uri)
