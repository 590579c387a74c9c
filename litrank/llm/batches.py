"""Apply numpy code to a text column in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Bytes of text processed at a time. Intermediate arrays are several times larger.
CHUNK_BYTES = 1 << 20

# Size of the Arrow batches Spark sends to Python. Several copies of each 64 MB default batch are held off-heap.
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence],
    return_type: pa.DataType,
) -> Column:
    """Apply `func`, which maps a list of UTF-8 texts to one value each, as an Arrow UDF. Nulls are treated as empty.

    Sets `MAX_BATCH_BYTES_KEY` to `BATCH_BYTES` for the rest of the session, unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(MAX_BATCH_BYTES_KEY, BATCH_BYTES)

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(value.as_py() or b"" for value in batch):
                yield pa.array(func(chunk), return_type)

    return arrow_udf(map_chunks, from_arrow_type(return_type))(
        make_valid_utf8(text).cast("binary")
    )


def chunk_by_size(
    values: Iterable[Sequence], size: int = CHUNK_BYTES
) -> Iterator[list]:
    """Yield the values in order, in chunks that end as soon as their total length reaches `size`."""
    chunk, chunk_size = [], 0
    for value in values:
        chunk.append(value)
        chunk_size += len(value)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
