"""Packing of integer columns into one compressed binary value, which is far smaller to shuffle than rows."""

from __future__ import annotations

import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_HEADER_FORMAT = "<qq"
_VALUE_DTYPE = np.dtype("<i8")

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack(sorted_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress equal-length columns, delta-encoding the first and splitting all values into byte planes."""
    columns = np.array(
        [np.diff(sorted_column, prepend=0), *other_columns], _VALUE_DTYPE
    )
    byte_planes = columns.view(np.uint8).reshape(-1, _VALUE_DTYPE.itemsize).T
    return struct.pack(_HEADER_FORMAT, *columns.shape) + pa.compress(
        np.ascontiguousarray(byte_planes), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into a 2D array with one row per original column."""
    n_columns, n_rows = struct.unpack_from(_HEADER_FORMAT, packed)
    byte_planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :],
        n_columns * n_rows * _VALUE_DTYPE.itemsize,
        "zstd",
    )
    value_bytes = np.column_stack(
        [*np.frombuffer(byte_planes, np.uint8).reshape(_VALUE_DTYPE.itemsize, -1)]
    )
    columns = value_bytes.view(_VALUE_DTYPE).reshape(n_columns, n_rows)
    columns[0] = np.cumsum(columns[0])
    return columns
