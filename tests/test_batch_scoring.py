"""Tests for batch scoring, which scores and ranks each search within one task without shuffling its matches."""

import numpy as np
import pytest
from litrank.functions.packing import pack, unpack
from tests.expected import settings
from tests.plans import NO_AUTOMATIC_BROADCASTS


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        yield


@pytest.mark.parametrize("columns", [[[5]], [[-3, 0, 0, 2**62], [7, -1, 2**40, 0]]])
def test_pack_unpack_round_trip(columns):
    assert unpack(pack(*np.array(columns))).tolist() == columns
