"""Bounded-size data sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
_LOG2_REGISTERS = 15


def hll_sketch(column: str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch. Values are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(column), _LOG2_REGISTERS)
