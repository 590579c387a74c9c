"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count. Adding a shard moves an equal fraction of
rows from every existing shard to the new one, and no rows move between existing shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from litrank.llm.frames import let, with_fields
from litrank.operators.numbering import number_by_score, number_rows
from litrank.sources.scratch import materialize

# The paper's linear congruential generator (LCG): state * LCG_MULTIPLIER + 1, modulo 2**64.
LCG_MULTIPLIER = 2862933555777941757

# A key needs about ln(n_shards) jumps. The probability that any 64-bit key needs this many is below 1e-30.
MAX_JUMPS = 128

# Each shard is split into up to 2**BLOCK_BITS blocks, so that separate tasks can assign its slots.
BLOCK_BITS = 12

# Maximum block size that a single task will number. One hot key can exceed it.
BLOCK_ROWS = 1 << 20

_LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the reference implementation for the same bits."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be positive and fit 31 bits")

    def build_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            scale = float(1 << 31) / (shiftrightunsigned(state, 33) + 1)
            return build_accumulator(
                state, acc["target"], floor((acc["target"] + 1) * scale)
            )

        return when(
            acc["target"] < n_shards, let(_next_lcg_state(acc["state"]), advance)
        ).otherwise(acc)

    zero = lit(0).cast("long")
    iterations = sequence(lit(1), lit(min(n_shards, MAX_JUMPS)))
    return aggregate(
        iterations,
        build_accumulator(key.cast("long"), zero, zero),
        jump,
        lambda acc: acc["shard"].cast("int"),
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. All null keys map to the same shard."""
    return jump_hash(xxhash64(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based, contiguous index within the shard.

    Slots are ordered by a hash of the key, so rows are in pseudorandom order within a shard and keep their
    relative order when shards are added. Rows with equal or null keys share a shard and get adjacent slots
    in unspecified order. Hot keys are split across tasks.
    """
    keyed = df.select(
        struct("*").alias("row"),
        shard_for_key(key_col, n_shards).alias("shard"),
        xxhash64(lit("slot"), key_col).alias("order"),
    )
    with_block = keyed.withColumn("block", shiftrightunsigned("order", 64 - BLOCK_BITS))
    if (
        with_block.groupBy("shard", "block")
        .count()
        .filter(col("count") > BLOCK_ROWS)
        .isEmpty()
    ):
        numbered = number_by_score(with_block, ["shard"], "block", ["order"], "place")
    else:
        # Materialize the ids so that a retried task breaks ties between identical rows the same way.
        with_row_id = materialize(
            with_block.withColumn("origin", monotonically_increasing_id())
        )
        numbered = number_rows(
            with_row_id, ["shard"], [desc("block"), "order", "origin"], "place"
        )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("place") - 1)
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, n_shards: int, output_dir: str, key_col: str = "doc_id"
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard (`shard=N`).

    A large shard is written by multiple tasks; reading its files in part-number order gives slot order.
    Empty shards have no partition directory.
    """
    sharded = materialize(assign_shards(df, n_shards, key_col))
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `new_n_shards`, with their `shard` and `new_shard`."""
    shards = struct(
        shard_for_key(key_col, n_shards).alias("shard"),
        shard_for_key(key_col, new_n_shards).alias("new_shard"),
    )
    return with_fields(df, shards).filter(col("shard") != col("new_shard"))


def _next_lcg_state(state: Column) -> Column:
    """Advance the LCG by one step, using 32-bit halves because Spark arithmetic raises on overflow."""
    # Treating the multiplier's low half as signed keeps every partial product within a long.
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    low_term = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_BITS_MASK)
    return shiftleft(shiftright(low_term, 32) + cross_terms, 32).bitwiseOR(
        low_term.bitwiseAND(_LOW_32_BITS_MASK)
    )
