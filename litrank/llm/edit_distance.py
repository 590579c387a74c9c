"""Edit distance over Unicode code points, implemented as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    bit_count,
    bitwise_not,
    call_function,
    encode,
    least,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from litrank.llm.frames import let

# A band of 2 * 30 + 1 diagonals plus its carry bit still fits in a long.
MAX_BAND_EDITS = 30


def banded_levenshtein(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings, capped at `max_edits + 1`.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). One long holds the band's positive
    vertical deltas and another its negative ones, so each matrix column takes a few bit operations.
    """
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_BAND_EDITS}")

    def stripped_distance(affixes: Column) -> Column:
        stripped = array(
            *(to_code_units(strip_affixes(text, affixes)) for text in (a, b))
        )
        return let(
            stripped, lambda pair: _myers_band_distance(pair[0], pair[1], max_edits)
        )

    passes_length_filter = F.abs(F.length(a) - F.length(b)) <= max_edits
    affixes = common_affix_lengths(
        a, b, reverse(a), reverse(b), least(F.length(a), F.length(b))
    )
    return when(passes_length_filter, let(affixes, stripped_distance)).otherwise(
        max_edits + 1
    )


def common_affix_lengths(
    a: Column, b: Column, a_reversed: Column, b_reversed: Column, max_total: Column
) -> Column:
    """Return (head, tail): the common prefix and suffix lengths of two strings, summing to at most `max_total`."""

    def with_suffix(prefix_len: Column) -> Column:
        return struct(
            prefix_len.alias("head"),
            least(
                _common_prefix_length(a_reversed, b_reversed), max_total - prefix_len
            ).alias("tail"),
        )

    return let(_common_prefix_length(a, b), with_suffix)


def strip_affixes(text: Column, affixes: Column) -> Column:
    return text.substr(
        affixes["head"] + 1, F.length(text) - affixes["head"] - affixes["tail"]
    )


def parity_sketch(text: Column) -> Column:
    """Return two longs in which each bit is the parity of the number of characters, or bigrams, hashed to it."""

    def parity(hashes: Column) -> Column:
        one = lit(1).cast("long")
        return aggregate(
            hashes,
            one - 1,
            lambda bits, value: bits.bitwiseXOR(_shift_left(one, value)),
        )

    def build_sketch(char_hashes: Column) -> Column:
        bigram_hashes = zip_with(
            char_hashes,
            array_prepend(char_hashes, 0),
            lambda curr, prev: F.hash(prev, curr),
        )
        return struct(
            parity(char_hashes).alias("characters"),
            parity(bigram_hashes).alias("pairs"),
        )

    return let(
        transform(split(text, ""), lambda character: F.hash(character)), build_sketch
    )


def may_be_within_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether two parity sketches could belong to texts within `max_edits` of each other.

    There are no false negatives: one edit flips at most two character bits and four bigram bits.
    """
    char_diff, bigram_diff = (
        bit_count(a[name].bitwiseXOR(b[name])) for name in ("characters", "pairs")
    )
    return (char_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def to_code_units(text: Column) -> Column:
    """Encode text as UTF-32. Four bytes per character allows constant-time indexing instead of a linear scan."""
    return encode(text, "UTF-32")


def count_characters(units: Column) -> Column:
    return shiftright(F.length(units), 2)


def slice_code_units(units: Column, start: Column, size: Column | int) -> Column:
    """Return the code units of `size` characters from the zero-based offset `start`."""
    return units.substr(4 * start + 1, 4 * lit(size))


def _char_at(units: Column, position: Column) -> Column:
    return when(position >= 1, slice_code_units(units, position - 1, 1))


def _shift_left(bits: Column, shift: Column) -> Column:
    return call_function("shiftleft", bits, shift)


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Find the length of the common prefix by binary search."""

    def binary_search(pair: Column) -> Column:
        min_length = least(count_characters(pair[0]), count_characters(pair[1]))

        def extend_prefix(length: Column, stride: Column) -> Column:
            chunks = [slice_code_units(pair[side], length, stride) for side in (0, 1)]
            return when(
                (length + stride <= min_length) & (chunks[0] == chunks[1]),
                length + stride,
            ).otherwise(length)

        powers = sequence(log2(min_length + 1).cast("int"), lit(0))
        return aggregate(
            transform(powers, lambda power: _shift_left(lit(1), power)),
            lit(0),
            extend_prefix,
        )

    return let(array(to_code_units(a), to_code_units(b)), binary_search)


def _myers_band_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the distance along the diagonal that ends in the last cell of the dynamic programming matrix.

    `pattern` indexes the rows and `text` the columns. In column j, bit i represents row j - max_edits + i.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_first_row = (1 << max_edits) - 1
    length_diff = count_characters(pattern) - count_characters(text)
    diagonal_bit = _shift_left(lit(1).cast("long"), max_edits + length_diff)

    def make_state(v_pos: Column, v_neg: Column, edits: Column) -> Column:
        return struct(
            v_pos.cast("long").alias("rises"),
            v_neg.cast("long").alias("falls"),
            edits.alias("edits"),
        )

    def band_nor(left: Column, right: Column) -> Column:
        return bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def next_column(state: Column, j: Column) -> Column:
        v_pos, v_neg = state["rises"], state["falls"]
        is_equal = [
            _char_at(pattern, j - max_edits + bit) == _char_at(text, j)
            for bit in range(width)
        ]
        matches = sum(
            when(equal, 1 << bit).otherwise(0).cast("long")
            for bit, equal in enumerate(is_equal)
        )

        def zero_diagonal_deltas(match_mask: Column) -> Column:
            carries = (match_mask.bitwiseAND(v_pos) + v_pos).bitwiseXOR(v_pos)
            return carries.bitwiseOR(match_mask).bitwiseOR(v_neg).bitwiseAND(band_mask)

        def advance(d_zero: Column) -> Column:
            h_pos = v_neg.bitwiseOR(band_nor(d_zero, v_pos))
            h_neg = d_zero.bitwiseAND(v_pos)
            shifted = shiftright(d_zero, 1)
            edits = state["edits"] + (d_zero.bitwiseAND(diagonal_bit) == 0).cast("int")
            return make_state(
                h_neg.bitwiseOR(band_nor(shifted, h_pos)),
                shifted.bitwiseAND(h_pos),
                edits,
            )

        return when(state["edits"] > max_edits, state).otherwise(
            let(let(matches, zero_diagonal_deltas), advance)
        )

    initial = make_state(
        lit(band_mask - above_first_row), lit(above_first_row), F.abs(length_diff)
    )
    distance = aggregate(
        sequence(lit(1), count_characters(text)),
        initial,
        next_column,
        lambda state: state["edits"],
    )
    return when(F.length(text) > 0, distance).otherwise(length_diff)
