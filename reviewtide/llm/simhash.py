"""SimHash fingerprinting and Hamming-radius near-duplicate search, using only built-in DataFrame functions.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002), and Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (WWW 2007).
"""

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.runtime import (
    WHITESPACE_CHARS,
    to_lossless_json,
    repartition_for_compute,
    text_or_empty,
    unwrap_row_struct,
)
from reviewtide.operators.scaling import (
    build_hot_key_condition,
    materialize,
    salted_join,
)

FINGERPRINT_BITS = 128
HAMMING_RADIUS = 6
KEY_BLOCKS = 2
TILE_SIZE = 256
_HALVES = "high", "low"


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its SimHash ``fingerprint`` (32 hex digits), preserving all rows and other columns.

    Each bit is a weighted majority vote over the hashes of the distinct lowercased words. Words are weighted by length,
    which downweights common words in any language without corpus statistics. Ties resolve to zero, and a text
    that is null or has no words gets an all-zero fingerprint.
    """
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name not in ("text", "fingerprint")
    ]
    row = F.struct(*passthrough_cols, F.lit("").alias("fingerprint")).alias("row")
    # The generated row id determines the shuffle partition, so sort first to ensure that a retried task
    # assigns the same ids regardless of input order.
    sorted_docs = docs.select(row, "text").sortWithinPartitions(
        F.xxhash64(to_lossless_json(F.col("row")), "text")
    )
    docs_with_ids = sorted_docs.withColumn("number", F.monotonically_increasing_id())
    words = F.explode(
        F.array_distinct(F.split(F.lower(text_or_empty()), f"[{WHITESPACE_CHARS}]+"))
    )
    word_hashes = docs_with_ids.select("number", "row", words.alias("word")).select(
        "number",
        "row",
        F.length("word").cast("long").alias("weight"),
        *(F.xxhash64(F.lit(half), "word").alias(half) for half in _HALVES),
    )
    # Each sum packs the counters for bits i and i + 32. Neither overflows, as a text has under 2**31 characters.
    # A text's words are aggregated map-side, so only these sums are shuffled.
    packed_sums = [
        F.array(
            *(
                F.sum(F.shiftright(half, bit).bitwiseAND(1 << 32 | 1) * F.col("weight"))
                for bit in range(32)
            )
        )
        for half in _HALVES
    ]
    bit_weights = word_hashes.groupBy("number", "row").agg(
        F.array(*packed_sums).alias("tallies"), F.sum("weight").alias("total")
    )

    def compute_majority_bits(packed_sum: Column, bit: Column) -> Column:
        counts = F.shiftright(packed_sum, 32), packed_sum % (1 << 32)
        upper, lower = (
            (2 * ones_weight > F.col("total")).cast("long") for ones_weight in counts
        )
        return F.call_function("shiftleft", F.shiftleft(upper, 32) + lower, bit)

    def sums_to_hex(half_sums: Column) -> Column:
        bits = F.aggregate(
            F.transform(half_sums, compute_majority_bits),
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseOR(x),
        )
        return F.lpad(F.hex(bits), 16, "0")

    return unwrap_row_struct(
        bit_weights,
        fingerprint=F.lower(F.array_join(F.transform("tallies", sums_to_hex), "")),
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return (
        1
        - _hamming_distance(_hex_to_bits(left), _hex_to_bits(right)) / FINGERPRINT_BITS
    )


def find_near_pairs(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of fingerprints within ``radius`` bits once, as ``fingerprint < other`` with its ``distance``.

    Identical fingerprints are deduplicated rather than paired, and nulls are ignored. Increasing ``key_blocks``
    produces more hash tables with smaller buckets.
    """
    neighbours = _find_neighbours(df, radius, key_blocks, tile).select(
        "bits", F.explode("near.bits").alias("other")
    )
    distance = _hamming_distance(F.col("bits"), F.col("other")).alias("distance")
    pairs = neighbours.select(
        _bits_to_hex("bits").alias("fingerprint"),
        _bits_to_hex("other").alias("other"),
        distance,
    )
    return pairs.filter(F.col("fingerprint") < F.col("other"))


def with_near_counts(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Add ``n_near``, the count of other rows with a ``fingerprint`` within ``radius`` bits, without exploding pairs."""
    df = materialize(df.select(F.struct("*").alias("row"), "fingerprint"))
    neighbour_count = F.aggregate(
        "near.copies", F.lit(0).cast("long"), lambda total, copies: total + copies
    )
    partial_counts = _find_neighbours(df, radius, key_blocks, tile).select(
        _bits_to_hex("bits"), neighbour_count
    )
    counts = (
        df.select("fingerprint", F.lit(1).alias("rows"))
        .union(partial_counts)
        .groupBy("fingerprint")
        .sum("rows")
    )
    joined = salted_join(
        df,
        counts,
        ["fingerprint"],
        build_hot_key_condition(df, ["fingerprint"]),
        "left",
    )
    return unwrap_row_struct(joined, n_near=F.col("`sum(rows)`") - 1)


def _find_neighbours(
    df: DataFrame, radius: int, key_blocks: int, tile: int
) -> DataFrame:
    """Return fingerprint ``bits`` with partial ``near`` arrays that together list each neighbour exactly once.

    The bits are split into ``radius + key_blocks`` blocks, so neighbours match on at least ``key_blocks`` of them.
    Each such block combination keys one hash table, and a pair is only emitted by the table of its first matching blocks.
    Buckets are compared in tiles of about ``tile`` fingerprints to distribute skewed buckets across tasks.
    """
    if radius < 0 or not 0 < key_blocks <= 63 - radius:
        raise ValueError(
            "The radius must not be negative, and there is room for 1 to 63 blocks."
        )
    num_blocks = radius + key_blocks
    masks = [
        (1 << FINGERPRINT_BITS * (block + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]

    def build_bucket_key(block_ids: tuple[int, ...]) -> Column:
        key = F.xxhash64(
            *_apply_mask(F.col("bits"), sum(masks[block] for block in block_ids))
        )
        return F.struct(
            F.lit(sum(1 << block for block in block_ids)).cast("long").alias("blocks"),
            key.alias("key"),
        )

    fingerprint_counts = (
        df.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
    )
    fingerprint_counts = materialize(
        repartition_for_compute(
            fingerprint_counts.select(
                _hex_to_bits(F.col("fingerprint")).alias("bits"), "copies"
            ),
            "bits",
        )
    )
    entries = fingerprint_counts.select(
        "*",
        F.inline(
            F.array(*map(build_bucket_key, combinations(range(num_blocks), key_blocks)))
        ),
    )
    bucket_keys = ["blocks", "key"]
    bucket_sizes = entries.groupBy(bucket_keys).count().filter(F.col("count") > 1)
    tiles = materialize(
        entries.join(bucket_sizes, bucket_keys)
        .groupBy(
            *bucket_keys,
            F.pmod(F.xxhash64("bits"), F.ceil(F.col("count") / tile)).alias("tile"),
            "count",
        )
        .agg(F.collect_list(F.struct("bits", "copies")).alias("members"))
    )
    other_tile_id = F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / tile) - 1))
    left_tiles = tiles.select(
        *bucket_keys, "tile", other_tile_id.alias("partner"), "members"
    )
    right_tiles = left_tiles.toDF(*bucket_keys, "partner", "tile", "others")
    join_keys = [*bucket_keys, "tile", "partner"]
    candidates = (
        repartition_for_compute(left_tiles, *join_keys)
        .join(repartition_for_compute(right_tiles, *join_keys), join_keys)
        .select("blocks", "others", F.inline("members"))
    )

    def is_canonical_match(other: Column) -> Column:
        xor_bits = F.struct(
            *(
                F.col("bits")[half].bitwiseXOR(other.bits[half]).alias(half)
                for half in _HALVES
            )
        )
        matching_blocks = F.array(
            *(
                F.when(_is_zero_under_mask(xor_bits, mask), 1 << block)
                for block, mask in enumerate(masks)
            )
        )
        first_matching_blocks = F.aggregate(
            F.slice(F.array_compact(matching_blocks), 1, key_blocks),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return _hamming_distance(F.col("bits"), other.bits).between(1, radius) & (
            first_matching_blocks == F.col("blocks")
        )

    # Wrapping in explode stops the optimizer from duplicating the comparisons in the filter below.
    neighbours = F.explode(F.array(F.filter("others", is_canonical_match))).alias(
        "near"
    )
    return candidates.select("bits", neighbours).filter(F.size("near") > 0)


def _hex_to_bits(fingerprint: Column) -> Column:
    halves = (
        F.conv(F.substring(fingerprint, start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    return F.struct(*(value.alias(half) for half, value in zip(_HALVES, halves)))


def _bits_to_hex(bits_col: str) -> Column:
    return F.lower(
        F.concat(*(F.lpad(F.hex(F.col(bits_col)[half]), 16, "0") for half in _HALVES))
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return reduce(
        operator.add,
        (F.bit_count(left[half].bitwiseXOR(right[half])) for half in _HALVES),
    )


def _apply_mask(bits: Column, mask: int) -> list[Column]:
    signed_masks = (
        int.from_bytes(mask.to_bytes(16)[start : start + 8], signed=True)
        for start in (0, 8)
    )
    return [
        bits[half].bitwiseAND(half_mask)
        for half, half_mask in zip(_HALVES, signed_masks)
    ]


def _is_zero_under_mask(bits: Column, mask: int) -> Column:
    high, low = _apply_mask(bits, mask)
    return high.bitwiseOR(low) == 0
