"""Find training documents that overlap a benchmark, allowing for word substitutions.

A *spaced seed* is the hash of the words at the marked positions of a fixed mask. The masks are chosen so that,
wherever the substitutions in an overlap fall, at least one mask placement avoids them all. Corpus seeds are joined
to benchmark seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tillstream.frames import evaluate_once, materialize
from tillstream.llm.documents import drop_rows_by_key, row_key, sanitize_text
from tillstream.operators.skew import find_hot_keys, fits_broadcast, join_lookup
from tillstream.session import get_parallelism

# The Bloom filter of benchmark seeds has at most this many 64-bit blocks, regardless of benchmark size.
_BLOOM_FILTER_BLOCKS = 1 << 20
_BITS_PER_SEED = 4


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` consecutive aligned words have at most ``substitutions`` mismatches.

    Words are the matches of ``word_pattern`` in the lower-cased text. A benchmark item that is too short for the
    rule must match in full, and one shorter than every mask is ignored as too common a phrase. In a mask, ``#`` marks
    a hashed word and ``-`` an ignored one. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    word_pattern: str = r"[\p{L}\p{M}\p{N}]+"

    def __post_init__(self) -> None:
        if self.window > 31 or not all(
            mask.startswith("#") and mask.endswith("#") for mask in self.masks
        ):
            raise ValueError(
                "A window has at most 31 words, and a mask begins and ends with '#'."
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at the positions {substituted}."
                )

    @property
    def around(self) -> range:
        """The offsets, relative to a seed, of all words that can share a window with it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


@dataclass(frozen=True, eq=False)
class Benchmark:
    """Benchmark test items. Items are deduplicated by their words, keeping the smallest id; null texts are ignored."""

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    rule: OverlapRule = field(default_factory=OverlapRule)


def find_overlaps(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per overlapping pair of document and ``item_id``.

    ``first_word`` and ``last_word`` are the overlap's zero-based word positions in the document, and ``equal_words``
    is the number of matching words in the best window. Duplicate rows are reported once.
    """
    return (
        _compute_overlaps(docs, benchmark, id_col, text_col)
        .drop("key")
        .withColumnRenamed("id", id_col)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, a ``contaminated`` flag and ``n_items``, the number of benchmark items it overlaps.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with null or duplicate ids are
    each checked on their own text. Other columns are ignored, and empty input returns no rows.
    """
    counts = materialize(
        _compute_overlaps(docs, benchmark, id_col, text_col).groupBy("key").count()
    )
    keyed = docs.select(col(id_col).alias("id"), row_key(id_col, text_col).alias("key"))
    overlap_count = coalesce("count", lit(0))
    flags = [(overlap_count > 0).alias("contaminated"), overlap_count.alias("n_items")]
    return join_lookup(keyed, counts, ["key"]).select(col("id").alias(id_col), *flags)


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` marks as contaminated, preserving all columns."""
    contaminated_keys = materialize(
        _compute_overlaps(docs, benchmark, id_col, text_col).select("key").distinct()
    )
    return drop_rows_by_key(docs, row_key(id_col, text_col), contaminated_keys)


def _compute_overlaps(
    docs: DataFrame, benchmark: Benchmark, id_col: str, text_col: str
) -> DataFrame:
    rule = benchmark.rule
    index = materialize(_index(benchmark))
    tokenized = docs.select(
        col(id_col).alias("id"),
        row_key(id_col, text_col).alias("key"),
        _tokenize(text_col, rule),
    )
    candidates = _apply_bloom_filter(
        _extract_seeds(evaluate_once(tokenized, ["key", "words"]), rule), index
    )
    # Materializing the few hits keeps verification out of the per-word loop, so the JVM can JIT-compile that loop.
    context_start = greatest(col("place") + rule.around.start, lit(0))
    context_cols = [
        F.slice("words", context_start + 1, len(rule.around)).alias("words"),
        (col("place") - context_start).alias("place"),
    ]
    hits = materialize(
        candidates.select(
            "id", "key", "seed", context_start.alias("first"), *context_cols
        )
    )
    hits = _join_index(hits, index)

    match_bits = (
        when(_word_at_offset(offset) == get("theirs", i), 1 << i).otherwise(0)
        for i, offset in enumerate(rule.around)
    )
    hits = evaluate_once(
        hits.withColumn("equal", sum(match_bits, lit(0).cast("long"))), ["equal"]
    )
    shifts = range(len(rule.around) - rule.window + 1)
    windows = [
        col("equal").bitwiseAND((2**rule.window - 1) << shift) for shift in shifts
    ]
    best_window = array_max(
        array(
            *(
                struct(bit_count(bits).alias("count"), bits.alias("bits"))
                for bits in windows
            )
        )
    )
    verified = hits.withColumn("best", best_window).filter("best.count >= needed")
    bits = col("best.bits")
    base_offset = col("first") + col("place") + (rule.around.start - 1)
    return verified.groupBy("id", "key", "item_id").agg(
        F.min(base_offset + length(F.bin(bits.bitwiseAND(-bits)))).alias("first_word"),
        F.max(base_offset + length(F.bin(bits))).alias("last_word"),
        F.max("best.count").alias("equal_words"),
    )


def _index(benchmark: Benchmark) -> DataFrame:
    rule = benchmark.rule
    items = benchmark.items.groupBy(_tokenize(benchmark.text_col, rule)).agg(
        F.min(benchmark.id_col).alias("item_id")
    )
    min_matches = least(size("words"), lit(rule.window - rule.substitutions))
    context_words = array(*map(_word_at_offset, rule.around))
    return (
        _extract_seeds(items, rule)
        .select(
            "seed",
            "item_id",
            min_matches.alias("needed"),
            context_words.alias("theirs"),
        )
        .distinct()
    )


def _apply_bloom_filter(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Drop nearly all seeds absent from the benchmark, with no false negatives and without shuffling ``seeds``.

    Uses a blocked Bloom filter: each seed maps to one block and a few bits within it.
    """
    block = shiftrightunsigned("seed", 6 * _BITS_PER_SEED) % _BLOOM_FILTER_BLOCKS
    bit_positions = (
        shiftrightunsigned("seed", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_SEED)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = index.groupBy(block.alias("sieve_row")).agg(
        bitwise_not(bit_or(bits)).alias("unset")
    )
    return seeds.join(
        broadcast(bloom_filter),
        (block == col("sieve_row")) & (bits.bitwiseAND(col("unset")) == 0),
    )


def _join_index(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Join hits to the benchmark index on ``seed``, salting hot keys if the index is too large to broadcast."""
    if fits_broadcast(index):
        return hits.join(broadcast(index), "seed")
    is_hot = find_hot_keys(hits, ["seed"])
    if is_hot is None:
        return hits.join(index, "seed")
    num_salts = when(is_hot, get_parallelism(hits.sparkSession)).otherwise(1)
    salted_index = index.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return hits.withColumn("salt", pmod(F.hash("key", "first"), num_salts)).join(
        salted_index, ["seed", "salt"]
    )


def _tokenize(text_col: str, rule: OverlapRule) -> Column:
    return regexp_extract_all(
        lower(sanitize_text(text_col)), lit(rule.word_pattern), 0
    ).alias("words")


def _extract_seeds(tokenized: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one seed per mask and position (``place``) in ``words``. Seeds that run past the end fail verification."""
    last_position = size("words") - min(map(len, rule.masks))
    positions = tokenized.withColumn(
        "place", explode(when(last_position >= 0, sequence(lit(0), last_position)))
    )
    seeds = (
        xxhash64(lit(mask_id), *map(_word_at_offset, _mask_offsets(mask)))
        for mask_id, mask in enumerate(rule.masks)
    )
    return positions.withColumn("seed", explode(array(*seeds)))


def _word_at_offset(offset: int) -> Column:
    return get("words", col("place") + offset)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]
