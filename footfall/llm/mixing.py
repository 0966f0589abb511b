"""Mix sources to target weights with Pfair scheduling (after Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into blocks with a fixed number of characters. Block j of a source with weight w
is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot takes the released block
with the earliest deadline. In every prefix of the mix, each source is therefore less than one block away from
its target share.

Weights are integer shares of a cycle of slots, after which the schedule repeats. One cycle is precomputed from
the weights alone, and each document's slot is derived from its offset within its source.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from footfall.functions.ranges import Ranges
from footfall.llm.arrays import let, integer_divide
from footfall.llm.corpus import document_key, get_unused_column_names, sanitise_text
from footfall.llm.ordering import get_shuffle_partitions, with_exclusive_prefix_sum

# Weights are quantised to WEIGHT_PARTS parts, or PARTS_PER_SOURCE per source if larger. Positive weights get at least one.
WEIGHT_PARTS = 10_000
PARTS_PER_SOURCE = 20

# Caps the cycle at 2.1 million slots, which limits the broadcast plan to about 20 MB.
MAX_SOURCES = 100_000

Source = str | None


def compute_damped_weights(sizes: Mapping[Source, int]) -> dict[Source, int]:
    """Weight sources by size, with square-root damping for sources larger than the mean."""
    mean = sum(sizes.values()) // max(len(sizes), 1)
    return {
        source: min(size, math.isqrt(size * mean)) for source, size in sizes.items()
    }


def build_pfair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in a cycle of ``sum(shares)`` slots. Ties go to the lowest source index."""
    cycle_length = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    release_heap = [(0, source) for source in range(len(shares))]
    deadline_heap = []
    for slot in range(cycle_length):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            deadline = (
                (len(slots[source]) + 1) * cycle_length + shares[source] - 1
            ) // shares[source]
            heapq.heappush(deadline_heap, (deadline, source))
        _, source = heapq.heappop(deadline_heap)
        slots[source].append(slot)
        heapq.heappush(
            release_heap, (len(slots[source]) * cycle_length // shares[source], source)
        )
    return slots


def with_mix_schedule(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_chars: int = 8192,
    seed: int = 0,
    output_col: str = "mix",
) -> DataFrame:
    """Add a struct column of ``weight, offset, block, release, deadline, slot, chosen``.

    ``offset`` is the number of characters before the document in its shuffled source, counting one extra for
    each document's end. A document belongs to the block in which it starts. The mix is ordered by ``slot``, then
    ``offset``. Sources are not oversampled, so the mix ends when the first source is exhausted; documents beyond
    that point keep their slots but are not ``chosen``.

    ``weights`` are relative character shares on any scale and default to ``compute_damped_weights``. Null is
    treated as a separate source. A source without a positive weight has no slots and is not chosen, and weights
    for sources without documents are ignored. Duplicate rows of a document are scheduled consecutively.
    """
    source = col("source").cast("string")
    size = length(sanitise_text()).cast("long") + 1
    sizes = dict(docs.groupBy(source).agg(F.sum(size)).take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    plans_df = _build_source_plans(
        docs.sparkSession,
        sizes,
        compute_damped_weights(sizes) if weights is None else weights,
    )

    temp_cols = sort_key_col, offset_col, plan_col = get_unused_column_names(
        docs, "place", "offset", "plan"
    )
    sort_key, offset, plan = map(col, temp_cols)
    # Compute all text-derived values before the shuffle, so the text is only shuffled if the caller selects it.
    shuffle_hash = xxhash64(lit(seed), document_key()).alias("lot")
    keyed_df = docs.withColumn(
        sort_key_col,
        struct(shuffle_hash, document_key().alias("document"), size.alias("size")),
    )
    range_id = let(
        sort_key.lot, Ranges.of_hashes(get_shuffle_partitions(docs.sparkSession)).number
    )
    block = integer_divide(offset, block_chars)
    mix = struct(
        zeroifnull(plan.share / plan.cycle).alias("weight"),
        offset.alias("offset"),
        block.alias("block"),
        integer_divide(block * plan.cycle, plan.share).alias("release"),
        integer_divide((block + 1) * plan.cycle + plan.share - 1, plan.share).alias(
            "deadline"
        ),
        (
            integer_divide(block, plan.share) * plan.cycle
            + plan.slots[block % plan.share]
        ).alias("slot"),
        (offset < zeroifnull(plan.quota)).alias("chosen"),
    )
    return (
        with_exclusive_prefix_sum(
            keyed_df, offset_col, sort_key.size, range_id, [sort_key], group=source
        )
        .join(
            broadcast(plans_df.select(struct("*").alias(plan_col))),
            source.eqNullSafe(plan.source),
            "left",
        )
        .withColumn(output_col, mix)
        .drop(*temp_cols)
    )


def select_mixed_documents(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_chars: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return the rows chosen by ``with_mix_schedule``, unchanged and in mix order."""
    (mix_col,) = get_unused_column_names(docs, "mix")
    mix = col(mix_col)
    return (
        with_mix_schedule(docs, weights, block_chars, seed, mix_col)
        .filter(mix.chosen)
        .orderBy(mix.slot, mix.offset)
        .drop(mix_col)
    )


def _build_source_plans(
    spark: SparkSession, sizes: Mapping[Source, int], weights: Mapping[Source, float]
) -> DataFrame:
    """Return each weighted source's ``share`` of the ``cycle``, its ``slots`` and its character ``quota``."""
    sources = sorted(
        (source for source in sizes if weights.get(source, 0) > 0), key=repr
    )
    exact_weights = [Fraction(weights[source]) for source in sources]
    total_weight = sum(exact_weights)
    num_parts = max(WEIGHT_PARTS, PARTS_PER_SOURCE * len(sources))
    if all(weight.denominator == 1 for weight in exact_weights):
        # Small integer weights, such as 1:1:1, need no rounding.
        num_parts = min(num_parts, total_weight)
    shares = [
        max(round(weight / total_weight * num_parts), 1) for weight in exact_weights
    ]
    chars_per_weight = min(
        (
            sizes[source] / weight
            for source, weight in zip(sources, exact_weights, strict=True)
        ),
        default=0,
    )
    columns = {
        "source": pa.array(sources, pa.string()),
        "share": pa.array(shares, pa.int64()),
        "cycle": pa.array([sum(shares)] * len(shares), pa.int64()),
        "slots": pa.array(build_pfair_schedule(shares), pa.list_(pa.int32())),
        "quota": pa.array(
            [math.ceil(weight * chars_per_weight) for weight in exact_weights],
            pa.int64(),
        ),
    }
    return spark.createDataFrame(pa.table(columns))
