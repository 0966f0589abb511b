"""Convert chat logs to training text: deduplicate cumulative snapshots, then apply a chat template.

A service that logs the full history with every request stores each conversation many times, a few turns
longer each time. Only the longest of these snapshots should be used for training.

The input has one row per turn: ``conv_id, turn, role, text``. Rows with a null ``conv_id`` are dropped, and
duplicate rows count once. Null text is treated as empty, a null role as ``unknown``, and a null turn sorts
first. Ties on turn number are broken by a digest of role and text. When comparing conversations, only the
order of the turn numbers matters, not their values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    greatest,
    lead,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from footfall.llm.arrays import integer_divide, prefix_scan
from footfall.llm.corpus import CheckpointManager, sanitise_text

# Split conversations into parts of this many turn numbers, so no task has to hold an unbounded conversation.
TURNS_PER_PART = 1024

# The two halves of a 128-bit rolling hash.
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def find_maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a prefix of a longer one.

    Among identical conversations, the smallest id is kept. Conversations that diverge after a common prefix
    are all kept. Only hashes are shuffled, and widely shared prefixes are deduplicated map-side.
    """
    with CheckpointManager(turns.sparkSession, "chats") as checkpoints:
        prefixes = checkpoints.save(
            _compute_prefix_hashes(_normalise_turns(turns, turns_per_part))
        )
        complete = (
            prefixes.filter("is_whole")
            .groupBy(*_HASH_LANES)
            .agg(F.min("conv_id").alias("conv_id"))
        )
        proper_prefixes = (
            prefixes.filter(~col("is_whole")).select(*_HASH_LANES).distinct()
        )
        return checkpoints.result(
            checkpoints.save(
                complete.join(proper_prefixes, list(_HASH_LANES), "left_anti").select(
                    "conv_id"
                )
            )
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as ``conv_id, part, n_turns, text, trained_spans``.

    ``part`` is the turn number divided by ``turns_per_part``, so a typical conversation is one row with part 0.
    ``trained_spans`` holds the start and exclusive end, in code points, of each message from the trained role.
    """
    maximal_ids = find_maximal_conversations(turns, turns_per_part)
    normalised_turns = _normalise_turns(turns, turns_per_part)
    # Join on the grouping key so the text is shuffled only once.
    parts = (
        normalised_turns.select("conv_id", "part")
        .distinct()
        .join(maximal_ids, "conv_id", "left_semi")
    )
    grouped = (
        normalised_turns.join(parts, ["conv_id", "part"], "left_semi")
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_set(struct("turn", _turn_digest(), "role", "text"))
            ).alias("turns")
        )
    )
    return grouped.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        *_render_template(template),
    )


def _normalise_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn = col("turn").cast("long")
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        integer_divide(greatest(turn, lit(0)), turns_per_part).alias("part"),
        turn.alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        sanitise_text().alias("text"),
    )


def _turn_digest() -> Column:
    content = concat_ws(":", length("role"), "role", "text")
    return F.left(sha2(content, 256), lit(32)).alias("digest")


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return one row per turn with the hash of the conversation so far; ``is_whole`` marks the last turn.

    The rolling hash is the XOR of each turn's digest hashed with its position, so a part only needs the turn
    count and hash of the preceding parts.
    """
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_hash(lane: str) -> Column:
        hashes = transform(
            "turns",
            lambda turn, index: xxhash64(lit(lane), col("before") + index, turn.digest),
        )
        return prefix_scan(hashes, lambda left, right: left.bitwiseXOR(right))

    return (
        turns.groupBy("conv_id", "part")
        .agg(sort_array(collect_set(struct("turn", _turn_digest()))).alias("turns"))
        .withColumn("before", zeroifnull(F.sum(size("turns")).over(preceding_parts)))
        .withColumns({lane: rolling_hash(lane) for lane in _HASH_LANES})
        .withColumns(
            {
                f"{lane}_before": bit_xor(element_at(lane, -1)).over(preceding_parts)
                for lane in _HASH_LANES
            }
        )
        .withColumn(
            "last", when(lead("part").over(part_window).isNull(), size("turns") - 1)
        )
        .select("*", posexplode_outer(arrays_zip(*_HASH_LANES)).alias("index", "hash"))
        .select(
            "conv_id",
            col("index").eqNullSafe(col("last")).alias("is_whole"),
            *[
                col("hash")[lane].bitwiseXOR(zeroifnull(f"{lane}_before")).alias(lane)
                for lane in _HASH_LANES
            ],
        )
    )


def _render_template(template: ChatTemplate) -> list[Column]:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.before_role), turn.role, lit(template.after_role))
        return concat(header, turn.text, lit(template.after_text))

    def trained_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_text)
        span = struct((end - length(turn.text)).alias("start"), end.alias("end"))
        return when(turn.role == template.trained_role, span)

    turn_ends = prefix_scan(
        transform("turns", lambda turn: length(render_turn(turn))),
        lambda left, right: left + right,
    )
    return [
        array_join(transform("turns", render_turn), "").alias("text"),
        array_compact(zip_with("turns", turn_ends, trained_span)).alias(
            "trained_spans"
        ),
    ]
