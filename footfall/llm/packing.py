"""Pack documents into nearly full training sequences with balanced compute cost.

Attention does not cross document boundaries, so the cost of a piece of n tokens has a linear and a quadratic
term in n. Packing by length alone gives some sequences one long piece and others many short ones, and every
training step then waits for the slowest sequence.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.arrays import integer_divide
from footfall.llm.corpus import doc_id
from footfall.llm.ragged import Ragged, lengths_to_offsets
from footfall.llm.vocabulary import Vocabulary, encoder_of, token_ids

# Size of the sequence id range reserved for each batch.
_IDS_PER_BATCH = 2**28


class Placement(NamedTuple):
    """An assignment of ``length`` tokens of a piece, beginning at token ``start``, to a sequence at ``offset``."""

    piece: int
    start: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of up to ``sequence_tokens`` tokens.

    ``attention_parity`` is the length at which a piece's quadratic cost equals its linear cost; for a transformer,
    about six times its hidden size. Pieces are never split to fill a gap shorter than ``shortest_cut``. Each task
    balances pools of at most ``pool_pieces`` pieces, which bounds its memory usage.
    """

    sequence_tokens: int = 2048
    attention_parity: int = 6144
    shortest_cut: int = 8
    pool_pieces: int = 4096

    def cost(self, num_tokens: int | Column) -> float | Column:
        """Estimate the compute cost of a piece, in units of one token's linear cost."""
        return num_tokens + num_tokens * num_tokens / self.attention_parity

    def pack(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        eos_id: int,
        batch: Column | None = None,
    ) -> DataFrame:
        """Tokenise every row, append ``eos_id``, and assign each token to exactly one piece of a sequence.

        Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` for each piece, with the ids encoded
        as little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``, and duplicate rows of
        a document are all packed. Token ids are shuffled once; the text is never shuffled.

        Only documents with the same ``batch``, a number from 0 to 2 ** 35, share sequences. By default, batches
        are assigned by hash. Sequence ids increase with the batch, but are not consecutive.
        """
        dtype = encoder_of(vocabulary).dtype
        batch_id = zeroifnull(lit(batch).cast("long")).alias("batch")
        tokens_df = docs.select(doc_id(), batch_id, "text").withColumn(
            "ids", token_ids("text", vocabulary, eos_id)
        )
        pieces_df = self._cut_to_length(tokens_df, dtype.itemsize)
        if batch is None:
            num_batches = 2 * docs.count() // self.pool_pieces + 1
            pieces_df = pieces_df.withColumn(
                "batch", pmod(xxhash64("doc_id", "start", "ids"), lit(num_batches))
            )
        rank = (
            row_number().over(
                Window.partitionBy("batch").orderBy(
                    "doc_id", "doc_tokens", "start", "ids"
                )
            )
            - 1
        )
        pooled_df = pieces_df.withColumn("rank", rank).withColumn(
            "pool", integer_divide(col("rank"), self.pool_pieces)
        )

        def pack_pool(pool: pa.Table) -> pa.Table:
            return self._pack_pool(pool.sort_by("rank"), dtype)

        schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
        return pooled_df.groupBy("batch", "pool").applyInArrow(pack_pool, schema)

    def in_stored_order(self) -> Column:
        """Return a ``batch`` expression that keeps adjacent rows together, for a table read directly from files."""
        row_idx = monotonically_increasing_id() % 2**33
        return (
            spark_partition_id().cast("long") * 4096
            + integer_divide(2 * row_idx, self.pool_pieces) % 4096
        )

    def sequences(self, pieces_df: DataFrame, pad_id: int) -> DataFrame:
        """Concatenate packed pieces into rows of ``sequence_id, lengths, cost, ids``.

        The ids are padded to ``sequence_tokens``, unless the token count is already a power of two.
        """
        sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
        concatenated_ids = aggregate(
            col("pieces").ids, lit(b""), lambda acc, ids: concat(acc, ids)
        )
        padded_length = (
            when(bit_count("tokens") == 1, col("tokens"))
            .otherwise(self.sequence_tokens)
            .cast("int")
        )
        padded_ids = rpad(
            concatenated_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
        )
        return (
            pieces_df.withColumn("cost", self.cost(col("length")))
            .groupBy("sequence_id")
            .agg(
                sorted_pieces.alias("pieces"),
                F.sum("length").alias("tokens"),
                F.sum("cost").alias("cost"),
            )
            .select(
                "sequence_id",
                col("pieces")["length"].alias("lengths"),
                "cost",
                padded_ids.alias("ids"),
            )
        )

    def balance(self, lengths: Sequence[int]) -> Iterator[Placement]:
        """Assign each piece, longest first, to the lowest-cost sequence it fits in. Ties go to the first sequence.

        Starts with the minimum number of sequences that can hold all pieces. If a piece fits in none, its prefix
        fills the largest gap and the remainder is requeued, so a new sequence is opened only when no usable gap remains.
        """
        capacity = self.sequence_tokens
        pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
        num_sequences = (sum(lengths) + capacity - 1) // capacity
        # Piece lengths never increase, so a sequence with room for one piece has room for any later piece.
        cost_heap = []
        fill_heap = [(0, sequence, 0.0) for sequence in range(num_sequences)]
        while pending:
            neg_length, piece, start = heapq.heappop(pending)
            length = -neg_length
            while fill_heap and fill_heap[0][0] + length <= capacity:
                heapq.heappush(cost_heap, heapq.heappop(fill_heap)[::-1])
            if cost_heap:
                cost, sequence, filled = heapq.heappop(cost_heap)
            elif capacity - fill_heap[0][0] >= max(self.shortest_cut, 1):
                filled, sequence, cost = heapq.heappop(fill_heap)
                heapq.heappush(
                    pending,
                    (capacity - filled - length, piece, start + capacity - filled),
                )
                length = capacity - filled
            else:
                filled, sequence, cost, num_sequences = (
                    0,
                    num_sequences,
                    0.0,
                    num_sequences + 1,
                )
            yield Placement(piece, start, length, sequence, filled)
            heapq.heappush(
                fill_heap, (filled + length, sequence, cost + self.cost(length))
            )

    def _cut_to_length(self, tokens_df: DataFrame, bytes_per_id: int) -> DataFrame:
        def slice_piece(start: Column) -> Column:
            ids = substring(
                "ids",
                (start * bytes_per_id + 1).cast("int"),
                self.sequence_tokens * bytes_per_id,
            )
            return struct(start.alias("start"), ids.alias("ids"))

        starts = F.sequence(lit(0), col("doc_tokens") - 1, lit(self.sequence_tokens))
        counted_df = tokens_df.withColumn(
            "doc_tokens", integer_divide(F.length("ids"), bytes_per_id)
        )
        return counted_df.select(
            "doc_id", "batch", "doc_tokens", inline(transform(starts, slice_piece))
        )

    def _pack_pool(self, pool: pa.Table, dtype: np.dtype) -> pa.Table:
        ids = Ragged.of_bytes(pool["ids"].combine_chunks(), dtype)
        piece, start, length, sequence, offset = np.array(
            sorted(self.balance(ids.lengths.tolist()))
        ).T
        # A pool produces at most two sequences per input piece, so the id ranges of pools do not overlap.
        first_sequence_id = (
            pool["batch"][0].as_py() * _IDS_PER_BATCH + 2 * pool["rank"][0].as_py()
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(piece),
                "start": pool["start"].to_numpy()[piece] + start,
                "length": length,
                "doc_tokens": pool["doc_tokens"].take(piece),
                "sequence_id": first_sequence_id + sequence,
                "offset": offset,
                "ids": Ragged(
                    ids.values.astype("<u4"), lengths_to_offsets(length)
                ).to_binary(),
            }
        )
