"""Length-limited canonical Huffman coding, vectorised over rows of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from footfall.llm.ragged import Ragged, lengths_to_offsets

# A code must fit in the four-byte window starting at the byte that holds its first bit.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, limited to ``max_bits``. Ids that never occur get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). On equal counts, the lower id is treated
    as less frequent.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    leaf_masks, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], packages])
        order = np.argsort(merged, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = merged[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical Huffman code: codes are assigned in order of length, then id, so the lengths alone define it.

    Each row is byte-aligned and written most significant bit first. A checkpoint stores the bit offset of every
    ``block_ids``-th id within its row, so each block can be decoded independently.
    """

    lengths: np.ndarray
    block_ids: int

    def encode(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return the encoded bytes and the checkpoints of each row."""
        bit_offsets = lengths_to_offsets(self.lengths[ids.values])
        row_bit_offsets = bit_offsets[ids.offsets]
        byte_offsets = lengths_to_offsets((np.diff(row_bit_offsets) + 7) // 8)
        bit_positions = bit_offsets[:-1] + ids.spread(
            (8 * byte_offsets - row_bit_offsets)[:-1]
        )

        # Add each code to a 64-bit window starting at its 32-bit word, then carry the overflow into the next word.
        windows = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            windows,
            bit_positions >> 5,
            self._left_aligned[ids.values] >> (bit_positions & 31).view(np.uint64),
        )
        words = (windows >> 32).astype(np.uint32)
        words[1:] |= windows[:-1].astype(np.uint32)
        encoded = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]

        blocks = self._blocks(ids.lengths)
        block_starts = blocks.spread(ids.offsets[:-1]) + blocks.values * self.block_ids
        return Ragged(encoded, byte_offsets), Ragged(
            bit_offsets[block_starts] - blocks.spread(row_bit_offsets[:-1]),
            blocks.offsets,
        )

    def decode(
        self, encoded: Ragged, checkpoints: np.ndarray, counts: np.ndarray
    ) -> Ragged:
        """Decode ``counts`` ids per row, given the checkpoints of the consecutive blocks that contain them.

        All blocks are decoded in lockstep, with one table lookup on their next bits per step.
        """
        blocks = self._blocks(counts)
        padded = np.append(encoded.values, np.zeros(4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        bit_positions = 8 * blocks.spread(encoded.offsets[:-1]) + checkpoints
        block_sizes = np.minimum(
            blocks.spread(counts) - blocks.values * self.block_ids, self.block_ids
        )
        entries = np.empty((block_sizes.max(initial=0), len(bit_positions)), np.uint32)
        for entry in entries:
            next_bits = windows.take(bit_positions >> 3, mode="clip") >> (
                32 - self._longest - (bit_positions & 7)
            )
            entry[:] = self._table[next_bits & (2**self._longest - 1)]
            bit_positions += entry & 31
        is_valid = np.arange(len(entries)) < block_sizes[:, None]
        return Ragged(
            (entries.T[is_valid] >> 5).astype("<u4", copy=False),
            lengths_to_offsets(counts),
        )

    def _blocks(self, counts: np.ndarray) -> Ragged:
        return Ragged.counting((counts + self.block_ids - 1) // self.block_ids)

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _in_code_order(self) -> np.ndarray:
        return np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]

    @cached_property
    def _table_entries(self) -> np.ndarray:
        """The number of lookup table entries per code, i.e. the maximum-length bit strings it is a prefix of."""
        return 1 << (self._longest - self.lengths[self._in_code_order].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_code_order] = lengths_to_offsets(self._table_entries)[:-1]
        return codes << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit string to its first id, with the code length in the low 5 bits."""
        entries = self._in_code_order << 5 | self.lengths[self._in_code_order]
        return np.resize(
            np.repeat(entries.astype(np.uint32), self._table_entries), 2**self._longest
        )
