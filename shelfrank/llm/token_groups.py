"""Bounded groups of token sets, with overlap bounds based on the token union and exact overlap counts."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import segment_ids, segment_positions

GROUP_SCHEMA = (
    "nodes array<bigint>, copies array<bigint>, sizes array<bigint>, counts array<bigint>, tokens array<bigint>, "
    "entries array<int>"
)

# Tokens in at most this many groups are cheap to look up, so they are always probed. This tightens the bounds.
_FEW_GROUPS_THRESHOLD = 8

_COLUMNS_PER_BLOCK = 1024


class Group(NamedTuple):
    """A dictionary-encoded collection of distinct token sets, called members.

    Attributes:
        nodes: The id of each member.
        copies: The number of documents with each member's token set.
        sizes: The size of each member's full token set.
        counts: The number of entries stored for each member.
        tokens: The union of the members' tokens.
        entries: Each member's tokens as indices into ``tokens``, concatenated in member order.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    entries: np.ndarray

    @classmethod
    def of_sets(
        cls, nodes: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> Self:
        """Build a group from token sets."""
        sizes = np.array([len(tokens) for tokens in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        return cls(
            nodes,
            copies,
            sizes,
            sizes,
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
        )

    @classmethod
    def of_row(cls, row: pa.StructScalar) -> Self:
        """Deserialize a row produced by :meth:`as_row`."""
        stored = cls(*(row[name].values.to_numpy() for name in cls._fields))
        return stored._replace(entries=np.cumsum(stored.entries))

    def as_row(self, group_id: int, **extra_arrays: np.ndarray) -> pa.RecordBatch:
        """Serialize to a row of ``group``, ``GROUP_SCHEMA`` and extra arrays, delta-encoding entries for compression."""
        arrays = (
            self._replace(
                entries=np.diff(self.entries, prepend=0).astype(np.int32)
            )._asdict()
            | extra_arrays
        )
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.record_batch({"group": [group_id], **columns})

    def places_of(self, tokens: np.ndarray | pa.Array) -> np.ndarray:
        """Return the index of each token in the token union, or -1 if absent."""
        return pc.index_in(tokens, pa.array(self.tokens)).fill_null(-1).to_numpy()

    def spare(self, is_available: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return each member's slack: its available token count minus the minimum overlap the threshold requires."""
        n_available = np.bincount(
            segment_ids(self.counts)[is_available[self.entries]],
            minlength=len(self.nodes),
        )
        return n_available + (
            -self.sizes * threshold.numerator // threshold.denominator
        )

    def qualifying(self, is_available: np.ndarray, threshold: Fraction) -> Self:
        """Return the members that could reach the threshold with the available tokens, pruned to those tokens."""
        member_indices = segment_ids(self.counts)
        member_mask = self.spare(is_available, threshold) >= 0
        entry_mask = member_mask[member_indices] & is_available[self.entries]
        encoded = pa.array(self.tokens[self.entries[entry_mask]]).dictionary_encode()
        counts = np.bincount(member_indices[entry_mask], minlength=len(member_mask))
        member_fields = (
            values[member_mask]
            for values in (self.nodes, self.copies, self.sizes, counts)
        )
        return Group(
            *member_fields, encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        )

    def probes(self, group_freqs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Select probe tokens, given each token's group frequency. A group with none of them cannot match any member.

        This is prefix filtering: a match can lack at most ``slack`` tokens, so the ``slack + 1`` rarest are enough.
        """
        member_indices = segment_ids(self.counts)
        slack = self.spare(np.ones(len(self.tokens), bool), threshold)
        rarest_first = self.entries[
            np.lexsort(
                (self.tokens[self.entries], group_freqs[self.entries], member_indices)
            )
        ]
        is_probed = group_freqs <= _FEW_GROUPS_THRESHOLD
        is_probed[
            rarest_first[segment_positions(self.counts) <= slack[member_indices]]
        ] = True
        return self.tokens[is_probed]

    def similar(self, other: Self, threshold: Fraction) -> np.ndarray:
        """Return a mask of the member pairs across both groups that meet the Jaccard threshold, excluding self-pairs."""
        overlaps = self._overlaps(other)
        union_sizes = self.sizes[:, None] + other.sizes - overlaps
        return (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ) & (self.nodes[:, None] != other.nodes)

    def _overlaps(self, other: Self) -> np.ndarray:
        """Count pairwise overlaps by multiplying the incidence matrices in column blocks, skipping empty rows."""
        other_columns = self.places_of(other.tokens)[other.entries]
        is_common = np.bincount(
            other_columns[other_columns >= 0], minlength=len(self.tokens)
        ) > (other is self)
        column_map = np.append(np.where(is_common, np.cumsum(is_common) - 1, -1), -1)
        block_offsets = np.arange(
            0, is_common.sum() + _COLUMNS_PER_BLOCK, _COLUMNS_PER_BLOCK
        )
        block_iters = (
            _iter_incidence_blocks(
                segment_ids(self.counts), column_map[self.entries], block_offsets
            ),
            _iter_incidence_blocks(
                segment_ids(other.counts), column_map[other_columns], block_offsets
            ),
        )
        overlaps = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        for (left_rows, left_block), (right_rows, right_block) in zip(*block_iters):
            overlaps[np.ix_(left_rows, right_rows)] += (
                left_block @ right_block.T
            ).astype(np.int64)
        return overlaps


def _iter_incidence_blocks(
    rows: np.ndarray, columns: np.ndarray, block_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the non-empty row indices and their binary incidence matrix for each block of columns."""
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    order = np.argsort(columns)
    for start, end in pairwise(np.searchsorted(columns[order], block_offsets)):
        block_entries = order[start:end]
        is_nonempty = np.bincount(rows[block_entries]) > 0
        matrix = np.zeros((is_nonempty.sum(), _COLUMNS_PER_BLOCK), np.float32)
        matrix[
            np.cumsum(is_nonempty)[rows[block_entries]] - 1,
            columns[block_entries] % _COLUMNS_PER_BLOCK,
        ] = 1
        yield np.flatnonzero(is_nonempty), matrix
