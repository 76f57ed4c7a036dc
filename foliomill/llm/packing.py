"""Pack documents into training sequences, splitting only those longer than one sequence.

Pieces of equal length are interchangeable, so the bin packing is planned on a histogram of piece
lengths. The plan is global, and its size depends on the capacity but not on the corpus size. Each
piece is then mapped to a slot in the plan using its rank by length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.llm.batches import map_slices
from foliomill.llm.tables import select_unique_texts
from foliomill.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from foliomill.operators.ordering import add_row_numbers
from foliomill.operators.partitioning import partition_by
from foliomill.workspace import materialize


class SequenceLayout(NamedTuple):
    """A layout shared by ``count`` sequences, with ``contents`` as (length, piece count) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def pack_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, token ``ids`` and their source ``pieces``."""
    return assemble_sequences(
        assign_pieces_to_sequences(split_into_pieces(docs, encoder, capacity), capacity)
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate assigned pieces into the sequences that :func:`pack_documents` returns."""
    piece_metadata = F.struct("offset", "length", "doc_id", "start")
    return assigned_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece_metadata)).alias("pieces"),
    )


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize each document and split those over ``capacity``, with the remainder piece first.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` within the document, ``length`` and ``ids``.
    A null or empty text yields one piece holding only the end token. See the package docs for
    ``doc_id`` handling.
    """

    def encode_and_split(doc_ids: list, texts: list) -> Iterator[tuple]:
        pieces = []
        for doc_id, encoded in zip(doc_ids, encoder(texts)):
            token_ids = np.frombuffer(encoded, TOKEN_ID_DTYPE)
            for piece_index, end in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                start = max(0, end - capacity)
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        return zip(*pieces)

    if capacity < 1:
        raise ValueError("capacity must be positive")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_unique_texts(docs), encode_and_split, schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` and a unique (doc_id, piece).

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in key order, so the result does not depend on the partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every length must be between 1 and {capacity}")
    key_cols = ["doc_id", "piece"]
    ranked = add_row_numbers(
        pieces.select("length", *key_cols), ["length", *key_cols], "rank"
    )
    locate = partial(
        _locate_pieces, _build_slot_table(plan_sequences(length_counts, capacity))
    )
    schema = "doc_id long, piece int, sequence_id long, offset long"
    assignments = map_slices(ranked.select(*key_cols, "rank"), locate, schema)
    return partition_by(pieces, *key_cols).join(assignments.hint("merge"), key_cols)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Bin-pack ``counts[length]`` pieces of each length into at most ``2 * capacity`` layouts.

    A sequence can hold at most two pieces longer than a third of the capacity, so those are paired
    first. The remaining pieces are packed using best-fit decreasing.
    """
    large_counts = Counter(
        {length: n for length, n in counts.items() if 3 * length > capacity}
    )
    layouts_by_gap: list[list[SequenceLayout]] = [[] for _ in range(capacity + 1)]
    for layout in _pair_large_pieces(large_counts, capacity):
        layouts_by_gap[
            capacity - sum(length * n for length, n in layout.contents)
        ].append(layout)
    layouts_by_gap[capacity].append(SequenceLayout(sum(counts.values()), ()))
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        _pack_best_fit(layouts_by_gap, length, counts[length])
    return [layout for layouts in layouts_by_gap[:capacity] for layout in layouts]


def _pair_large_pieces(remaining: Counter, capacity: int) -> Iterator[SequenceLayout]:
    """Greedily pair the longest remaining piece with the longest one that fits with it, if any."""
    lengths = sorted(remaining, reverse=True)
    for length in lengths:
        while remaining[length]:
            candidates = (
                n
                for n in lengths
                if n + length <= capacity and remaining[n] > (n == length)
            )
            paired_length = next(candidates, None)
            contents = Counter([length, paired_length] if paired_length else [length])
            count = min(
                remaining[n] // per_sequence for n, per_sequence in contents.items()
            )
            remaining.subtract(
                {n: count * per_sequence for n, per_sequence in contents.items()}
            )
            yield SequenceLayout(count, tuple(contents.items()))


def _pack_best_fit(
    layouts_by_gap: list[list[SequenceLayout]], length: int, n_pieces: int
) -> None:
    """Pack ``n_pieces`` pieces of ``length`` into the smallest gaps that fit, in place.

    A sequence remains the best fit after receiving a piece, so it gets as many as it can hold.
    """
    while n_pieces:
        gap = next(
            gap for gap in range(length, len(layouts_by_gap)) if layouts_by_gap[gap]
        )
        layout = layouts_by_gap[gap].pop()
        per_sequence = min(gap // length, n_pieces)
        n_filled = min(layout.count, n_pieces // per_sequence)
        layouts_by_gap[gap - per_sequence * length].append(
            SequenceLayout(n_filled, (*layout.contents, (length, per_sequence)))
        )
        if n_filled < layout.count:
            layouts_by_gap[gap].append(
                SequenceLayout(layout.count - n_filled, layout.contents)
            )
        n_pieces -= n_filled * per_sequence


def _build_slot_table(layouts: list[SequenceLayout]) -> np.ndarray:
    """Return one row per layout and piece length, in the order that ranked pieces fill them."""
    slots, first_sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            slots.append(
                (
                    length,
                    first_sequence_id,
                    offset,
                    per_sequence,
                    per_sequence * layout.count,
                )
            )
            offset += length * per_sequence
        first_sequence_id += layout.count
    return np.array(sorted(slots), np.int64)


def _locate_pieces(
    slots: np.ndarray, doc_ids: list, pieces: list, ranks: list
) -> tuple:
    slot_ends = slots[:, -1].cumsum()
    slot_index = np.searchsorted(slot_ends, ranks, side="right")
    length, first_sequence_id, offset, per_sequence, n_pieces = slots[slot_index].T
    sequence_index, position = np.divmod(
        ranks - (slot_ends[slot_index] - n_pieces), per_sequence
    )
    return (
        doc_ids,
        pieces,
        first_sequence_id + sequence_index,
        offset + position * length,
    )
