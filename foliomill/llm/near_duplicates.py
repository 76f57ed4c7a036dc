"""Near-duplicate detection with circulant MinHash.

Classic MinHash needs one permutation per signature coordinate. This variant uses only two: the
first permutes the shingles, and the second, circularly shifted by one position per coordinate,
ranks them (Li and Li, "C-MinHash: improving minwise hashing with circulant permutation", 2022).
All ranks of a shingle are then contiguous in memory and can be looked up rather than computed.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.llm.linking import JaccardSimilarity, group_by_similarity
from foliomill.llm.tables import deduplicate_by_key
from foliomill.operators.joins import broadcast_if_small
from foliomill.workspace import materialize

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * band_rows`` from shingles hashed into ``universe``.

    A pair with Jaccard index ``j`` shares no band with probability
    ``(1 - j ** band_rows) ** bands``: by default 5 in 10 million at 0.8, and 1 in 10^16 at 0.9.
    Use fewer rows per band for a lower similarity threshold.
    """

    bands: int = 48
    band_rows: int = 6
    universe: int = 1 << 20
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and the ranks of each position under every circular shift."""
        rng = np.random.default_rng(self.seed)
        initial_perm, rank_perm = (
            rng.permutation(self.universe).astype(np.uint32) for _ in range(2)
        )
        n_shifts = self.bands * self.band_rows
        return initial_perm, sliding_window_view(
            np.resize(rank_perm, self.universe + n_shifts - 1), n_shifts
        )

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, shifted_ranks = self._permutations
        positions = initial_perm[shingles % self.universe]
        signature = np.full(shifted_ranks.shape[1], self.universe, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            ranks = shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(signature, ranks.min(axis=0), out=signature)
        return signature


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    (whether the document has that id). Every edge is verified on the full shingle sets. A null,
    empty or blank text has no shingles and forms its own group. See the package docs for id handling.
    """
    groups = group_by_similarity(docs, minhash, minhash.band_rows, similarity)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the lowest-id document of each :func:`group_near_duplicates` group, with all columns.

    The duplicate ids are broadcast if their measured size is small enough. Texts are shuffled only
    when it is not.
    """
    groups = group_near_duplicates(docs, similarity)
    duplicate_ids = broadcast_if_small(
        materialize(groups.filter(~F.col("kept")).select("doc_id"))
    )
    return deduplicate_by_key(docs).join(duplicate_ids, "doc_id", "left_anti")
