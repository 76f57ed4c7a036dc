"""Document fingerprints that can be stored and compared without the original texts.

A fingerprint is a MinHash signature: the minimum hash of the text's shingles under each of many
universal hash functions (Broder, "On the resemblance and containment of documents", 1997).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import let
from foliomill.llm.batches import map_columns
from foliomill.llm.linking import JaccardSimilarity, group_by_similarity
from foliomill.llm.shingles import hash_shingles

_SHINGLE_BATCH_SIZE = 512
_COORDINATE_DTYPE = np.dtype(">u4")


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints with ``bands * band_rows`` coordinates.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's hex-encoded signature. Null, empty and blank texts share one value."""
        return self.fingerprints(text)[0]

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array of fingerprints, one per column. Duplicates in a batch are hashed once."""

        def fingerprint_batch(*columns: list) -> list:
            signatures = {
                text: self._hex_signature(text) for text in set().union(*columns)
            }
            return [[signatures[text] for text in row] for row in zip(*columns)]

        return map_columns(fingerprint_batch, "array<string>", *texts)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of an array of shingle hashes.

        Uses ``(a * x + b) mod 2^64 div 2^32``, a universal hash family on 32-bit keys.
        """
        a, b = self._coefficients
        keys = shingles >> 32
        min_hashes = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = a * keys[start : start + _SHINGLE_BATCH_SIZE]
            hashes += b
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes >> 32

    @cached_property
    def _coefficients(self) -> np.ndarray:
        shape = (2, self.bands * self.band_rows, 1)
        return np.random.PCG64(self.seed).random_raw(shape)

    def _hex_signature(self, text: str | None) -> str:
        signature = self.signature(hash_shingles(text or "", self.shingle_words))
        return signature.astype(_COORDINATE_DTYPE).tobytes().hex()


def group_by_fingerprint(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter(), percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id`` and ``group_id``, the cluster's minimum id.

    Candidates are found by joining on the LSH bands of the fingerprints. A pair is linked if its
    full shingle sets have a Jaccard index of at least ``percent``, and clusters are the connected
    components. A text with no words forms a singleton group. See the package docstring for how ids
    are handled.
    """
    similarity = JaccardSimilarity(fingerprinter.shingle_words, percent)
    groups = group_by_similarity(
        docs, fingerprinter.signature, fingerprinter.band_rows, similarity
    )
    return groups.select("doc_id", F.col("component_id").alias("group_id"))


def estimate_jaccard(a: Column | str, b: Column | str) -> Column:
    """Estimate the Jaccard index as the fraction of matching fingerprint coordinates.

    Returns null if either fingerprint is null.
    """
    width = _COORDINATE_DTYPE.itemsize

    def match_fraction(pair: Column) -> Column:
        offsets = F.sequence(F.lit(1), F.length(pair.a), F.lit(width))
        matches = F.filter(
            offsets,
            lambda pos: F.substring(pair.a, pos, width)
            == F.substring(pair.b, pos, width),
        )
        return F.when(pair.b.isNotNull(), F.array_size(matches) / F.array_size(offsets))

    return let(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), match_fraction)
