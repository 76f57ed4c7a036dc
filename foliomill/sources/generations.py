"""Versioned output that is replaced atomically without deleting any files.

Each run writes a ``generation=<number>`` subfolder, which is committed once Spark writes its
``_SUCCESS`` marker. Readers use the latest committed generation, so they always see a complete
snapshot, even during a write or after a crash, and a run can read the data it is replacing.
Concurrent writers to the same location are not supported.
"""

from pyspark.sql import SparkSession

from foliomill.workspace import list_paths

# Writer options that force a ``_SUCCESS`` marker, even on clusters that disable it.
MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
GENERATION_PREFIX = "generation="


class GenerationStore:
    """Tracks the numbered output generations under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> str | None:
        """Return the path of the latest committed generation, or ``None`` if there is none."""
        markers = list_paths(self.spark, self.folder, f"{GENERATION_PREFIX}*/_SUCCESS")
        committed = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return max(committed, key=_parse_generation_number, default=None)

    def next(self) -> str:
        """Return an unused path, which becomes current once written with the ``MARKED`` options."""
        number = max(map(_parse_generation_number, self._begun()), default=0) + 1
        return f"{self.folder}/{GENERATION_PREFIX}{number:06d}"

    def obsolete_folders(self) -> list[str]:
        """Return the generations older than the current one, for a retention job to delete."""
        current = self.current()
        return [
            path
            for path in self._begun()
            if current
            and _parse_generation_number(path) < _parse_generation_number(current)
        ]

    def _begun(self) -> list[str]:
        return list_paths(self.spark, self.folder, f"{GENERATION_PREFIX}*")


def _parse_generation_number(folder: str) -> int:
    return int(folder.rpartition(GENERATION_PREFIX)[2])
