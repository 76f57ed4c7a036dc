"""Apply a user-supplied named entity annotator to a text column."""

import logging
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foliomill.deadline import DeadlineExceeded, deadline, run_with_timeout
from foliomill.functions.mentions import SENTENCES_TYPE, all_mentions, read_answer
from foliomill.operators.partitioning import repartition_if_small
from foliomill.sources.batches import iter_slices

log = logging.getLogger(__name__)

# Properties sent with every annotation request.
REQUEST_PROPERTIES = {"annotators": "ner", "outputFormat": "json"}


class Annotator(Protocol):
    """Interface for a named entity recognition (NER) model or its client."""

    def annotate(self, text: str, properties: Mapping[str, str]) -> Mapping | str:
        """Return ``{"sentences": [{"entitymentions": [...]}]}`` as a mapping or JSON string."""


@dataclass(frozen=True)
class AnnotatorService:
    """An annotator created on the executor, such as a client with an open connection.

    Each task calls ``connect`` on its first text, reuses the annotator for the remaining texts,
    and then calls its ``close`` method, if any. If ``annotate`` is thread-safe, increase
    ``calls_in_flight`` so that a slow response does not block other calls.

    ``seconds`` is the per-call timeout; 0 disables it. In sequential mode, a timed-out call is
    interrupted and the annotator is recreated. In concurrent mode, it keeps running in the
    background while new calls are sent, up to twice ``calls_in_flight`` calls in total.
    """

    connect: Callable[[], Annotator]
    calls_in_flight: int = 1
    seconds: float = 0

    def __post_init__(self):
        if self.calls_in_flight < 1 or self.seconds < 0:
            raise ValueError(
                "calls_in_flight must be positive and seconds must not be negative"
            )

    def answer(self, batches: Iterable[Sequence[str | None]]) -> Iterator[list]:
        """Annotate a task's batches, yielding a list per batch of each text's sentences or None."""
        with closing(_LazyAnnotator(self)) as client:
            if self.calls_in_flight == 1:
                yield from (list(map(client.ask, texts)) for texts in batches)
                return
            pool = ThreadPoolExecutor(self.calls_in_flight)
            pending = deque()
            try:
                # Submit the next batch before waiting on the current one to keep all threads busy.
                for texts in batches:
                    pending.append(pool.map(client.ask, texts))
                    if len(pending) > 1:
                        yield list(pending.popleft())
                yield from map(list, pending)
            finally:
                pool.shutdown(cancel_futures=True)


# An annotator instance (pickled to each task), an annotator factory, or a service.
AnyAnnotator = Annotator | Callable[[], Annotator] | AnnotatorService


class _LazyAnnotator:
    """Create the annotator on first use, retrying on the next call if creation fails."""

    def __init__(self, service: AnnotatorService):
        self._service = service
        self._annotator = None
        self._opening = threading.Lock()
        self._lanes = threading.Semaphore(2 * service.calls_in_flight)
        self._has_failed = False

    def ask(self, text: str | None) -> list | None:
        if text is None:
            return None
        try:
            response = (
                self._call_in_time(text) if self._service.seconds else self._call(text)
            )
        except MemoryError:
            raise
        except (Exception, DeadlineExceeded):
            if not self._has_failed:
                log.warning(
                    "the annotator failed for the first time in this task",
                    exc_info=True,
                )
            self._has_failed = True
            return None
        return read_answer(response)

    def close(self) -> None:
        annotator, self._annotator = self._annotator, None
        try:
            if hasattr(annotator, "close"):
                annotator.close()
        except Exception:
            log.warning("the annotator could not be closed", exc_info=True)

    def _call_in_time(self, text: str) -> Mapping | str:
        timeout_seconds = self._service.seconds
        if self._service.calls_in_flight > 1:
            if not self._lanes.acquire(timeout=timeout_seconds):
                raise DeadlineExceeded
            return run_with_timeout(lambda: self._call_in_lane(text), timeout_seconds)
        try:
            with deadline(timeout_seconds):
                return self._call(text)
        except DeadlineExceeded:
            # Close the connection so a late response is not attributed to the next request.
            self.close()
            raise

    def _call_in_lane(self, text: str) -> Mapping | str:
        try:
            return self._call(text)
        finally:
            self._lanes.release()

    def _call(self, text: str) -> Mapping | str:
        with self._opening:
            if self._annotator is None:
                self._annotator = self._service.connect()
        return self._annotator.annotate(text, properties=dict(REQUEST_PROPERTIES))


def annotated_sentences(text: Column | str, annotator: AnyAnnotator) -> Column:
    """Return entity mentions per sentence, or null if the text is null or annotation fails."""
    if isinstance(annotator, AnnotatorService):
        service = annotator
    elif isinstance(annotator, type) or not hasattr(annotator, "annotate"):
        service = AnnotatorService(annotator)
    else:
        service = AnnotatorService(lambda: annotator)
    arrow_type = to_arrow_type(DataType.fromDDL(SENTENCES_TYPE))

    @F.arrow_udf(SENTENCES_TYPE)
    def annotate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in service.answer(
            texts for batch in batches for (texts,) in iter_slices(batch)
        ):
            yield pa.array(results, arrow_type)

    return annotate.asNondeterministic()(text)


def annotate_texts(
    documents: DataFrame, key: str, annotator: AnyAnnotator, text: str = "text"
) -> DataFrame:
    """Return one row per entity mention, with the ``key`` of its document."""
    texts_df = repartition_if_small(documents.where(F.isnotnull(text)), key)
    annotated_df = texts_df.select(
        key, annotated_sentences(text, annotator).alias("_sentences")
    )
    return annotated_df.select(key, F.inline(all_mentions("_sentences")))


class NameListAnnotator:
    """Gazetteer annotator that finds exact, non-overlapping, leftmost-longest name matches."""

    def __init__(self, entity_types: Mapping[str, str]):
        self._names = ahocorasick.Automaton()
        for name, label in entity_types.items():
            self._names.add_word(name, (name, label))
        self._names.make_automaton()

    @classmethod
    def from_table(cls, names_df: DataFrame) -> "NameListAnnotator":
        """Build an annotator from a DataFrame of ``(entity_name, ner)`` rows.

        The names are collected to the driver. They form the model, so their size is independent
        of the corpus. Spark broadcasts them once per job.
        """
        return cls(dict(names_df.select("entity_name", "ner").collect()))

    def annotate(self, text: str, properties: Mapping[str, str]) -> Mapping:
        matches = self._names.iter(text) if len(self._names) else ()
        spans = sorted(
            (last + 1 - len(name), -last, name, label)
            for last, (name, label) in matches
        )
        mentions, prev_end = [], 0
        for begin, _, name, label in spans:
            end = begin + len(name)
            boundary_chars = text[max(begin - 1, 0) : begin] + text[end : end + 1]
            if begin >= prev_end and not any(
                c.isalpha() or c.isdecimal() for c in boundary_chars
            ):
                offsets = {"characterOffsetBegin": begin, "characterOffsetEnd": end}
                mentions.append({"text": name, "ner": label, **offsets})
                prev_end = end
        return {"sentences": [{"index": 0, "entitymentions": mentions}]}
