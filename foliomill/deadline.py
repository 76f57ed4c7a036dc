"""Per-row timeouts for code running in a Python worker."""

import signal
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager
from threading import Thread

DEFAULT_TIMEOUT_SECONDS = 20.0


class DeadlineExceeded(BaseException):
    """Raised on timeout. Not an ``Exception``, so that the interrupted code cannot swallow it."""


def _handle_timeout_signal(signal_number, frame):
    raise DeadlineExceeded


@contextmanager
def deadline(seconds: float) -> Iterator[None]:
    """Raise :class:`DeadlineExceeded` in the block after ``seconds``; 0 disables the timeout."""
    previous_handler = signal.signal(signal.SIGALRM, _handle_timeout_signal)
    try:
        signal.setitimer(signal.ITIMER_REAL, seconds)
        yield
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, previous_handler)


def run_with_timeout[T](func: Callable[[], T], seconds: float) -> T:
    """Return the result of ``func``, or raise :class:`DeadlineExceeded` after ``seconds``.

    Unlike :func:`deadline`, this can be called from any thread. ``func`` runs in its own daemon
    thread, which keeps running after a timeout.
    """
    future = Future()

    def run() -> None:
        try:
            future.set_result(func())
        except BaseException as error:
            future.set_exception(error)

    Thread(target=run, daemon=True).start()
    if not wait([future], seconds).done:
        raise DeadlineExceeded
    return future.result()
