"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping(owner, method, when=lambda *args: True, after=False):
    """Inject a crash before (or after) a method call whose arguments satisfy ``when``; expect the block to raise it."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    # Streaming queries wrap the error in their own exception type, so match on the message.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_crash)
        yield


def parquet_file_mtimes(directory):
    """Map each Parquet file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }
