"""Versioned storage for small artifacts, such as models, that never overwrites earlier versions."""

from collections.abc import Iterator
from contextlib import contextmanager

from gapwright.storage.location import Location


def next_version(store: Location) -> Location:
    """Return the next version directory in ``store``, counting uncommitted versions too."""
    return store / f"{max(map(int, store.names()), default=0) + 1:06d}"


@contextmanager
def new_version(store: Location) -> Iterator[Location]:
    """Yield a new version directory and commit it as the latest version if the block succeeds."""
    version_dir = next_version(store)
    yield version_dir
    version_dir.mark_complete()


def latest_version(store: Location) -> Location:
    """Return the latest committed version in ``store``."""
    for name in reversed(store.names()):
        if (store / name).is_complete():
            return store / name
    raise FileNotFoundError(f"{store.path} holds no finished version")
