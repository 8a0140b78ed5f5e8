"""Atomic publishing with marker files, on any file system.

An edition is written in place, to a subfolder named with its label and a random suffix. It is committed
when an empty marker file of the same name appears in ``_published``. Unlike renaming a folder, creating
an empty file is atomic even on an object store, and it cannot be partially written. Published editions
are never moved or modified, so publishing a new one does not affect existing readers.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from supplyplan.storage import Folder

MARKER_DIR = "_published"


class Editions:
    """Manage the editions in a folder. Subfolders without a marker, such as those from killed runs, are ignored."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def published(self) -> dict[str, Folder]:
        """Return the published editions, keyed and sorted by label."""
        return {
            name.rpartition("-")[0]: self.folder / name
            for name in (self.folder / MARKER_DIR).children()
        }

    def last(self) -> Folder | None:
        return next(reversed(self.published().values()), None)

    def has(self, label: str) -> bool:
        return bool((self.folder / MARKER_DIR).children(f"{label}-*"))

    @contextmanager
    def add(self, label: str) -> Iterator[Folder]:
        """Yield a new edition folder, publishing it if the block succeeds and deleting it otherwise.

        Raises ``FileExistsError`` if another run has published the label in the meantime. If two runs
        publish simultaneously, both editions are complete and all readers resolve to the same one.
        """
        with self.folder.attempt(label) as edition:
            yield edition
            if self.has(label):
                raise FileExistsError(
                    f"{label} of {self.folder} was published by another run"
                )
        (self.folder / MARKER_DIR).write_text(edition.name, "")
