"""Versioned directories that prevent readers from seeing an interrupted job's partial writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wayline.storage.files import (
    OwnedFolder,
    is_complete,
    join_path,
    list_names,
    mark_complete,
)


class VersionStore:
    """A single-writer store of version directories (``v000001``, ``v000002``, ...) under ``root``.

    A version becomes visible only once it is marked complete. Nothing is renamed or modified in
    place, because object stores cannot do so atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._published: list[OwnedFolder] = []

    def _names(self) -> list[str]:
        names = list_names(self._spark, self._root)
        return [name for name in names if re.fullmatch(r"v[0-9]{6}", name)]

    def latest(self) -> str | None:
        """Return the path of the latest complete version, or ``None`` if there is none."""
        paths = (join_path(self._root, name) for name in reversed(self._names()))
        return next((path for path in paths if is_complete(self._spark, path)), None)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the path of a new version and publish it if the block exits without an error."""
        next_version = max((int(name[1:]) for name in self._names()), default=0) + 1
        folder = OwnedFolder(self._spark, join_path(self._root, f"v{next_version:06d}"))
        yield folder.path
        mark_complete(self._spark, folder.path)
        self._published.append(folder)

    def drop_superseded(self) -> None:
        """Delete the versions published by this instance, except the latest one."""
        while len(self._published) > 1:
            self._published.pop(0).remove()
