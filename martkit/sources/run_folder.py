"""A folder that one run makes for itself, and from which it may remove what it wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from martkit.session import located


class RunFolder:
    """A new folder, named by this object, for files that only this run writes.

    ``remove`` takes names below that folder, so nothing from another run or another place can go.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/run-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def name_of(self, path: str) -> str:
        """The name of a written file or folder below this one."""
        if not path.startswith(f"{self._path}/"):
            raise ValueError(f"{path} is not in {self._path}")
        return path[len(self._path) + 1:]

    def remove(self, name: str) -> None:
        """Remove a file or folder that this run wrote here."""
        if not all(part.strip(".") for part in name.split("/")):
            raise ValueError(f"not a name below the run's folder: {name!r}")
        fs, found = located(self._spark, f"{self._path}/{name}")
        if fs.exists(found) and not fs.delete(found, True):
            raise OSError(f"could not remove {found}")
