"""A durable, append-only log of small JSON entries. The latest entry is the current state."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillbook.sources import folders

_LAST_SEEN: dict[str, int] = {}


@dataclass(frozen=True)
class Journal:
    """Versioned entries in one directory. Entries are immutable and written atomically."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"{self.path} would be read as a glob and could appear empty"
            )

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's version and content, or ``(0, {})`` if the journal is empty."""
        version = self._newest_number()
        if version == 0:
            return 0, {}
        return version, json.loads(folders.read_text(self.spark, self._note(version)))

    def add(self, entry: dict[str, Any]) -> None:
        """Append ``entry`` as the next version."""
        self.write(self.latest()[0] + 1, entry)

    def write(self, version: int, entry: dict[str, Any]) -> None:
        """Write an entry. Raises ``FileExistsError`` if another writer committed this version."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        folders.write_text(
            self.spark, temp_path, json.dumps(entry, indent=1, default=str)
        )
        folders.move(self.spark, temp_path, self._note(version))

    def _note(self, version: int) -> str:
        return f"{self.path}/{version:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest version, listing once and then probing forward from the cached value."""
        version = _LAST_SEEN.get(self.path, 0)
        if not (version and folders.exists(self.spark, self._note(version))):
            name = folders.last_matching_name(self.spark, f"{self.path}/*.json")
            version = int(name.removesuffix(".json")) if name else 0
        while folders.exists(self.spark, self._note(version + 1)):
            version += 1
        _LAST_SEEN[self.path] = version
        return version
