"""Versioned output directories with atomic commits. Publishing a version never deletes earlier ones.

A job writes its output to a new subdirectory, then publishes a small numbered JSON manifest that points to it::

    <root>/v3-1f0c.../...          data written by the job
    <root>/published/3.json        manifest that makes it visible

Readers use the highest-numbered manifest. Files from a failed job are never referenced and so never read.
"""

import json
import re
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lapflow.errors import WriteConflictError
from lapflow.sources.files import FileStore


@dataclass(frozen=True)
class Version:
    """One version of a directory's contents. ``name`` is its subdirectory and ``path`` its full location."""

    number: int
    name: str
    path: str
    details: dict[str, Any]


class VersionedFolder:
    """A directory on any Hadoop file system whose contents are replaced by publishing a newer version."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._files = FileStore(spark, self.root)

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        names = self._files.names(f"{self.root}/published")
        number = max(
            (
                int(match[1])
                for name in names
                if (match := re.fullmatch(r"([1-9]\d*)\.json", name))
            ),
            default=0,
        )
        if number == 0:
            return None
        manifest = json.loads(
            self._files.read_text(f"{self.root}/published/{number}.json")
        )
        return Version(
            number,
            manifest["name"],
            f"{self.root}/{manifest['name']}",
            manifest["details"],
        )

    def draft(self, after: Version | None) -> Version:
        """Return an unpublished version that follows ``after``, with a unique subdirectory name."""
        number = after.number + 1 if after else 1
        name = f"v{number}-{uuid.uuid4().hex[:12]}"
        return Version(number, name, f"{self.root}/{name}", {})

    def publish(self, draft: Version, details: dict[str, Any]) -> None:
        """Commit a draft as the latest version. Raise ``WriteConflictError`` if another writer published its number."""
        pending_path = f"{draft.path}/pending.json"
        self._files.write_text(
            pending_path, json.dumps({"name": draft.name, "details": details}, indent=1)
        )
        self._files.make_folder(f"{self.root}/published")
        try:
            self._files.claim(
                pending_path, f"{self.root}/published/{draft.number}.json"
            )
        except FileExistsError as error:
            raise WriteConflictError(
                f"another writer published version {draft.number} of {self.root}"
            ) from error
