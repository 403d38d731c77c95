"""Versioned JSON manifests that list the Parquet folders of each stored table."""

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from tallyhouse.files import HadoopPath

_PUBLISH_LOCK = threading.Lock()


class ManifestEntry(NamedTuple):
    """Metadata for one table: its data ``folders`` and the commit and batch that last wrote it."""

    name: str
    schema: dict
    layout: Mapping[str, str]
    folders: Sequence[str] = ()
    version: int = 0
    batch_id: int | None = None


class Manifest(NamedTuple):
    version: int
    entries: dict[str, ManifestEntry]


class Manifests:
    """The manifest log in one folder. The highest version is current, or ``base`` if none exist."""

    def __init__(
        self, spark: SparkSession, folder: str, base: Manifest = Manifest(0, {})
    ):
        self._spark = spark
        self._folder = folder
        self.base = base
        self._last_seen = self._read_latest()

    def latest(self) -> Manifest:
        """Return the current manifest, listing the folder only if the next version exists."""
        manifest = self._last_seen
        if HadoopPath(self._spark, self._path(manifest.version + 1)).exists():
            self._last_seen = manifest = self._read_latest()
        return manifest

    def changes(self) -> list[ManifestEntry]:
        """Return the entries committed after ``base``."""
        entries = self.latest().entries.values()
        return [entry for entry in entries if entry.version > self.base.version]

    def draft(self, run_id: str) -> Self:
        """Return an isolated manifest log for a run, branched from the current manifest."""
        base = self.latest()
        folder = f"{self._folder}/drafts/{base.version}-{run_id.encode().hex()}"
        return type(self)(self._spark, folder, base)

    def publish(self, new_entries: Sequence[ManifestEntry], started_at: int) -> None:
        """Commit the entries, raising if any of their tables changed after version ``started_at``."""
        with _PUBLISH_LOCK:
            version, entries = self.latest()
            changed = {
                entry.name: entry._replace(version=version + 1) for entry in new_entries
            }
            if any(
                entries[name].version > started_at for name in changed.keys() & entries
            ):
                raise RuntimeError(
                    f"Another job changed one of {sorted(changed)} meanwhile."
                )
            manifest = Manifest(version + 1, entries | changed)
            temp_file = HadoopPath(
                self._spark, f"{self._folder}/{uuid.uuid4()}.pending"
            )
            temp_file.write_text(
                json.dumps([entry._asdict() for entry in manifest.entries.values()])
            )
            temp_file.rename(self._path(manifest.version))
            self._last_seen = manifest

    def _read_latest(self) -> Manifest:
        file_name = HadoopPath(self._spark, f"{self._folder}/*.json").last_match()
        if file_name is None:
            return self.base
        version = int(file_name.removesuffix(".json"))
        raw_entries = json.loads(
            HadoopPath(self._spark, self._path(version)).read_text()
        )
        return Manifest(
            version, {entry["name"]: ManifestEntry(**entry) for entry in raw_entries}
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
