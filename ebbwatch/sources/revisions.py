"""Atomic updates to Parquet data, for jobs that must recover from a crash between writes.

A micro-batch usually has to commit two things together: the ids it processed and the rows they
changed. Plain Parquet has no transactions, so each is written to a separate folder, and a small
manifest listing the active folders is renamed into place last. Until then, readers and any replay
of the batch see only the previous revision. A log supports only one writer at a time.
"""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.folders import Folder
from ebbwatch.sources.scratch import empty_dataframe

# Superseded folders are retained for this many revisions so that in-flight reads can finish.
_RETAINED_REVISIONS = 8
_VERSION_HINT_FILE = "latest.json"


@dataclass
class Revision:
    """The active folders of each named part, oldest first, plus metadata such as a timestamp."""

    spark: SparkSession
    home: Folder
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)

    def folders(self, part: str) -> list[str]:
        return self.parts.get(part, [])

    def read(self, folders: list[str], schema: str) -> DataFrame:
        """Read the given data folders from this log."""
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [self.home / name for name in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def write(self, prefix: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a folder for this revision and return its name to add to ``parts``."""
        name = f"{prefix}-{self.number:010d}"
        df.write.parquet(self.home / name, "overwrite", partition_by)
        self.written.append(name)
        return name

    def keep(self, part: str, df: DataFrame) -> DataFrame:
        """Overwrite a part with ``df`` and return the written rows."""
        self.parts[part] = [self.write(part, df)]
        return self.read(self.parts[part], df.schema.toDDL())


class RevisionLog:
    """A commit log of numbered revisions, stored in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._home = Folder(spark, path)
        self._made_in_this_run: set[str] = set()
        self._recently_live: deque[set[str]] = deque(maxlen=_RETAINED_REVISIONS)

    def current(self) -> Revision:
        """Return the latest committed revision, or revision 0 if there is none."""
        number = self._recent_number()
        while self._home.exists(_manifest_name(number + 1)):
            number += 1
        content = self._home.read_json(_manifest_name(number)) if number else {}
        return Revision(self._spark, self._home, **content)

    def superseded(self) -> list[str]:
        """Return leftover paths from earlier runs that no retained revision references."""
        manifests = self._home.names("manifest-*.json")
        refs = [
            {name}.union(*self._home.read_json(name)["parts"].values())
            for name in manifests
        ]
        expired = set().union(*refs).difference(*refs[-_RETAINED_REVISIONS:])
        return [self._home / name for name in self._home.names("*") if name in expired]

    @contextmanager
    def next(self) -> Iterator[Revision]:
        """Yield the next revision and commit it if the ``with`` block exits without an error."""
        revision = self.current()
        revision.number += 1
        yield revision
        manifest = _manifest_name(revision.number)
        content = {
            "number": revision.number,
            "parts": revision.parts,
            "notes": revision.notes,
        }
        self._home.write_json(f"{manifest}.draft", content)
        self._home.rename(f"{manifest}.draft", manifest)
        self._home.write_json(_VERSION_HINT_FILE, revision.number)
        self._remove_superseded(revision, manifest)

    def _recent_number(self) -> int:
        """Read the version hint, listing manifests only if it is missing or partially written."""
        try:
            return self._home.read_json(_VERSION_HINT_FILE)
        except (Py4JJavaError, ValueError):
            manifests = self._home.names("manifest-*.json")
            return self._home.read_json(manifests[-1])["number"] if manifests else 0

    def _remove_superseded(self, revision: Revision, manifest: str) -> None:
        new_entries = {manifest, *revision.written}
        self._made_in_this_run |= new_entries
        self._recently_live.append(new_entries.union(*revision.parts.values()))
        for name in self._made_in_this_run.difference(*self._recently_live):
            self._home.remove(name)
            self._made_in_this_run.remove(name)


def _manifest_name(number: int) -> str:
    return f"manifest-{number:010d}.json"
