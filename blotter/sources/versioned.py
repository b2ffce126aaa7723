"""Versioned output folders with atomic commits.

Each write goes to a new subfolder and is committed by creating a marker file. Readers see the
previous output until the new one is complete, and never see partial output from an aborted run.
Nothing is renamed or deleted, so this also works on object stores. Assumes a single writer.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from blotter.sources.files import create_marker, exists, list_names, make_folder

_MARKERS = "_published"
_ANNOUNCED = "_announced"
_NAME = re.compile(
    r"(?P<number>\d+)\.(?P<label>[\w-]+)\.after(?P<after>\d+)\.[0-9a-f]{8}"
)


@dataclass(frozen=True)
class Version:
    """A committed write that builds on versions up to number ``after`` and supersedes the rest."""

    number: int
    after: int
    label: str
    path: str


class VersionedFolder:
    """The history of versions published under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Versions are numbered consecutively from 1, so version n is at index n - 1.
        self._versions: list[Version] = []
        self._by_label: dict[str, Version] = {}

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        self._catch_up()
        return list(self._versions)

    def find(self, label: str) -> Version | None:
        """Return the latest version published with this label, if any."""
        self._catch_up()
        return self._by_label.get(label)

    def has(self, label: str) -> bool:
        """Return whether a version with this label was ever published."""
        return self.find(label) is not None

    def live(self, before: Version | None = None) -> list[Version]:
        """Return non-superseded versions, oldest first, as of now or just ``before`` a version."""
        live_versions = []
        latest_number = self._newest_number()
        number = before.number - 1 if before else latest_number
        while number:
            live_versions.append(self._versions[number - 1])
            number = live_versions[-1].after
        return live_versions[::-1]

    def published(self) -> list[Version]:
        """Return the :meth:`live` versions, raising ``FileNotFoundError`` if there are none."""
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return live_versions

    def current(self) -> str:
        """Return the path of the base version that all other live versions build on."""
        return self.published()[0].path

    def superseded(self) -> list[str]:
        """List superseded and orphaned subfolders for a retention policy to remove."""
        live_versions = self.live()
        stale_versions = set(self._parse(list_names(self.spark, self.path))) - set(
            live_versions
        )
        return sorted(
            v.path
            for v in stale_versions
            if live_versions and v.number <= live_versions[-1].number
        )

    @contextmanager
    def publish(self, label: str = "run", after: int = 0) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an error.

        The new version supersedes those numbered above ``after`` (by default, all of them).
        """
        number = self._newest_number() + 1
        name = f"{number:06}.{label}.after{after}.{uuid.uuid4().hex[:8]}"
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        yield f"{self.path}/{name}"
        make_folder(self.spark, f"{self.path}/{_ANNOUNCED}/{number}")
        create_marker(self.spark, f"{self.path}/{_MARKERS}/{name}")
        self._take_in(self._parse([name]))

    @contextmanager
    def amend(self, label: str) -> Iterator[str]:
        """:meth:`publish` an incremental version without superseding existing ones."""
        with self.publish(label, after=self._newest_number()) as path:
            yield path

    def _newest_number(self) -> int:
        self._catch_up()
        return len(self._versions)

    def _catch_up(self) -> None:
        """Refresh the version cache if it is empty or another writer announced the next version."""
        next_announcement_path = f"{self.path}/{_ANNOUNCED}/{len(self._versions) + 1}"
        if not self._versions or exists(self.spark, next_announcement_path):
            marker_names = list_names(self.spark, f"{self.path}/{_MARKERS}")
            self._take_in(self._parse(marker_names)[len(self._versions) :])

    def _take_in(self, versions: Iterable[Version]) -> None:
        for version in versions:
            self._versions.append(version)
            self._by_label[version.label] = version

    def _parse(self, names: Iterable[str]) -> list[Version]:
        versions = (
            Version(
                int(match["number"]),
                int(match["after"]),
                match["label"],
                f"{self.path}/{match[0]}",
            )
            for match in filter(None, map(_NAME.fullmatch, names))
        )
        return sorted(versions, key=lambda version: version.number)
