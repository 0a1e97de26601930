"""Versioned output tables whose contents are replaced atomically."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.sources.files import Folder

MANIFEST = "_MANIFEST.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{9}")


@dataclass(frozen=True)
class Manifest:
    """Describes a table version: its data directories, their schema and writer-supplied metadata."""

    parts: list[str]
    schema: dict
    notes: dict[str, Any]


class PublishedTable:
    """A directory of numbered versions, where readers see the latest committed one.

    Spark's overwrite mode deletes the old files before it writes, so a job that fails midway
    destroys the table, and a job cannot overwrite a table that it reads. Here each write goes to
    a new directory ``v000000001``, ``v000000002``, ... and is committed by writing its manifest.
    Concurrent writers are not supported. With ``partition_by``, each version is partitioned by
    those columns, which enables partition pruning. ``options`` are passed to the writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._partition_by = partition_by
        self._options = options or {}
        self._own_versions: dict[str, Manifest] = {}

    def manifest(self) -> Manifest | None:
        """Return the manifest of the latest committed version, or None if nothing is published."""
        for version in reversed(self._version_names()):
            if self._folder.has(f"{version}/{MANIFEST}"):
                return Manifest(
                    **json.loads(self._folder.read_text(f"{version}/{MANIFEST}"))
                )
        return None

    def paths(self) -> list[str]:
        """Return the current version's data directories, for readers that do not use this class."""
        return [self._folder / part for part in self._current().parts]

    def read(self) -> DataFrame:
        """Read the current version."""
        manifest = self._current()
        paths = [self._folder / part for part in manifest.parts]
        return self._spark.read.load(
            paths, self._format, StructType.fromJson(manifest.schema)
        )

    def superseded_paths(self) -> list[str]:
        """Return older directories the current version does not reference, for a retention job."""
        parts = self._current().parts
        older_versions = (
            version for version in self._version_names() if version < parts[-1]
        )
        return [
            self._folder / version for version in older_versions if version not in parts
        ]

    def publish(
        self, rows: DataFrame, *, keep: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Commit a new version containing ``rows`` plus the parts in ``keep``, and read it back.

        ``notes`` are JSON-serializable metadata values committed together with the rows.
        """
        next_number = (
            max((int(version[1:]) for version in self._version_names()), default=0) + 1
        )
        version = f"v{next_number:09d}"
        writer = rows.write.options(**self._options).partitionBy(*self._partition_by)
        writer.save(self._folder / version, self._format)
        manifest = Manifest([*keep, version], rows.schema.jsonValue(), notes)
        self._folder.write_text(f"{version}/{MANIFEST}", json.dumps(asdict(manifest)))
        self._own_versions[version] = manifest
        return self.read()

    def discard_superseded(self) -> None:
        """Delete versions written by this instance that its last two versions do not reference.

        Versions from earlier runs are never deleted.
        """
        recent_manifests = list(self._own_versions.values())[-2:]
        referenced_parts = {
            part for manifest in recent_manifests for part in manifest.parts
        }
        for version in set(self._own_versions) - referenced_parts:
            self._folder.remove(version)
            del self._own_versions[version]

    def _current(self) -> Manifest:
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"nothing is published in {self._folder.path}")
        return manifest

    def _version_names(self) -> list[str]:
        return [
            name
            for name in self._folder.names("v*")
            if _VERSION_PATTERN.fullmatch(name)
        ]


def publish(rows: DataFrame, path: str, **notes: Any) -> DataFrame:
    """Publish ``rows`` as a new version of the Parquet table at ``path``, and read it back."""
    return PublishedTable(rows.sparkSession, path).publish(rows, **notes)
