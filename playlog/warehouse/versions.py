"""Table versioning based on numbered folders.

Parquet cannot be updated in place, so each rewrite goes to a new folder that is marked as published only
once complete. The switch is atomic: an interruption leaves either the old version or the new one. The current
version is resolved from the file system alone, so a session with an empty catalog can rediscover every table.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playlog.sources import files

# Markers are stored next to the version folder so that they survive an overwrite of its contents.
_PUBLISHED = ".published"
_ADOPTED = ".adopted"
_CHANGES = ".changes"


@dataclass(frozen=True)
class TableVersion:
    """A version's base ``folder``, optional ``adopted`` external path, and whether upserts have ``changed`` it."""

    folder: str
    adopted: str | None = None
    changed: bool = False

    @property
    def changes(self) -> str:
        """The folder of change files written by upserts."""
        return self.folder + _CHANGES

    @property
    def is_layered(self) -> bool:
        """Whether the version has adopted files or change files in addition to its base folder."""
        return bool(self.adopted) or self.changed


@dataclass(frozen=True)
class TableVersionStore:
    """Tracks the versions of the table at ``path``."""

    spark: SparkSession
    path: str

    def current(self) -> TableVersion:
        """Return the latest published version. Every table starts at an empty version 0."""
        folder = self._folder(max(self._numbers(_PUBLISHED), default=0))
        adopted_path = files.read_text_file(self.spark, folder + _ADOPTED)
        return TableVersion(
            folder, adopted_path, files.exists(self.spark, folder + _CHANGES)
        )

    def folders(self) -> list[str]:
        """List all version folders, oldest first, including incomplete ones."""
        return [self._folder(number) for number in self._numbers()]

    def next_folder(self) -> str:
        """Return the folder for the next version."""
        return self._folder(max(self._numbers(), default=0) + 1)

    def publish(self, version: TableVersion) -> None:
        """Commit a version by writing its published marker."""
        files.create_folder(self.spark, version.folder)
        if version.adopted:
            files.write_text_file(
                self.spark, version.folder + _ADOPTED, version.adopted
            )
        files.create_marker(self.spark, version.folder + _PUBLISHED)

    def superseded(self) -> list[str]:
        """List the base and change folders of earlier versions, which a retention policy may delete."""
        current_folder = self.current().folder
        change_folders = [
            self._folder(number) + _CHANGES for number in self._numbers(_CHANGES)
        ]
        return sorted(
            folder
            for folder in [*self.folders(), *change_folders]
            if folder < current_folder
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:09d}"

    def _numbers(self, suffix: str = "") -> list[int]:
        pattern = re.compile(r"v(\d+)" + re.escape(suffix))
        matches = map(pattern.fullmatch, files.list_names(self.spark, self.path))
        return sorted(int(match[1]) for match in matches if match)
