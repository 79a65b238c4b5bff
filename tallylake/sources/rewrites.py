"""Staged commits that replace several table folders together, with data that may be derived from those folders.

New data is written once, to a staging folder under the root. A commit moves the old folders into staging, where
they are kept as the previous version, and moves the new ones into place. An interruption never loses data: until
staging completes the tables are untouched, and after that ``recover_pending_commits`` finishes the moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallylake.sources.storage import Folder, OwnedFolder

REWRITES_DIR = "_rewrites"
PREVIOUS_DIR = "previous"

_NEW_DIR = "new"
_FOLDERS_MANIFEST = "_FOLDERS"
# Marker files that track the progress of a rewrite.
_STAGED = "_STAGED"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"


class StagedRewrite:
    """A staged replacement of folders under ``root``. Write to the same relative paths under ``new``, then commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Folder(spark, root)
        self.stage = OwnedFolder(self.root / REWRITES_DIR, "stage")
        self.new = self.stage / _NEW_DIR
        self.folders: list[str] = []

    def replaces(self, folders: Iterable[str]) -> None:
        """Register folders to replace on commit. A folder with no staged data ends up empty."""
        self.folders += folders

    def commit(self) -> None:
        self.stage.write_text(_FOLDERS_MANIFEST, "\n".join(self.folders))
        self.stage.mark(_STAGED)
        _publish(self.root, self.stage)


def recover_pending_commits(spark: SparkSession, root: str) -> None:
    """Complete any interrupted commits. Writers must call this before reading the tables."""
    rewrites_folder = Folder(spark, root) / REWRITES_DIR
    for staging in (rewrites_folder / name for name in rewrites_folder.names()):
        if staging.is_marked(_STAGED) and not staging.is_marked(_PUBLISHED):
            _publish(Folder(spark, root), staging)


def _publish(root: Folder, staging: Folder) -> None:
    folders = staging.read_text(_FOLDERS_MANIFEST).splitlines()
    backup = staging / PREVIOUS_DIR
    new = staging / _NEW_DIR
    if not staging.is_marked(_CLEARED):
        for name in folders:
            (root / name).move_to(backup / name)
        staging.mark(_CLEARED)
    for name in folders:
        (new / name).move_to(root / name)
    staging.mark(_PUBLISHED)
