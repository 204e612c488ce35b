"""Versioned output directories with atomic publishing.

Each run writes a new version (an ``edition-*`` directory) alongside the previous ones, then commits
it by creating an empty marker file named after it. Nothing is overwritten or moved, so the commit
is also atomic on object stores, and in-progress reads of an older version are unaffected.

    out/edition-20250301T020000Z-1f0c9a7e/sheets/page=0/...
    out/edition-20250302T020000Z-8be4d213/sheets/page=0/...
    out/_published/000001-edition-20250301T020000Z-1f0c9a7e
    out/_published/000002-edition-20250302T020000Z-8be4d213
"""

import datetime
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.folders import Folder
from vegloom.distributed.staging import scratch_scope
from vegloom.sources.tables import write_table

_VERSION_PREFIX = "edition-"
_COMMIT_MARKER_PATTERN = re.compile(rf"(\d+)-({_VERSION_PREFIX}.+)")

# The output directory and uncommitted version path of the enclosing ``publishing_together`` block.
_shared_version: ContextVar[tuple[str, str] | None] = ContextVar(
    "shared_edition", default=None
)


class NotPublishedError(LookupError):
    """Raised when a directory has no published version, or lacks the requested one."""


class VersionedOutput:
    """Manages the versions in an output directory. With concurrent runs, the last commit wins."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._notices = self._folder / "_published"

    @contextmanager
    def new_edition(self) -> Iterator[str]:
        """Yield a new version path, committing it on success and deleting it on failure.

        If the process crashes, its output stays uncommitted and is listed by ``unused_paths``.
        """
        now = datetime.datetime.now(datetime.UTC)
        name = f"{_VERSION_PREFIX}{now:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        version_dir = self._folder / name
        try:
            yield version_dir.path
        except Exception:
            fs, path = version_dir.resolve()
            fs.delete(path, True)
            raise
        self._announce(name)

    def current(self) -> str:
        """Return the current version's path. Resolve it once and reuse it for consistent reads."""
        if history := self.history():
            return (self._folder / history[-1]).path
        raise NotPublishedError(f"Nothing has been published in {self._folder.path}")

    def history(self) -> list[str]:
        """Return the published version names in commit order."""
        return [name for _, name in self._numbered()]

    def restore(self, name: str) -> None:
        """Roll back to a previously published version without copying its data."""
        if name not in self.history() or not (self._folder / name).exists():
            raise NotPublishedError(f"{self._folder.path} has no published {name}")
        self._announce(name)

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded and uncommitted versions, for use by a retention policy.

        An uncommitted version may belong to a job that is still running.
        """
        current_names = self.history()[-1:]
        names = (
            name for name in self._folder.names() if name.startswith(_VERSION_PREFIX)
        )
        return [
            (self._folder / name).path for name in names if name not in current_names
        ]

    def _numbered(self) -> list[tuple[int, str]]:
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._notices.names())
        )
        return sorted((int(marker[1]), marker[2]) for marker in markers)

    def _announce(self, name: str) -> None:
        last_seq = max((seq for seq, _ in self._numbered()), default=0)
        self._notices.mark(f"{last_seq + 1:06}-{name}")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version of ``folder``. Staged tables are scoped to the block."""
    shared_folder, shared_version_path = _shared_version.get() or (None, None)
    is_shared = folder == shared_folder
    version_context = (
        nullcontext(shared_version_path)
        if is_shared
        else VersionedOutput(spark, folder).new_edition()
    )
    with version_context as version_path, scratch_scope(spark):
        yield version_path


@contextmanager
def publishing_together(spark: SparkSession, folder: str) -> Iterator[str]:
    """Like ``publishing``, but nested publishes to the same ``folder`` share this version."""
    with publishing(spark, folder) as version_path:
        token = _shared_version.set((folder, version_path))
        try:
            yield version_path
        finally:
            _shared_version.reset(token)


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a version containing a single table, and return the table read back from storage."""
    with publishing(df.sparkSession, folder) as version_path:
        return write_table(df, version_path, name)
