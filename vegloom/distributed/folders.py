"""Directory and marker file operations on any Hadoop-compatible file system."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 8


@dataclass(frozen=True)
class Folder:
    """A directory identified by a path or URI that Spark can read."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, using the cluster's default scheme if it has none."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toString()

    def mounted(self) -> Path | None:
        """Return the local path of this folder, or None if its scheme is not ``file``."""
        fs, path = self.resolve()
        uri = fs.makeQualified(path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self.resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def mark(self, name: str) -> None:
        """Create an empty marker file, which tells later runs that a step has finished."""
        fs, path = (self / name).resolve()
        if not fs.exists(path):
            fs.create(path, False).close()

    def rename_text_parts(self, rename_fn: Callable[[str], str]) -> None:
        """Rename the part files just written by Spark's text writer, which hardcodes ``.txt``.

        ``rename_fn`` receives the file name without its extension. Each file stays in its folder.
        """
        if local_path := self.mounted():
            # Rename locally: Spark's listing needs a task per folder, and each rename several JVM calls.
            for part_file in list(local_path.rglob("part-*.txt")):
                if "_temporary" not in part_file.relative_to(local_path).parts:
                    part_file.rename(part_file.with_name(rename_fn(part_file.stem)))
            return

        fs, _ = self.resolve()
        hadoop_path_cls = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path

        def rename_part(path: str) -> None:
            parent, _, stem = path.removesuffix(".txt").rpartition("/")
            if not fs.rename(
                hadoop_path_cls(path), hadoop_path_cls(f"{parent}/{rename_fn(stem)}")
            ):
                raise OSError(f"Could not rename {path}")

        parts_df = self.spark.read.text(
            self.path, recursiveFileLookup=True, pathGlobFilter="part-*.txt"
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename_part, map(unquote, parts_df.inputFiles())))
