"""Directory listings and small text file I/O through the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


@dataclass(frozen=True)
class FileStatus:
    """Metadata for a file or folder. ``modified`` is in milliseconds since the epoch."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry because of its name."""
        return self.name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file at or under ``path`` is added, removed or edited."""
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws(":", count("*"), F.hex(digest))).first()[0]


class Folder:
    """A folder that may not exist yet. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def path_of(self, name: str) -> str:
        """Resolve ``name`` against this folder. Fully qualified paths are returned unchanged."""
        return name if re.match(r"[A-Za-z][\w+.-]*:/", name) else f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._child(name)).isDirectory()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def entries(self, name: str = "") -> list[FileStatus]:
        """List the direct children of a folder."""
        if not self.exists(name):
            raise FileNotFoundError(f"there is no folder {self.path_of(name)}")
        return [
            FileStatus(
                status.getPath().toString(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._fs.listStatus(self._child(name))
        ]

    def copy(self, name: str, target: str) -> None:
        """Copy a file or folder to a new path, on this or another file system."""
        conf = self._fs.getConf()
        path = self._new_path(target)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._fs,
            self._child(name),
            path.getFileSystem(conf),
            path,
            False,
            False,
            conf,
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    @contextmanager
    def lines(self, name: str) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        io = self._jvm.java.io
        reader = io.BufferedReader(
            io.InputStreamReader(self._fs.open(self._child(name)), "UTF-8")
        )
        try:
            yield (f"{line}\n" for line in iter(reader.readLine, None))
        finally:
            reader.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` rather than overwriting."""
        target = self._child(name)
        temp_path = self._new_path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(self.path_of(name))

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it on exit."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._new_path(self.path_of(name))
