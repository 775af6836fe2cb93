"""Path utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

import re
import uuid
from contextlib import closing
from functools import cache, cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with the small metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, such as one from ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers expand them."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matching(self, glob_pattern: str) -> list["Location"]:
        """Return the paths under this directory that match ``glob_pattern``."""
        return [
            Location(self.spark, status.getPath().toString())
            for status in self._glob(glob_pattern)
        ]

    def count_matching(self, glob_pattern: str) -> int:
        return len(self._glob(glob_pattern))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def first_line(self) -> tuple[str, str]:
        """Return the first non-blank line and its line terminator, decompressing based on the file extension."""
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._path)
        raw_stream = self._fs.open(self._path)
        buffer = b""
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            while not re.search(rb"\S[^\r\n]*+[\r\n].", buffer, re.DOTALL) and (
                chunk := stream.readNBytes(4096)
            ):
                buffer += chunk
        line, line_end = re.match(rb"(?:\s*[\r\n])?([^\r\n]*)(\r?\n?)", buffer).groups()
        return line.decode("utf-8", "replace"), line_end.decode() or "\n"

    def write_new(self, content: str | bytes) -> None:
        """Atomically create the file with ``content``. Never overwrites an existing file."""
        temp_file = Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )
        temp_file /= f".{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            temp_file.remove()
            raise FileExistsError(self._text)

    def qualified(self) -> "Location":
        """Return the fully qualified path, including its scheme."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def make_folder(self) -> None:
        """Create the directory, which must not already exist."""
        if self.exists():
            raise FileExistsError(self._text)
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory. Never overwrites an existing target."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target._text)

    def remove(self) -> None:
        """Delete the path recursively. Callers should only use this on paths they have just created."""
        self._fs.delete(self._path, True)

    def _glob(self, glob_pattern: str):
        return (
            self._fs.globStatus(
                self._class("org.apache.hadoop.fs.Path")(
                    f"{self.pattern}/{glob_pattern}"
                )
            )
            or []
        )

    def _class(self, name: str):
        return _get_java_class(self.spark._jvm, name)

    @cached_property
    def _settings(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self):
        return self._class("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._settings)


@cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)
