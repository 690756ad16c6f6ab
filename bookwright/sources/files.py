"""File operations not covered by the DataFrame API, for any file system accessible to the cluster."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


class FileSystem:
    """Wrapper around the Hadoop file system for a location."""

    def __init__(self, context: SparkContext, location: str) -> None:
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )
        self._jvm = context._jvm

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, non-recursively."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Return the first non-empty line of an optionally compressed UTF-8 file, with minimal read-ahead."""
        stream = self._fs.open(self._path(path))
        try:
            codec = self._codecs.getCodec(self._path(path))
            input_stream = codec.createInputStream(stream) if codec else stream
            return (
                getattr(self._jvm, "java.util.Scanner")(
                    input_stream, "UTF-8"
                ).findWithinHorizon(r"[^\r\n]+", 0)
                or ""
            )
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    def create_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._create_folder(path)
        self._fs.deleteOnExit(self._path(path))

    @contextmanager
    def passing_folder(self, path: str) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        self._create_folder(path)
        try:
            yield
        finally:
            self._fs.delete(self._path(path), True)

    @cached_property
    def _codecs(self) -> JavaObject:
        return getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())

    def _create_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
