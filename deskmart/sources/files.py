"""Access to folders and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Paths created by this process. Nothing else is ever deleted.
_owned_paths: set[str] = set()


class Folder:
    """A folder on local disk, HDFS or object storage, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._file_system = root.getFileSystem(self._configuration)
        self.location = self._file_system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Resolve `name` against this folder. A URI with a scheme is returned unchanged."""
        return name if ":/" in name else f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path(name)))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        folder = self._hadoop_path(self.path(name))
        statuses = self._file_system.listStatus(folder)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Serialize the array as {path,path} to fetch all paths in a single Py4J call.
        serialized_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{serialized_paths[1:-1]}".split(f",{folder.toString()}/")[1:])

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register its path as owned by this process."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _owned_paths.add(self.path(name))
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this process created `name` or its parent folder."""
        path = self.path(name)
        return path in _owned_paths or path.rpartition("/")[0] in _owned_paths

    def remove_own(self, name: str) -> None:
        """Delete a file or folder only if this process owns it."""
        if self.is_own(name):
            self._file_system.delete(self._hadoop_path(self.path(name)), True)
            prefix = f"{self.path(name)}/"
            _owned_paths.difference_update(
                path for path in list(_owned_paths) if f"{path}/".startswith(prefix)
            )

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename a file or folder. An existing target is never overwritten."""
        source, target = (
            self._hadoop_path(self.path(entry)) for entry in (name, new_name)
        )
        self._file_system.mkdirs(target.getParent())
        # FileSystem.rename overwrites the target on some stores; FileContext.rename never does.
        file_context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        options = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename").values()[:0]
        try:
            file_context.getFileContext(target.toUri(), self._configuration).rename(
                source, target, options
            )
        except Py4JJavaError as error:
            if self.exists(new_name):
                raise FileExistsError(self.path(new_name)) from error
            raise
        if self.path(name) in _owned_paths:
            _owned_paths.remove(self.path(name))
            _owned_paths.add(self.path(new_name))

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._hadoop_path(self.path(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        parent, separator, _ = name.rpartition("/")
        temp_name = self.new_name(f"{parent}{separator}_draft-")
        stream = self._file_system.create(
            self._hadoop_path(self.path(temp_name)), False
        )
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)
