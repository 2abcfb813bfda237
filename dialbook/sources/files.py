"""Hadoop file system operations that Spark's readers and writers don't provide."""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path, self._spark = path, spark
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._hadoop_class("Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._root))

    def is_same_as(self, path: str) -> bool:
        """Return whether ``path`` and this folder have the same fully qualified path."""
        other = self._path_class(path)
        qualified = other.getFileSystem(self._files.getConf()).makeQualified(other)
        return self._files.makeQualified(self._root).equals(qualified)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry at the relative path ``name``."""
        return self._files.exists(self._entry(name))

    def write(self, name: str, text: str = "") -> None:
        """Create a small text file in the folder."""
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _entry(self, name: str) -> JavaObject:
        return self._files.makeQualified(self._path_class(self._root, name))

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")


class ScratchFolder(Folder):
    """A temporary folder. Its unique random name makes it the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = "") -> None:
        super().__init__(spark, f"{prefix}{uuid.uuid4().hex}{suffix}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)


class Draft(ScratchFolder):
    """A hidden staging folder for a file that will be published to ``target_dir``.

    It is a sibling of ``target_dir``, so publishing is a rename. Use it as a context manager; the
    folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        parent, separator, name = target_dir.rstrip("/").rpartition("/")
        super().__init__(spark, f"{parent}{separator}_draft-", f"-{name}")
        self._target = self._path_class(target_dir)

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def can_join(self) -> bool:
        """Return whether the file system supports concatenation. HDFS does, by relinking blocks."""
        return self._raw_files().hasPathCapability(
            self._root, "fs.capability.paths.concat"
        )

    def join(self, parts: Sequence[str], name: str) -> None:
        """Concatenate ``parts`` in order into one file, without passing data through the driver."""
        fs = self._raw_files()
        non_empty = [
            entry
            for entry in map(self._entry, parts)
            if fs.getFileStatus(entry).getLen()
        ]
        fs.create(self._entry(name)).close()
        if self._is_mounted():
            sizes = {
                part.toUri().getPath(): fs.getFileStatus(part).getLen()
                for part in non_empty
            }
            _concat_files_in_parallel(
                self._spark, sizes, self._entry(name).toUri().getPath()
            )
        else:
            fs.concat(self._entry(name), self._array(self._path_class, non_empty))

    def publish(self, name: str, final_name: str) -> None:
        """Move a completed file into the target folder, overwriting any file of the same name."""
        rename_option = self._hadoop_class("Options").Rename
        overwrite = self._array(rename_option, [rename_option.OVERWRITE])
        final_path = self._path_class(self._target, final_name)
        self._files.mkdirs(self._target)
        self._hadoop_class("FileUtil").rename(
            self._files, self._entry(name), final_path, overwrite
        )

    def _is_mounted(self) -> bool:
        return self._files.getScheme() == "file"

    def _raw_files(self) -> JavaObject:
        """Return the file system, bypassing the checksum layer if it is local."""
        return self._files.getRawFileSystem() if self._is_mounted() else self._files

    def _array(
        self, element_type: JavaClass, items: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(element_type, len(items))
        array[:] = items
        return array


def _concat_files_in_parallel(
    spark: SparkSession, sizes: dict[str, int], target: str
) -> None:
    """Copy each file to its own byte range of ``target`` in Spark tasks. Retries are idempotent.

    :param sizes: file sizes by path, in concatenation order. All executors must mount these paths.
    """

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source_file, open(
                    target, "r+b"
                ) as target_file:
                    target_file.seek(part["start"])
                    shutil.copyfileobj(source_file, target_file)
            yield batch

    offsets = [0, *accumulate(sizes.values())][:-1]
    parts = spark.createDataFrame(pa.table({"path": list(sizes), "start": offsets}))
    parts.mapInArrow(copy_parts, parts.schema).write.format("noop").mode(
        "append"
    ).save()
