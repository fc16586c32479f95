"""Numbered entries in a folder, of which each number is given out once.

Writers put their results into folders of their own and then add an entry that names them. When
several try to add the same number, the first one wins and the others learn of it. So readers see a result
whole or not at all, and never two for one. An entry is renamed into place, which HDFS does only if
the name is free; on stores without such a rename, one writer at a time must be ensured otherwise.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Entries:
    """Entries of JSON values below ``folder``; it need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.root = self.jvm.org.apache.hadoop.fs.Path(folder)
        self.files = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.root, name)

    def _read(self, name: str) -> dict:
        stream = self.files.open(self._path(name))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def newest(self) -> tuple[int, dict]:
        """Number and value of the last entry; 0 and an empty value before the first."""
        if not self.files.exists(self.root):
            return 0, {}
        names = [status.getPath().getName() for status in self.files.listStatus(self.root)]
        last = max((name for name in names if name.endswith(".json") and not name.startswith(".")), default=None)
        return (int(last.removesuffix(".json")), self._read(last)) if last else (0, {})

    def add(self, number: int, value: dict) -> bool:
        """Whether ``value`` is now the entry of this number; not if another writer was first."""
        own, name = self._path(f".{uuid.uuid4().hex}"), f"{number:010d}.json"
        if self.files.exists(self._path(name)):
            return False
        out = self.files.create(own)
        out.write(bytearray(json.dumps(value), "utf-8"))
        out.close()
        if self.files.rename(own, self._path(name)):
            return self._read(name) == value
        self.files.delete(own, False)
        return False
