"""The list of live data folders of a file-based table, changed in one atomic step.

Each version of a table is a small text file that names the folders holding its
rows, one on each line.  A change writes the next version under a temporary name and
renames it; the rename fails if another writer was faster, so no change is
lost.  Readers take the version with the greatest number.  Nothing is deleted:
folders that a version no longer names stay readable for jobs that started
before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class TableVersions:
    """The versions of the table at ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop
        self._io = sc._jvm.org.apache.commons.io.IOUtils
        self._no_options = sc._gateway.new_array(getattr(self._hadoop.fs, "Options$Rename"), 0)
        self.folder = self._path(f"{root}/_versions")
        self._conf = sc._jsc.hadoopConfiguration()
        self._fs = self.folder.getFileSystem(self._conf)

    def _path(self, *parts):
        return self._hadoop.fs.Path(*parts)

    def latest(self) -> tuple[int, list[str]]:
        """The number of the latest version and its folders; version 0 has none."""
        if not self._fs.exists(self.folder):
            return 0, []
        names = [status.getPath().getName() for status in self._fs.listStatus(self.folder)]
        number = max((int(name) for name in names if name.isdigit()), default=0)
        if not number:
            return 0, []
        stream = self._fs.open(self._path(self.folder, str(number)))
        try:
            return number, self._io.toString(stream, "UTF-8").split("\n")[:-1]
        finally:
            stream.close()

    def subfolders(self, path: str) -> list[str]:
        """The names of the folders in the folder at ``path``."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path)) if s.isDirectory())

    def change(self, folders_after: Callable[[list[str]], list[str]]) -> None:
        """Make ``folders_after(folders)`` the next version, whatever others commit meanwhile.

        ``folders_after`` is called again with the newer folders each time another writer was faster.
        """
        while True:
            number, folders = self.latest()
            text = "".join(f"{folder}\n" for folder in folders_after(folders))
            draft = self._path(self.folder, f"draft-{uuid.uuid4().hex}")
            stream = self._fs.create(draft)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            if self._switch(draft, self._path(self.folder, str(number + 1))):
                return

    def _switch(self, draft, version) -> bool:
        """Rename ``draft`` to ``version``; false if that version exists."""
        try:
            self._hadoop.fs.FileContext.getFileContext(version.toUri(), self._conf).rename(draft, version, self._no_options)
            return True
        except Py4JJavaError:
            if not self._fs.exists(version):
                raise
            self._fs.delete(draft, False)
            return False
