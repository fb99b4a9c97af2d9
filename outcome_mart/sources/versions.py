"""One fixed place for tables that are replaced as a whole.

A writer fills a new folder and then publishes it: one small numbered file in
the place's log names the folders that readers get from now on.  Writing this
file is the only step that readers notice, so they see the tables of one
version or of the next, never some of each, also while a writer is at work or
after one has stopped halfway.  Folders of earlier versions stay, and so do
results that still read them; delete them when nothing does.

A place can hold several entries side by side, such as one per run date.
"""

from __future__ import annotations

import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ATTEMPTS = 50
# Shared file systems rename in one step; a local disk, which one process uses, does not.
_publishing = threading.Lock()


class Versions:
    """The entries of ``place``, each a list of folders that hold its tables."""

    def __init__(self, spark: SparkSession, place: str) -> None:
        self.spark, self.place = spark, place.rstrip("/")
        self._jvm = spark._jvm
        self._log = self._path(f"{self.place}/_versions")
        self._files = self._log.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        if not self._files.exists(self._log):
            return 0, {}
        names = [f.getPath().getName() for f in self._files.listStatus(self._log)]
        number = max([int(n) for n in names if n.isdigit()], default=0)
        if not number:
            return 0, {}
        return number, json.loads(self.spark.read.text(f"{self._log.toString()}/{number:012}", wholetext=True).first()[0])

    def new_folder(self) -> str:
        """A folder below the place that no other writer uses and no reader sees yet."""
        return f"{self.place}/{uuid.uuid4().hex}"

    def entries(self) -> dict[str, list[str]]:
        """The folders of every entry."""
        return {entry: [f"{self.place}/{f}" for f in folders] for entry, folders in self._newest()[1].items()}

    def folders(self, entry: str = "") -> list[str]:
        """The folders of one entry; none if it was never published."""
        return self.entries().get(entry, [])

    def publish(self, folders: list[str], entry: str = "", expected: list[str] | None = None) -> None:
        """Make ``folders``, all made by ``new_folder``, the ones of ``entry``; other entries stay.

        With ``expected``, fail if the entry has other folders by now, since
        what was built on them would hide another writer's work.
        """
        names = lambda paths: [p.removeprefix(f"{self.place}/") for p in paths]
        for _ in range(ATTEMPTS):
            with _publishing:
                number, entries = self._newest()
                if expected is not None and entries.get(entry, []) != names(expected):
                    raise RuntimeError(f"another load has changed {self.place} in the meantime; run this one again")
                if self._added(number + 1, json.dumps({**entries, entry: names(folders)})):
                    return
        raise RuntimeError(f"{self.place} kept changing while a version was published")

    def _added(self, number: int, text: str) -> bool:
        """Write log file ``number`` in one step; false if another writer was faster."""
        draft = self._path(f"{self._log.toString()}/.{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        options = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._log.toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            context.rename(self._files.makeQualified(draft), self._files.makeQualified(self._path(f"{self._log.toString()}/{number:012}")), options)
            return True
        except Py4JJavaError as err:
            self._files.delete(draft, False)
            if "FileAlreadyExists" in err.java_exception.getClass().getName():
                return False
            raise
