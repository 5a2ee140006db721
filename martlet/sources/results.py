"""Tables made up of several stored results, switched and merged while readers carry on.

A small numbered document says which result folders belong to a table. A
result is written whole before a new document names it, so a reader sees the
table before a change or after it. What a stop leaves unnamed is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlet.session import made_here, remove_made_here
from martlet.sources.warehouse import Warehouse


class Document:
    """A JSON document on any storage that Spark reads; every change is a new file with the next number."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _newest(self) -> int | None:
        if not self._files.exists(self._path(self.folder)):
            return None
        names = [f.getPath().getName() for f in self._files.listStatus(self._path(self.folder))]
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=None)

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

    def read(self) -> dict | None:
        """The current content, or None before the first ``write``."""
        newest = self._newest()
        if newest is None:
            return None
        stream = self._files.open(self._path(self._file(newest)))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, content: dict) -> None:
        """Replace the content at once; fails if another writer has just done so."""
        number = (self._newest() or 0) + 1
        draft = self._path(f"{self.folder}/{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if self._files.exists(self._path(self._file(number))) or not self._files.rename(
                draft, self._path(made_here(self._file(number)))):
            raise RuntimeError(f"another writer has changed {self.folder}")
        # A reader may still be opening the last one.
        if number > 2:
            remove_made_here(self.spark, self._file(number - 2))


def to_merge(batches: list[int], most: int) -> int:
    """How many of the newest results to merge, given how many batches each holds, oldest first.

    None below ``most`` results. Else at most half of that number stays, and
    a large old result is left alone while newer ones are small beside it,
    so that a row is seldom written again.
    """
    if len(batches) < most:
        return 0
    kept = len(batches) - 1
    while kept > 0 and (kept >= most // 2 or batches[kept - 1] <= sum(batches[kept:])):
        kept -= 1
    return len(batches) - kept


class BatchResults:
    """What each batch adds to an aggregate, summed by a view over at most ``most`` stored results.

    Batches are numbered upwards; one that was added before, such as a batch
    replayed after a stop, adds nothing. ``combine`` turns the rows of several
    results into those of one with the same totals. Merged results stay until
    the next merge, for readers who had already started.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str, totals: str,
                 combine: Callable[[DataFrame], DataFrame], most: int = 8):
        self.warehouse, self.spark, self.name = warehouse, warehouse.spark, name
        self.schema, self.totals, self.combine, self.most = schema, totals, combine, most
        self.path = f"{warehouse.root}/{name}/results"
        self.document = Document(self.spark, f"{self.path}/_current")

    def _store(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        rows.write.parquet(made_here(f"{self.path}/{folder}"))
        return folder

    def _state(self) -> dict:
        return self.document.read() or {"last": -1, "results": [], "merged": []}

    def ensure(self) -> None:
        """Make the table known to this session, empty if nothing was added yet."""
        state = self._state()
        if not state["results"]:
            empty = self._store(self.spark.createDataFrame([], self.schema))
            state["results"] = [{"folder": empty, "batches": 0}]
            self.document.write(state)
        self._register(state)

    def _register(self, state: dict) -> None:
        wh = self.warehouse
        if wh.exists(self.name) and not wh.is_view(self.name):
            wh.drop(self.name)
        folders = ",".join(r["folder"] for r in state["results"])
        self.spark.sql(f"CREATE OR REPLACE VIEW {wh.qualified(self.name)} AS "
                       + self.totals.format(results=f"parquet.`{self.path}/{{{folders}}}`"))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add what ``batch`` contributes, then merge results if there are many."""
        state = self._state()
        if batch > state["last"]:
            state["results"].append({"folder": self._store(rows), "batches": 1})
            state["last"] = batch
            self.document.write(state)
            state = self._merged(state)
        self._register(state)

    def _merged(self, state: dict) -> dict:
        results = state["results"]
        count = to_merge([r["batches"] for r in results], self.most)
        if not count:
            return state
        kept, newest = results[:-count], results[-count:]
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{r['folder']}" for r in newest])
        merged = {"folder": self._store(self.combine(rows)), "batches": sum(r["batches"] for r in newest)}
        after = state | {"results": [*kept, merged], "merged": [r["folder"] for r in newest]}
        self.document.write(after)
        for folder in state["merged"]:
            remove_made_here(self.spark, f"{self.path}/{folder}")
        return after

    def stored_results(self) -> int:
        """How many stored results a reader opens."""
        return len(self._state()["results"])

    def read(self) -> DataFrame:
        return self.warehouse.table(self.name)
