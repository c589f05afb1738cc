"""The lasting ticket table: every drop load adds to what earlier loads left.

Each try to load writes a folder of its own.  Its rows count once a numbered marker, written
last, names that folder; so a load that fails anywhere changes nothing, and readers see whole
loads only.  Of two loads that run at once, the second to finish finds its number taken and
starts again from what the first left.

A file is known by its name.  Files that any load has dealt with, also by rejecting or
skipping them, are left out of later loads, so a repeated load writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.runtime import create_file, read_files, released_tables
from recordflow.sources.drops import LOADED_COLUMNS, MALFORMED_COLUMNS, DropLoad, manifest

LOAD, GOOD = "_load", "_good"
DROP_LINES = "file_name string, line_no bigint, line binary, arrived_at timestamp_ntz"


class TicketTable:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _markers(self) -> list[str]:
        return read_files(self.spark, f"{self.root}/commits")

    def loads(self) -> list[str]:
        """Names of all finished loads, in the order in which they ended."""
        return [name for name in self._markers() if name]  # a marker left empty by a crash names none

    def _stored(self, part: str, loads: list[str]) -> DataFrame:
        load = DropLoad(self.spark.createDataFrame([], DROP_LINES))
        fields = (load.manifest() if part == "manifest" else load.all_lines(GOOD)).schema.fields
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", {LOAD} string"
        if not loads:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.root}/{part}"
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/{LOAD}={name}" for name in loads])

    def read(self, part: str = "tickets") -> DataFrame:
        """``tickets``, ``malformed`` lines, ``rejected`` files or the ``manifest`` of all finished loads, with the load that brought them."""
        loads = self.loads()
        if part == "manifest":
            return self._stored(part, loads)
        if part == "rejected":
            return self._stored("manifest", loads).where("status = 'rejected'").select("file_name", "reason", "arrived_at", LOAD)
        lines = self._stored("lines", loads)
        if part == "malformed":
            return lines.where(~F.col(GOOD)).select(*MALFORMED_COLUMNS, LOAD)
        return lines.where(GOOD).select(*LOADED_COLUMNS, LOAD)

    def _finish(self, name: str, number: int) -> bool:
        """Make the load count as the one of this number; false if another load has taken it."""
        return create_file(self.spark, f"{self.root}/commits/{number:08d}", name)

    def start_from(self, tickets: DataFrame) -> None:
        """Begin the table with rows that no drop brought."""
        name = f"start-{uuid.uuid4().hex[:12]}"
        tickets.write.parquet(f"{self.root}/lines/{LOAD}={name}/{GOOD}=true")
        DropLoad(self.spark.createDataFrame([], DROP_LINES)).manifest().write.parquet(f"{self.root}/manifest/{LOAD}={name}")
        if not self._finish(name, 0):
            raise ValueError(f"the table in {self.root} has begun already")

    def append(self, lines: DataFrame) -> str | None:
        """Load the files of ``lines`` that are new; return the load's name, or None if there are none."""
        while True:
            markers = self._markers()
            known = self._stored("manifest", [m for m in markers if m]).select("file_name").distinct()
            new = lines.join(known, "file_name", "left_anti")
            if new.isEmpty():
                return None
            name = uuid.uuid4().hex[:12]
            with released_tables(self.spark):
                load = DropLoad(new, keep_headers=True)
                folder = f"{self.root}/lines/{LOAD}={name}"
                load.all_lines(GOOD).write.partitionBy(GOOD).parquet(folder)
                # Lines are parsed once; their counts come from what was written.
                written = self._stored("lines", [name]).select(F.col("source_file").alias("file_name"), "n_fields", F.col("expected_fields").alias("width"))
                manifest(new, load.status, written).write.parquet(f"{self.root}/manifest/{LOAD}={name}")
            if self._finish(name, len(markers)):
                return name
