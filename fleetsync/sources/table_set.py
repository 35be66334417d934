"""Tables that change together: readers see all of a run's changes or none.

Every run writes new folders, then one manifest that names the folders each table consists of. Only
the manifest makes them visible. It is renamed into place under the next number, which fails if
another run took that number first, so two runs at one time cannot both succeed unnoticed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetsync.sources.snapshots import run_label, write_version


class ConcurrentRun(RuntimeError):
    """Another run committed after this one had read the tables."""


@dataclass
class Manifest:
    """What the tables consist of after ``number`` commits, and the runs that made them."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    runs: list[str] = field(default_factory=list)


class TableSet:
    """Named tables under ``root``; one that no run has replaced yet is the frame in ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests/{name}")

    def manifest(self) -> Manifest:
        """The newest committed state."""
        every = self._path("*.json")
        files = every.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(every)
        names = sorted(f.getPath().getName() for f in files or [])
        if not names:
            return Manifest()
        text = self.spark.read.text(str(self._path(names[-1])), wholetext=True).first()[0]
        return Manifest(**json.loads(text))

    def read(self, name: str, manifest: Manifest | None = None) -> DataFrame:
        """A table as of ``manifest``, by default the newest one."""
        base = self.base[name]
        paths = (manifest or self.manifest()).tables.get(name)
        if paths is None:
            return base
        kept = [p for p in paths if p]
        stored = self.spark.read.schema(base.schema).parquet(*kept) if kept else None
        if "" not in paths:  # the base is no longer part of the table
            return stored
        return base if stored is None else base.unionByName(stored)

    def has_run(self, run_id: str) -> bool:
        return run_label(run_id) in self.manifest().runs

    def commit(self, run_id: str, seen: Manifest, replaced: dict[str, DataFrame | str],
               appended: dict[str, DataFrame | str] | None = None) -> None:
        """Replace and extend tables in one step; a run that is in the manifest changes nothing.

        Tables are frames to write or folders that the run wrote. ``seen`` is the manifest that the
        run read from; if another run has committed since, nothing changes and ConcurrentRun is raised.
        """
        if self.has_run(run_id):
            return
        tables = dict(seen.tables)
        for name, table in replaced.items():
            tables[name] = [self._written(name, table)]
        for name, table in (appended or {}).items():
            tables[name] = [*tables.get(name, [""]), self._written(name, table)]
        self._publish(Manifest(seen.number + 1, tables, [*seen.runs, run_label(run_id)]))

    def _written(self, name: str, table: DataFrame | str) -> str:
        return table if isinstance(table, str) else write_version(table, f"{self.root}/{name}")

    def _publish(self, manifest: Manifest) -> None:
        draft, final = self._path(f"draft-{uuid.uuid4().hex}"), self._path(f"{manifest.number:012d}.json")
        files = draft.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(vars(manifest)).encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            files.delete(draft, False)
            raise ConcurrentRun(f"another run has committed number {manifest.number} under {self.root}")
