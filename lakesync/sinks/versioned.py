"""Tables published as versions, so readers see the old or the new state.

A version is a list of data folders: one with whole rows (the base), then any
number with changed rows only. A publish writes its rows in their final place
with a normal parallel Spark write and commits them with one small file, created
only if it is absent. A publish that fails part-way leaves the previous version
current, and of two publishers of one version the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.operators.cdc import is_live, latest_per_key, newest_changes, replace_rows, visible_rows, winning_in_turn
from lakesync.sources import fs

VERSIONS = "_versions"
RUN = "_run"  # the version that wrote a changed row
FOLDER = "_version"  # names the folder of a version's changed rows
TURN = "_turn"  # the place of a row's batch among those merged together, from 1
WAS_LIVE = "_was_live"  # whether readers saw the key of a changed row before


class VersionedTable:
    """A table under ``root`` with versions 1, 2, ...; each keeps a note given by its publisher."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(name.removesuffix(".json")) for name in fs.list_names(self.spark, f"{self.root}/{VERSIONS}"))

    def current_version(self) -> int | None:
        """The newest version whose commit file is complete, or None."""
        complete = (v for v in reversed(self.versions()) if fs.read_marker(self.spark, self._manifest_path(v)))
        return next(complete, None)

    def note(self, version: int | None = None) -> dict:
        """The note of a version (the current one by default); empty before the first publish."""
        version = version or self.current_version()
        return self._manifest(version)["note"] if version else {}

    def stored(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version as they were written, or None before the first publish."""
        version = version or self.current_version()
        return self._rows(self._manifest(version)) if version else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows that readers of a version (the current one by default) get."""
        rows = self.stored(version)
        return None if rows is None else self._visible(rows)

    def publish(self, rows: DataFrame, note: dict | Callable[[DataFrame], dict] | None = None,
                after: int | None = None) -> int:
        """Make ``rows`` the whole table. ``after`` names the version that they were made from, if any.

        ``note`` may be a function of the rows that readers of the new version will get.
        """
        version = (after or self.current_version() or 0) + 1
        part = f"data/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/{part}")
        [note] = self._sized([note], version, part)
        return self._commit(version, {"parts": [part], "keys": [], "schema": rows.schema.jsonValue()}, note)

    def publish_changes(self, rows: DataFrame, keys: Sequence[str], notes: Sequence, after: int) -> int:
        """Publish one version per note, in order, each replacing or adding the rows that have it in ``RUN``.

        A version has one row per key. The rows of all versions are written together, in a folder each.
        """
        part = f"data/{uuid.uuid4().hex}"
        rows.withColumn(FOLDER, F.col(RUN)).write.partitionBy(FOLDER).parquet(f"{self.root}/{part}")
        folders = set(fs.list_names(self.spark, f"{self.root}/{part}"))
        manifest = self._manifest(after) | {"keys": list(keys), "schema": rows.drop(RUN, WAS_LIVE).schema.jsonValue()}
        for version, note in enumerate(self._sized(notes, after + 1, part), start=after + 1):
            if f"{FOLDER}={version}" in folders:
                manifest["parts"] = [*manifest["parts"], f"{part}/{FOLDER}={version}"]
            self._commit(version, manifest, note)
        return after + len(notes)

    def rewrite(self) -> int:
        """Publish the current rows as a new base, so that reads no longer gather earlier changes."""
        version = self.current_version()
        return self.publish(self.stored(version), self.note(version), after=version)

    def history(self, version: int | None = None) -> DataFrame:
        """The base rows (``_run`` 0) and every changed row written since, with the version that wrote it.

        ``_was_live`` tells whether readers saw the key of a changed row before.
        """
        base, changes = self._parts(self._manifest(version or self.current_version()))
        rows = base.withColumn(RUN, F.lit(0)).withColumn(WAS_LIVE, F.lit(False))
        return rows if changes is None else rows.unionByName(changes)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows

    def _parts(self, manifest: dict) -> tuple[DataFrame, DataFrame | None]:
        """The base rows and the changed rows; the recorded schema spares reading file footers first."""
        schema = T.StructType.fromJson(manifest["schema"])
        base, *changes = [f"{self.root}/{part}" for part in manifest["parts"]]
        rows = self.spark.read.schema(schema).parquet(base)
        if not changes:
            return rows, None
        own = [T.StructField(RUN, T.IntegerType()), T.StructField(WAS_LIVE, T.BooleanType())]
        return rows, self.spark.read.schema(T.StructType([*schema, *own])).parquet(*changes)

    def _rows(self, manifest: dict) -> DataFrame:
        base, changes = self._parts(manifest)
        if changes is None:
            return base
        newest = latest_per_key(changes, manifest["keys"], [F.col(RUN).desc()]).drop(RUN)
        return replace_rows(base, newest, manifest["keys"])

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{VERSIONS}/{version:08d}.json"

    def _manifest(self, version: int) -> dict:
        return json.loads(fs.read_marker(self.spark, self._manifest_path(version)))

    def _sized(self, notes: Sequence, version: int, part: str) -> list:
        """The notes of the versions from ``version`` on, whose rows were just written to ``part``."""
        return list(notes)

    def _commit(self, version: int, manifest: dict, note) -> int:
        note = (note(self._visible(self._rows(manifest))) if callable(note) else note) or {}
        if not fs.create_marker(self.spark, self._manifest_path(version), json.dumps(manifest | {"note": note})):
            raise RuntimeError(f"version {version} of {self.root} was published by another run")
        return version


class MergedTable(VersionedTable):
    """The newest version of every key, merged batch by batch.

    Deleted keys stay as hidden rows and commit times are stored in full;
    readers get the live rows with times cut to milliseconds.
    """

    def merge(self, batch: DataFrame, keys: Sequence[str], remember_deletes: bool = False, note=None) -> int:
        """Publish the batch's rows that win over the stored ones.

        With ``remember_deletes``, a row older than the delete of its key
        loses to it; otherwise it brings the key back.
        """
        return self._merge(batch.withColumn(TURN, F.lit(1)), keys, remember_deletes, [note])

    def merge_in_turn(self, batches: DataFrame, keys: Sequence[str], by: str, notes: dict[str, dict],
                      remember_deletes: bool = False) -> int:
        """``merge`` the batches named by the column ``by`` one after another, in the order of ``notes``.

        Each batch meets the table as the one before it left it, and is published as a
        version of its own with its note. All are read, compared and written together.
        """
        turn = F.array_position(F.array(*map(F.lit, notes)), F.col(by)).cast("int")
        return self._merge(batches.withColumn(TURN, turn).where(F.col(TURN) > 0), keys, remember_deletes, list(notes.values()))

    def _merge(self, batches: DataFrame, keys: Sequence[str], remember_deletes: bool, notes: list) -> int:
        version, done = self.current_version(), 0
        if version is None:
            version, done = self.publish(newest_changes(batches.where(F.col(TURN) == 1).drop(TURN), keys), notes[0]), 1
        if done == len(notes):
            return version
        later = batches.where(F.col(TURN) > done).withColumn(RUN, F.col(TURN) + F.lit(version - done)).drop(TURN)
        changed = winning_in_turn(self.history(version), later, keys, RUN, WAS_LIVE, remember_deletes)
        return self.publish_changes(changed, keys, notes[done:], after=version)

    def _sized(self, notes: Sequence, version: int, part: str) -> list:
        """A note with ``rows_before`` gets ``row_count`` instead, from the rows just written: the table isn't read.

        Where ``rows_before`` is None, it is the ``row_count`` of the version before.
        """
        if not any(isinstance(note, dict) and "rows_before" in note for note in notes):
            return list(notes)
        written = self.spark.read.schema(f"sys_operation string, {RUN} int, {WAS_LIVE} boolean").parquet(f"{self.root}/{part}")
        growth = dict(written.groupBy(F.coalesce(RUN, F.lit(version))).agg(F.count_if(is_live()) - F.count_if(WAS_LIVE)).collect())
        sized = []
        for run, note in enumerate(notes, start=version):
            before = note["rows_before"]
            if before is None:
                before = (sized[-1] if sized else self.note(run - 1))["row_count"]
            sized.append({k: v for k, v in note.items() if k != "rows_before"} | {"row_count": before + growth.get(run, 0)})
        return sized
    def _visible(self, rows: DataFrame) -> DataFrame:
        return visible_rows(rows)
