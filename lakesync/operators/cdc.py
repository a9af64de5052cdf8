"""Change-data-capture merge: current state from a snapshot and a change log.

Rows of both sides are in the trusted layout (contract columns, then the
system columns). A merge is one union, one window partitioned by the key and
one filter. Spark plans the newest-row filter as a partial top-1 per key
before the shuffle (``WindowGroupLimit``), so a hot key ships at most one row
per input partition, not all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions.text import truncate_millis

SIDE = "_side"  # 0 for stored rows, 1 for rows of the change batch
ROW_NUMBER = "rn"
DELETE = "D"


def is_live(op: str | Column = "sys_operation") -> Column:
    """True unless the operation is exactly 'D' or NULL ('d' is an ordinary row)."""
    op = F.col(op) if isinstance(op, str) else op
    return op.isNotNull() & (op != F.lit(DELETE))


def drop_deletes(df: DataFrame, op: str = "sys_operation") -> DataFrame:
    """Keep rows whose operation is live; exact 'D' and NULL are removed."""
    return df.where(is_live(op))


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = ROW_NUMBER) -> DataFrame:
    """Number the versions of each key 1, 2, ... in ``order``, keeping every row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``; the whole row is kept."""
    return rank_versions(df, keys, order, "_rn").where(F.col("_rn") == 1).drop("_rn")


def merge_order(columns: Sequence[str]) -> list[Column]:
    """Total order of competing versions of one key.

    Newest commit time first (NULL last); on equal times a batch row beats a
    stored row, then the later landing day and file win. Rows still tied are
    ordered by their own values (operation, then each column ascending, NULL
    first), so the choice is repeatable and independent of input order.
    """
    fixed = ("sys_commit_timestamp", "sys_file_date", "sys_file_name", "sys_operation", "sys_commit_time")
    return [
        F.col("sys_commit_timestamp").desc_nulls_last(),
        F.col(SIDE).desc(),
        F.col("sys_file_date").desc_nulls_last(),
        F.col("sys_file_name").desc_nulls_last(),
        F.col("sys_operation").asc_nulls_first(),
        *[F.col(f"`{c}`").asc_nulls_first() for c in columns if c not in fixed],
    ]


def newest_versions(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest version of every key over the stored rows and the batch, deletes included.

    Both frames must have the same columns (the trusted layout). Times are
    ranked as given and cut to milliseconds afterwards.
    """
    columns = batch.columns
    parts = batch.withColumn(SIDE, F.lit(1))
    if stored is not None:
        parts = stored.select(*columns).withColumn(SIDE, F.lit(0)).unionByName(parts)
    return cut_times(latest_per_key(parts, keys, merge_order(columns)).select(*columns))


def cut_times(df: DataFrame) -> DataFrame:
    return df.withColumn("sys_commit_timestamp", truncate_millis("sys_commit_timestamp"))


def visible_rows(state: DataFrame) -> DataFrame:
    """What readers of a merged state get: live rows, commit times cut to milliseconds."""
    return cut_times(drop_deletes(state))


def merge_changes(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert and delete by key: the newest version of each key wins, whole.

    Deletes take part in the ranking so that they displace older stored rows,
    then keys whose newest version is a delete (or has no operation) are removed.
    """
    return drop_deletes(newest_versions(stored, batch, keys))


def _renamed(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in columns])


def _same_key(keys: Sequence[str], left: str, right: str) -> Column:
    """Keys compare NULL-safely: a NULL key is one group."""
    return reduce(Column.__and__, [F.col(f"`{left}{k}`").eqNullSafe(F.col(f"`{right}{k}`")) for k in keys])


def replace_rows(stored: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stored`` with the rows of the keys in ``changed`` replaced or added.

    Spark sends the changed keys to every task when their size allows, which
    leaves the stored rows in place, and shuffles both sides otherwise.
    """
    kept = stored.join(_renamed(changed, keys, "_new_"), _same_key(keys, "", "_new_"), "left_anti")
    return kept.unionByName(changed.select(*stored.columns))


def newest_changes(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch's newest version of each key, deletes included. Times stay as given."""
    return latest_per_key(batch.withColumn(SIDE, F.lit(1)), keys, merge_order(batch.columns)).drop(SIDE)


def winning_changes(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch's newest version of each key, deletes included, unless a stored version is newer.

    ``stored`` has one row per key. Only its keys and commit times are read,
    and on equal times the batch wins. Times stay as given.
    """
    newest = newest_changes(batch, keys)
    if stored is None:
        return newest
    timed = [*keys, "sys_commit_timestamp"]
    old, new = F.col("_old_sys_commit_timestamp"), F.col("_new_sys_commit_timestamp")
    newer_stored = old.isNotNull() & (new.isNull() | (old > new))
    stale = _renamed(stored, timed, "_old_").join(
        _renamed(newest, timed, "_new_"), _same_key(keys, "_old_", "_new_") & newer_stored)
    return newest.join(_renamed(stale, [f"_old_{k}" for k in keys], ""), _same_key(keys, "", "_old_"), "left_anti")


def winning_in_turn(history: DataFrame, batches: DataFrame, keys: Sequence[str], run: str, was_live: str,
                    remember_deletes: bool = False) -> DataFrame:
    """The rows that win when batches are merged one after another, in the order of their ``run``.

    Each batch's newest version of a key replaces the stored one unless that is newer; a stored
    delete is only held to be newer with ``remember_deletes``. ``history`` has every row stored
    before, of which the highest ``run`` of a key holds. Only its rows of the batches' keys are
    gathered, with their times. A key brings at most one row per batch, and each of them is
    compared with what the ones before it left. ``was_live`` tells whether the key was live then.
    """
    stored = history.select(*[F.col(f"`{k}`").alias(f"_old_{k}") for k in keys], F.col("sys_commit_timestamp").alias("_time"),
                            is_live().alias("_live"), F.col(run).alias("_stored_by"))
    stored = stored.join(_renamed(batches, keys, "_new_"), _same_key(keys, "_old_", "_new_"), "left_semi")
    held = stored.groupBy(*[F.col(f"`_old_{k}`").alias(k) for k in keys]).agg(
        F.max_by("_time", "_stored_by").alias("_time"), F.max_by("_live", "_stored_by").alias("_live")).select(
        *[F.col(f"`{k}`") for k in keys], F.struct("_time", "_live").alias("_own"))

    def replaces(new: Column, old: Column) -> Column:
        newer = old["_time"].isNotNull() & (new["_time"].isNull() | (old["_time"] > new["_time"]))
        return ~(newer & (F.lit(remember_deletes) | old["_live"]))

    newest = latest_per_key(batches.withColumn(SIDE, F.lit(1)), [*keys, run], merge_order(batches.columns)).drop(SIDE)
    own = F.struct(F.col("sys_commit_timestamp").alias("_time"), is_live().alias("_live"))
    nothing = F.struct(F.lit(None).cast("timestamp").alias("_time"), F.lit(False).alias("_live"))
    earlier = Window.partitionBy(*keys).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    # What is held has no run, so it comes first among the rows of its key.
    compared = newest.withColumn("_own", own).unionByName(held, allowMissingColumns=True).withColumn(
        "_earlier", F.collect_list("_own").over(earlier)).where(F.col(run).isNotNull()).withColumn(
        "_before", F.aggregate("_earlier", nothing, lambda old, new: F.when(replaces(new, old), new).otherwise(old)))
    return compared.where(replaces(F.col("_own"), F.col("_before"))).select(
        *[F.col(f"`{c}`") for c in batches.columns], F.col("_before._live").alias(was_live))


def merge_into(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``merge_changes`` for a batch that touches a small part of a large stored table.

    Only the batch is ranked; stored rows of other keys pass through.
    """
    if stored is None:
        return merge_changes(None, batch, keys)
    return drop_deletes(replace_rows(stored, cut_times(winning_changes(stored, batch, keys)), keys))


def merge_into_keeping_tombstones(live: DataFrame | None, tombstones: DataFrame | None, batch: DataFrame,
                                  keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``merge_keeping_tombstones`` that leaves stored rows of other keys in place."""
    if live is None and tombstones is None:
        return merge_keeping_tombstones(None, None, batch, keys)
    stored = live if tombstones is None else (tombstones if live is None else live.unionByName(tombstones))
    return split_tombstones(replace_rows(stored, cut_times(winning_changes(stored, batch, keys)), keys))


def split_tombstones(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a merged state into live rows and tombstones (deleted keys)."""
    return state.where(is_live()), state.where(~is_live())


def merge_keeping_tombstones(
    live: DataFrame | None, tombstones: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into a state that remembers deletes.

    A tombstone keeps the commit time of the delete, so a late row older than
    the delete loses to it instead of reviving the key.
    """
    stored = live
    if tombstones is not None:
        stored = tombstones if stored is None else stored.unionByName(tombstones)
    return split_tombstones(newest_versions(stored, batch, keys))


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index of a task in its low 33 bits


def spread_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = ROW_NUMBER) -> DataFrame:
    """``row_number()`` per key in ``order`` without sending any key's rows to one task.

    A global sort range-partitions the rows on (keys, order), so a hot key is
    split across many tasks. Each task numbers its slice through the row
    index in ``monotonically_increasing_id``; per (task, key) counts, summed
    over the earlier slices of the same key, give each slice's offset. The
    per-key window runs over one row per slice, not per row. The numbered
    rows are checkpointed so that both uses see the same ids, however the
    shuffle is read back.
    """
    from lakesync.sources import fs

    fs.work_root(df.sparkSession)
    sort_keys = [F.col(f"`{k}`").asc_nulls_first() for k in keys] + list(order)
    ranked = df.orderBy(*sort_keys).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ranked = ranked.withColumn("_slice", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    slices = ranked.groupBy("_slice", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    s = slices.select(F.col("_slice").alias("_s_slice"), *[F.col(f"`{k}`").alias(f"_s_{k}") for k in keys],
                      "_first", "_offset")
    cond = F.col("_slice") == F.col("_s_slice")
    for k in keys:
        cond = cond & F.col(f"`{k}`").eqNullSafe(F.col(f"_s_{k}"))
    joined = ranked.join(s, cond)
    rn = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], rn.alias(name))
