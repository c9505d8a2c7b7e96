"""Current tables: keeping the latest version of each ridership and person row as feeds are revised.

Merging a snapshot rewrites the stored table as a new version, so a stopped merge never leaves a
partial table. A snapshot touches most keys, so stored and incoming rows are shuffled by key once to
choose winners. For a batch that touches few keys of a table, ``merge_into`` shuffles only those:
a join against the incoming keys tells them from the rest, which passes straight through.

Many small batches (daily ridership revisions, streamed person rows) are merged on read
instead: each batch is appended as a complete part without a shuffle, readers take the
latest row per key over the stored version and its parts. Every so many parts, the newest are
joined with older ones of their size, and the stored version is rewritten only when the parts
have grown to a good share of it. So the rows written follow the batches, not their number times the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_risk.operators.latest import (
    COLLISION_KEY,
    COLLISION_ORDER,
    RIDERSHIP_KEY,
    RIDERSHIP_ORDER,
    changed_keys,
    latest_by_key,
    merge_latest,
)
from transit_risk.plans.collisions import collision_persons_latest, quarantine_missing_ids
from transit_risk.sources.warehouse import Warehouse, folder_bytes

#: Parts of less than this fraction (one in so many) of the stored table's size touch few of its keys.
SMALL_SHARE = 50


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_into(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]
) -> DataFrame:
    """The stored table after upserting ``incoming``: unseen keys inserted, better rows replacing.

    Keys compare NULL-safely (a NULL key value is a key of its own). Stored rows whose key
    does not occur in ``incoming`` are kept as they are without being shuffled.
    """
    incoming = incoming.select(*stored.columns)
    touched = incoming.select(*keys).distinct()
    untouched = stored.join(touched, _null_safe_on(stored, touched, keys), "left_anti")
    contested = stored.join(touched, _null_safe_on(stored, touched, keys), "left_semi")
    winners = latest_by_key(contested.unionByName(incoming), list(keys), order)
    return untouched.unionByName(winners.select(*stored.columns))


def upsert_table(
    warehouse: Warehouse,
    layer: str,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    register: bool = True,
) -> DataFrame:
    """Merge ``incoming`` into the stored ``layer.name`` (created if absent) and return the result.

    Merging the same rows again gives the same table, so a replayed or restarted batch is
    harmless. A snapshot touches most keys, so all rows are shuffled by key once instead of being
    told apart by joins first.
    """
    if warehouse.exists(layer, name):
        merged = merge_latest(warehouse.read(layer, name), incoming, keys, order)
    else:
        merged = latest_by_key(incoming, list(keys), order).select(*incoming.columns)
    return warehouse.replace(merged, layer, name, register=register)


def read_current(
    warehouse: Warehouse, layer: str, name: str, keys: Sequence[str], order: Sequence[tuple[str, str]]
) -> DataFrame:
    """The current rows of a table kept by :func:`upsert_log`: the latest row of each key over the
    stored version and the parts merged since."""
    stored = warehouse.read(layer, name)
    if warehouse.pending_appends(layer, name) == 0:
        return stored
    return latest_by_key(stored, list(keys), order).select(*stored.columns)


def upsert_log(
    warehouse: Warehouse,
    layer: str,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    compact_every: int = 32,
) -> None:
    """Merge ``incoming`` by appending it; readers resolve keys with :func:`read_current`.

    A merge writes only the batch (no shuffle), so its cost follows the batch, not the table.
    From ``compact_every`` parts on, the newest parts become one, with every older part of up to twice
    their size. Once this includes the stored version, the table is rewritten with one row per key.
    Appending the same batch twice leaves exact repeats, which the latest-row step collapses,
    so a replayed batch changes nothing; a part is only read once complete, so a stopped
    merge loses nothing.
    """
    parts = warehouse.current_parts(layer, name)
    if not parts:
        winners = latest_by_key(incoming, list(keys), order).select(*incoming.columns)
        warehouse.replace(winners, layer, name, register=False)
        return
    warehouse.append(incoming, layer, name, register=False)
    if len(parts) >= compact_every:
        parts = warehouse.current_parts(layer, name)
        sizes = [folder_bytes(warehouse.spark, part) for part in parts]
        start = len(parts) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            warehouse.replace(read_current(warehouse, layer, name, keys, order), layer, name, register=False)
        elif start < len(parts) - 1:
            warehouse.merge_appends(layer, name, parts[start:])


def compact(
    warehouse: Warehouse, layer: str, name: str, keys: Sequence[str], order: Sequence[tuple[str, str]]
) -> DataFrame:
    """Store a table kept by :func:`upsert_log` with one row per key, for readers by name, and return it.

    If the parts merged since the stored version are small beside it, only the keys that they touch are shuffled.
    """
    stored, *parts = warehouse.current_parts(layer, name)
    if not parts:
        return warehouse.read(layer, name)
    read, size = warehouse.spark.read.parquet, lambda part: folder_bytes(warehouse.spark, part)
    if SMALL_SHARE * sum(map(size, parts)) <= size(stored):
        current = merge_into(read(stored), read(*parts), keys, order)
    else:
        current = read_current(warehouse, layer, name, keys, order)
    return warehouse.replace(current, layer, name)


def upsert_ridership_batches(
    warehouse: Warehouse, batches: Iterable[DataFrame], name: str = "ridership_current", compact_every: int = 32
) -> DataFrame:
    """Merge ridership batches, in order, into the stored current ridership table.

    Each batch is committed (as an appended part) before the next is read, so
    a stop between batches loses nothing and rerunning a batch changes nothing. Stores and returns
    the current table: one row per key, the latest by the ridership order.
    """
    for batch in batches:
        upsert_log(warehouse, "analytics", name, batch, RIDERSHIP_KEY, RIDERSHIP_ORDER, compact_every)
    return compact(warehouse, "analytics", name, RIDERSHIP_KEY, RIDERSHIP_ORDER)


def quarantine_snapshot(warehouse: Warehouse, snapshot: DataFrame, snapshot_id: str) -> None:
    """Set aside the snapshot's rows without an id, tagged with ``snapshot_id``.

    They are appended, so the cost follows the snapshot. An id adds its rows once, so a replayed snapshot or batch
    does not set them aside twice.
    """
    fresh = quarantine_missing_ids(snapshot).withColumn("snapshot_id", F.lit(snapshot_id))
    warehouse.append(fresh, "raw", "collision_persons_quarantine", batch_id=snapshot_id, register=False)


def upsert_collision_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, snapshot_id: str, name: str = "collision_persons_current"
) -> DataFrame:
    """Upsert a (full or partial) collisions snapshot into the stored person table by ``unique_id``.

    Rows without an id cannot be merged; they are quarantined under ``snapshot_id``.
    Nothing stored is ever deleted.
    """
    quarantine_snapshot(warehouse, snapshot, snapshot_id)
    with_id = snapshot.where(F.col("unique_id").isNotNull())
    return upsert_table(warehouse, "analytics", name, with_id, COLLISION_KEY, COLLISION_ORDER)


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Person rows a newer snapshot adds or changes compared with an older one.

    Both snapshots are reduced to their current rows first; ids are compared on every column
    with NULL equal to NULL.
    """
    old = collision_persons_latest(old_snapshot)
    new = collision_persons_latest(new_snapshot)
    compare_cols = [c for c in new.columns if c != "unique_id"]
    return changed_keys(old, new, "unique_id", compare_cols, "reported_at")
