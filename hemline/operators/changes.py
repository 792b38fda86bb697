"""Change data capture (CDC) for the product feed, independent of event arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from hemline.operators.relational import find_hot_keys, lookup_join

# Version metadata columns. Rows that have never changed have a null change ID and timestamp.
VERSION_COLUMNS = ("change_id", "changed_at", "deleted")


def as_initial_versions(snapshot: DataFrame) -> DataFrame:
    """Add version metadata to an initial snapshot, so that any change supersedes its rows."""
    return snapshot.withColumns(
        {
            "change_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "deleted": lit(False),
        }
    )


def as_versions(changes: DataFrame) -> DataFrame:
    """Convert upserts and deletes with a non-null SKU to versioned feed rows."""
    valid_changes = changes.filter(
        col("sku").isNotNull() & col("op").isin("upsert", "delete")
    )
    return valid_changes.withColumn("deleted", col("op") == "delete").drop("op")


def latest_per_sku(changed: DataFrame) -> DataFrame:
    """Return the latest row for each SKU, by ``changed_at`` and then ``change_id``.

    Ties go to the row that isn't ``deleted``. Uses an aggregate rather than a window so that
    partial aggregation reduces frequently updated SKUs before the shuffle.
    """
    payload = struct(*(name for name in changed.columns if name != "sku"))
    latest = max_by(payload, struct("changed_at", "change_id", ~col("deleted")))
    return changed.groupBy("sku").agg(latest.alias("latest")).select("sku", "latest.*")


def apply_versions(versioned: DataFrame) -> DataFrame:
    """Replace all rows of each changed SKU with its latest version.

    If that is a delete, it is kept as a tombstone so that it supersedes late-arriving older upserts.
    """
    changed = versioned.filter(col("change_id").isNotNull())
    snapshot = versioned.filter(col("change_id").isNull())
    changed_skus = changed.select("sku").distinct()
    hot_keys = find_hot_keys(snapshot, "sku")
    unchanged = lookup_join(
        snapshot, changed_skus, "sku", how="left_anti", hot=hot_keys
    )
    return unchanged.unionByName(latest_per_sku(changed))


def live(versioned: DataFrame) -> DataFrame:
    """Filter out the tombstones (``deleted`` rows) of a versioned table."""
    return versioned.filter(~col("deleted")).drop("deleted")
