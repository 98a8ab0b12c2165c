"""Type 2 slowly changing dimension for clients.

A version is valid over [valid_from, valid_to); the current version ends on
the open-end date 5999-12-31.  Changes are found by comparing one
fingerprint of the tracked attributes (city and segment): a change of name
alone never opens a version.  Closing the changed versions and opening their
replacements happen in one operation with one as-of date, so no client is
ever left without a current version, and applying the same snapshot again
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.hashing import hash_diff
from tierlake.schemas import OPEN_END, SCD2_COLUMNS

KEY = "client_id"
ATTRIBUTES = ("full_name", "city", "segment")
TRACKED = ("city", "segment")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def with_hash_diff(df: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Add ``hash_diff``, the fingerprint of the tracked attributes."""
    return df.withColumn("hash_diff", hash_diff(*tracked))


def scd2_init(clients: DataFrame, start_col: str = "reg_date",
              tracked: Sequence[str] = TRACKED) -> DataFrame:
    """First load: one current version per client, valid from ``start_col`` to the open end."""
    return (clients.select(KEY, *ATTRIBUTES, F.col(start_col).alias("valid_from"))
            .withColumn("hash_diff", hash_diff(*tracked))
            .withColumn("valid_to", open_end())
            .withColumn("is_current", F.lit(True))
            .select(*SCD2_COLUMNS))


def override_where(df: DataFrame, condition: Column | str, values: dict) -> DataFrame:
    """Replace the given attributes by constants on rows where ``condition`` holds."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.withColumns({c: F.when(cond, F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})


def change_snapshot(history: DataFrame, condition: Column | str, values: dict,
                    tracked: Sequence[str] = TRACKED) -> DataFrame:
    """A stand-in change extract: current rows with attributes overridden where a condition holds."""
    current = history.filter(F.col("is_current")).select(KEY, *ATTRIBUTES)
    return with_hash_diff(override_where(current, condition, values), tracked).select(
        KEY, *ATTRIBUTES, "hash_diff")


def _snapshot_side(snapshot: DataFrame, tracked: Sequence[str]) -> DataFrame:
    if "hash_diff" not in snapshot.columns:
        snapshot = with_hash_diff(snapshot, tracked)
    return snapshot.select(KEY, *[F.col(c).alias(f"_s_{c}") for c in (*ATTRIBUTES, "hash_diff")])


def _closing() -> Column:
    return (F.col("is_current") & F.col("_s_hash_diff").isNotNull()
            & ~F.col("hash_diff").eqNullSafe(F.col("_s_hash_diff")))


def _closed_rows(joined: DataFrame, as_of: Column) -> DataFrame:
    closing = _closing()
    return joined.select(
        KEY, *ATTRIBUTES, "valid_from", "hash_diff",
        F.when(closing, as_of).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))


def _new_rows(rows: DataFrame, as_of: Column) -> DataFrame:
    return rows.select(KEY, *[F.col(f"_s_{c}").alias(c) for c in ATTRIBUTES],
                       as_of.alias("valid_from"), F.col("_s_hash_diff").alias("hash_diff"),
                       open_end().alias("valid_to"), F.lit(True).alias("is_current"))


def scd2_close(history: DataFrame, snapshot: DataFrame, as_of,
               tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Close current versions whose fingerprint differs in the snapshot; add no row."""
    day = F.lit(as_of).cast("date")
    joined = history.join(_snapshot_side(snapshot, tracked), KEY, "left")
    return _closed_rows(joined, day).select(*SCD2_COLUMNS)


def scd2_open(history: DataFrame, snapshot: DataFrame, as_of,
              tracked: Sequence[str] = TRACKED) -> DataFrame:
    """New current versions for clients closed on ``as_of`` that have none current."""
    day = F.lit(as_of).cast("date")
    state = history.groupBy(KEY).agg(
        F.max(F.when((F.col("valid_to") == day) & ~F.col("is_current"), 1)).alias("_closed"),
        F.max(F.when(F.col("is_current"), 1)).alias("_current"))
    need = state.filter(F.col("_closed").isNotNull() & F.col("_current").isNull()).select(KEY)
    return _new_rows(_snapshot_side(snapshot, tracked).join(need, KEY, "left_semi"), day).select(
        *SCD2_COLUMNS)


def scd2_apply(history: DataFrame, snapshot: DataFrame, as_of, insert_new: bool = False,
               tracked: Sequence[str] = TRACKED) -> DataFrame:
    """The whole history after applying a snapshot on ``as_of``.

    Changed current versions close on ``as_of`` and their replacements open
    on it.  With ``insert_new``, snapshot clients without any version get a
    first one; clients missing from the snapshot are never closed.
    """
    day = F.lit(as_of).cast("date")
    marked = history.withColumn("_in_history", F.lit(True))
    joined = marked.join(_snapshot_side(snapshot, tracked), KEY, "full_outer" if insert_new else "left")
    kept = _closed_rows(joined.filter(F.col("_in_history").isNotNull()), day)
    opened = _new_rows(joined.filter(_closing()), day)
    result = kept.unionByName(opened)
    if insert_new:
        result = result.unionByName(_new_rows(joined.filter(F.col("_in_history").isNull()), day))
    return result.select(*SCD2_COLUMNS)


def scd2_apply_to_current(current: DataFrame, snapshot: DataFrame, as_of, known_keys: DataFrame,
                          insert_new: bool = False, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """What applying a snapshot changes, computed from the current versions alone.

    Returns the current versions after the apply plus the versions closed by
    it; closed versions from earlier applies never change, so the whole new
    history is those untouched closed versions plus this result.
    ``known_keys`` holds every key of the history (for inserts).
    """
    day = F.lit(as_of).cast("date")
    snap = _snapshot_side(snapshot, tracked)
    joined = current.join(snap, KEY, "left")
    result = _closed_rows(joined, day).unionByName(_new_rows(joined.filter(_closing()), day))
    if insert_new:
        unseen = snap.join(known_keys.select(KEY), KEY, "left_anti")
        result = result.unionByName(_new_rows(unseen, day))
    return result.select(*SCD2_COLUMNS)


def scd2_current(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def scd2_history(history: DataFrame, client_id: int) -> DataFrame:
    """All versions of one client, by valid_from (NULL first), then valid_to."""
    return (history.filter(F.col(KEY) == F.lit(client_id))
            .select(KEY, "city", "segment", "valid_from", "valid_to", "is_current")
            .orderBy(F.col("valid_from").asc_nulls_first(), F.col("valid_to").asc_nulls_first()))


def scd2_summary(history: DataFrame) -> DataFrame:
    return history.agg(F.count(F.lit(1)).alias("total_versions"),
                       F.count_if(F.col("is_current")).alias("current_versions"),
                       F.count_if(~F.col("is_current")).alias("closed_versions"))


def scd2_as_of(history: DataFrame, day) -> DataFrame:
    """The dimension as it stood on ``day``: versions with valid_from <= day < valid_to."""
    d = F.lit(day).cast("date")
    starts = F.col("valid_from").isNull() | (F.col("valid_from") <= d)
    return (history.filter(starts & (d < F.col("valid_to")))
            .select(KEY, *ATTRIBUTES, "valid_from", "valid_to"))


def scd2_integrity_violations(history: DataFrame) -> DataFrame:
    """(client_id, violation) for every broken rule; a sound history gives no rows."""
    end = open_end()
    per_client = history.groupBy(KEY).agg(F.count_if(F.col("is_current")).alias("_n"))
    current_count = per_client.filter(F.col("_n") != 1).select(KEY, F.lit("current_count").alias("violation"))
    flag = history.filter((F.col("is_current") & ~F.col("valid_to").eqNullSafe(end))
                          | (~F.col("is_current") & F.col("valid_to").eqNullSafe(end))
                          ).select(KEY, F.lit("flag").alias("violation"))
    w = Window.partitionBy(KEY).orderBy(F.col("valid_to").asc_nulls_first(),
                                        F.col("valid_from").asc_nulls_first())
    nxt = history.withColumn("_next_from", F.lead("valid_from").over(w)).withColumn(
        "_has_next", F.lead(F.lit(1)).over(w).isNotNull())
    gap = nxt.filter(F.col("_has_next") & ~F.col("valid_to").eqNullSafe(F.col("_next_from"))
                     ).select(KEY, F.lit("gap").alias("violation"))
    overlap = (history.groupBy(KEY, "valid_to").count().filter(F.col("count") > 1)
               .select(KEY, F.lit("overlap").alias("violation")))
    return current_count.unionByName(flag).unionByName(gap).unionByName(overlap).distinct()


def scd2_segment_transitions(history: DataFrame) -> DataFrame:
    """Moves between segments from consecutive versions (by valid_to) of each client."""
    w = Window.partitionBy(KEY).orderBy(F.col("valid_to").asc_nulls_first(),
                                        F.col("valid_from").asc_nulls_first())
    pairs = (history.withColumn("from_segment", F.lag("segment").over(w))
             .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
             .filter(F.col("_has_prev")
                     & ~F.col("from_segment").eqNullSafe(F.col("segment"))))
    return (pairs.groupBy("from_segment", F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("transitions")))
