"""When names were on the shortlist: edits and checks replayed in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse import store
from lapse.operators.ordered import TARGET_ROWS, filled_forward, with_time_buckets
from lapse.operators.records import snapshot
from lapse.operators.screen import shortlist_condition


def _changes(names: DataFrame, edits: DataFrame, checks: DataFrame) -> DataFrame:
    """(name, at, valid, page_rank): what is known to hold from a moment on; a null struct where it does not change.

    The state before any change has a NULL ``at``. Changes of one name at the
    same time make one row: checks come after edits, each in their own order.
    """
    valid, rank = F.struct(F.col("valid")), F.struct(F.col("page_rank"))
    first = names.select("name", F.lit(None).cast("timestamp_ntz").alias("at"), valid.alias("valid"), rank.alias("page_rank"))
    edited = edits.select("name", F.col("edited_at").alias("at"), F.struct("edit_seq", "valid", "page_rank").alias("edit"), F.lit(None).cast("struct<seq: bigint, valid: boolean>").alias("check"))
    checked = checks.where("available is not null").select(
        "name", F.col("checked_at").alias("at"), F.lit(None).cast(edited.schema["edit"].dataType).alias("edit"), F.struct("seq", F.col("available").alias("valid")).alias("check")
    )
    known = edited.unionByName(checked).join(names.select("name"), "name", "left_semi")
    # The greatest of copies is the copy itself, so repeated deliveries need no step of their own.
    last = known.groupBy("name", "at").agg(F.max("edit").alias("edit"), F.max("check").alias("check"))
    is_edited = F.col("edit").isNotNull()
    valid = F.when(F.col("check").isNotNull(), F.struct("check.valid")).when(is_edited, F.struct("edit.valid"))
    return first.unionByName(last.select("name", "at", valid.alias("valid"), F.when(is_edited, F.struct("edit.page_rank")).alias("page_rank")))


def shortlist_periods(domains: DataFrame, edits: DataFrame, checks: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Per name, its unbroken periods on the shortlist: ``name, period_no, from_at, to_at``.

    ``domains`` is the state before any change, NULL in ``from_at``; a NULL
    ``to_at`` says that the period never ended. Edits and checks of names that
    are not in ``domains`` change nothing. Only names whose suffix and
    screening allow them on the list at all are replayed. A name with very many
    changes is replayed in time ranges that hand their last state on.
    """
    now = snapshot(domains)
    always = now.withColumns({"valid": F.lit(True), "page_rank": F.lit(1)}).where(shortlist_condition()).select("name")
    names = store.write_snapshot(now.join(always, "name", "left_semi").select("name", "valid", "page_rank"), "shortlist-candidates")
    changes = store.write_snapshot(_changes(names, edits, checks), "shortlist-history")
    states = filled_forward(with_time_buckets(changes, "name", "at", target_rows), "name", "at", ["valid", "page_rank"])

    def listed(suffix: str):
        return F.coalesce(F.col(f"valid{suffix}.valid") & (F.col(f"page_rank{suffix}.page_rank") > 0), F.lit(False))

    turns = states.select("name", "_b", "at", listed("").alias("on"), listed("_before").alias("was")).where(F.col("on") != F.col("was"))
    # Entries and exits alternate, so a period ends at the next turn, in this time range or a later one.
    w = Window.partitionBy("name", "_b").orderBy("at")
    turns = turns.withColumns({"next_at": F.lead("at").over(w), "own_no": F.count_if("on").over(w)})
    ranges = turns.groupBy("name", "_b").agg(F.min("at").alias("first_at"), F.count_if("on").alias("n"))
    w = Window.partitionBy("name").orderBy("_b")
    ranges = ranges.select(
        "name", "_b",
        F.min("first_at").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("later_at"),
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
    )
    return turns.where("on").join(ranges, ["name", "_b"]).select(
        "name", (F.col("earlier") + F.col("own_no")).cast("int").alias("period_no"), F.col("at").alias("from_at"), F.coalesce("next_at", "later_at").alias("to_at")
    )
