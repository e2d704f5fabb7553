"""Offset ranges, ledger merges and commit-history analyses.

Three tables meet here:

* a record log, from which per-batch offset ranges are derived;
* the stored ledger, ``topic, partition, offset`` with offsets as text;
* the commit history, one row per committed range ``(run_id, batch_id, topic,
  partition, from_offset, until_offset, committed_at)``.

The ledger is last-write-wins: commits apply in ``(run_id, batch_id)`` order
and a later commit replaces an earlier one even when its offset is lower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.offsets import offset_error, parse_offset
from tidemark.functions.text import format_line
from tidemark.operators.sequences import with_nearest

PARTITION_KEY = ["topic", "partition"]
COMMIT_KEY = ["run_id", "batch_id", "topic", "partition"]

# Report lines of the ledger job: the range a partition consumed in a batch,
# and a stored offset being replaced.
RANGE_LINE = "==>>%s %s %s %s"
UPDATE_LINE = "~~~update %s.part_%s from %s to %s"


# -- stored ledger ---------------------------------------------------------------


def parsed_ledger(ledger: DataFrame) -> DataFrame:
    """Stored rows with ``raw`` text, parsed ``offset`` and parse ``error``."""
    return ledger.select(
        "topic",
        "partition",
        F.col("offset").alias("raw"),
        parse_offset("offset").alias("offset"),
        offset_error("offset").alias("error"),
    )


def stored_offsets(ledger: DataFrame) -> DataFrame:
    """One row per stored key: the largest parsed offset (null if none parses).

    ``stored_rows`` counts the key's rows, parsed or not.
    """
    return ledger.groupBy(*PARTITION_KEY).agg(
        F.max(parse_offset("offset")).alias("offset"), F.count(F.lit(1)).alias("stored_rows")
    )


# -- ranges from records -----------------------------------------------------------


def offset_ranges(records: DataFrame) -> DataFrame:
    """Half-open ``[from_offset, until_offset)`` per batch and partition with records.

    Computed from the records themselves, before any filter, so records with
    null or empty values still advance a range. Gaps are not filled.
    """
    return records.groupBy("batch_id", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )


def idle_ranges(ranges: DataFrame, known: DataFrame) -> DataFrame:
    """Empty ranges for known partitions idle in a batch that has records.

    For each partition in ``known`` and each batch with records after the
    partition's first batch, where the partition itself has no records, one
    row ``from_offset = until_offset`` = the partition's until offset of its
    latest earlier batch. Each active batch of a partition opens an interval
    up to its next active batch (or the last batch); the batch ids inside are
    generated and equi-joined to the batches that exist, so no pairing of all
    batches with all partitions is ever formed.
    """
    batches = ranges.select("batch_id").distinct()
    last_batch = batches.agg(F.max("batch_id")).scalar()
    mine = ranges.join(known.select(*PARTITION_KEY).distinct(), PARTITION_KEY, "left_semi")
    w = Window.partitionBy(*PARTITION_KEY).orderBy("batch_id")
    spans = mine.select(
        *PARTITION_KEY,
        "batch_id",
        "until_offset",
        F.coalesce(F.lead("batch_id").over(w) - 1, last_batch).alias("_to"),
    ).where(F.col("_to") > F.col("batch_id"))
    filled = spans.select(
        *PARTITION_KEY,
        "until_offset",
        F.explode(F.sequence(F.col("batch_id") + 1, F.col("_to"))).alias("batch_id"),
    )
    present = filled.join(batches, "batch_id")
    return present.select(
        "batch_id", *PARTITION_KEY, F.col("until_offset").alias("from_offset"), F.col("until_offset")
    )


def range_report(ranges: DataFrame) -> DataFrame:
    """Ranges with their report line ``==>>topic partition from until``."""
    return ranges.withColumn("line", format_line(RANGE_LINE, "topic", "partition", "from_offset", "until_offset"))


def batch_updates(ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the ledger job's upsert does for each batch and partition.

    ``new_offset`` is the batch's until offset, ``old_offset`` the until offset
    of the partition's latest earlier batch, else the stored offset. ``action``
    is ``update`` when an earlier batch or a stored row exists, else
    ``insert``; ``line`` is the update log line (null for inserts).
    """
    w = Window.partitionBy(*PARTITION_KEY).orderBy("batch_id")
    prior = ranges.select(
        "batch_id",
        *PARTITION_KEY,
        F.col("until_offset").alias("new_offset"),
        F.lag("until_offset").over(w).alias("_prev"),
        F.lag("batch_id").over(w).alias("_prev_batch"),
    )
    stored = stored_offsets(ledger)
    joined = prior.join(stored, PARTITION_KEY, "left")
    has_prev = F.col("_prev_batch").isNotNull()
    old = F.when(has_prev, F.col("_prev")).otherwise(F.col("offset"))
    action = F.when(has_prev | F.col("stored_rows").isNotNull(), F.lit("update")).otherwise(F.lit("insert"))
    staged = joined.select("batch_id", *PARTITION_KEY, action.alias("action"), old.alias("old_offset"), "new_offset")
    line = F.when(
        F.col("action") == "update", format_line(UPDATE_LINE, "topic", "partition", "old_offset", "new_offset")
    )
    return staged.withColumn("line", line)


# -- commit history ------------------------------------------------------------------


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per ``(run_id, batch_id, topic, partition)``.

    Repeats of a commit carry the same range; the range of the latest write
    is kept, with ``committed_at`` its latest time and ``writes`` the number
    of distinct commit times (more than one marks a batch rerun).
    """
    return commits.groupBy(*COMMIT_KEY).agg(
        F.max_by(F.struct("from_offset", "until_offset"), "committed_at").alias("_r"),
        F.max("committed_at").alias("committed_at"),
        F.count_distinct("committed_at").alias("writes"),
    ).select(*COMMIT_KEY, "_r.from_offset", "_r.until_offset", "committed_at", "writes")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per partition, the commit with the greatest ``(run_id, batch_id)``."""
    order = F.struct("run_id", "batch_id")
    latest = distinct_commits(commits).groupBy(*PARTITION_KEY).agg(
        F.max_by(F.struct("until_offset", "run_id", "batch_id", "committed_at"), order).alias("_c")
    )
    return latest.select(
        *PARTITION_KEY,
        F.col("_c.until_offset").alias("offset"),
        F.col("_c.run_id").alias("run_id"),
        F.col("_c.batch_id").alias("batch_id"),
        F.col("_c.committed_at").alias("committed_at"),
    )


def apply_commits(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """The ledger after applying ``commits`` in order: ``topic, partition, offset, action``.

    Keys with commits take the latest commit's until offset (``update`` when
    the ledger already had the key, ``insert`` otherwise); other stored keys
    are kept with their largest parsed offset (``keep``). Applying the same
    commits again gives the same ledger.
    """
    latest = latest_commits(commits).select(*PARTITION_KEY, F.col("offset").alias("_new"))
    stored = stored_offsets(ledger)
    joined = stored.join(latest, PARTITION_KEY, "full_outer")
    action = (
        F.when(F.col("_new").isNull() & F.col("stored_rows").isNotNull(), F.lit("keep"))
        .when(F.col("stored_rows").isNotNull(), F.lit("update"))
        .otherwise(F.lit("insert"))
    )
    has_commit = F.col("action") != "keep"
    staged = joined.select(*PARTITION_KEY, "offset", "_new", action.alias("action"))
    return staged.select(
        *PARTITION_KEY, F.when(has_commit, F.col("_new")).otherwise(F.col("offset")).alias("offset"), "action"
    )


def offset_changes(ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """For one batch of ranges, old offset, new offset and ``insert`` or ``update``."""
    one = ranges.groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("new_offset"))
    stored = stored_offsets(ledger)
    joined = one.join(stored, PARTITION_KEY, "left")
    action = F.when(F.col("stored_rows").isNotNull(), F.lit("update")).otherwise(F.lit("insert"))
    return joined.select(*PARTITION_KEY, F.col("offset").alias("old_offset"), "new_offset", action.alias("action"))


def continuity_breaks(commits: DataFrame) -> DataFrame:
    """Consecutive commits of a partition within a run whose ranges do not meet."""
    dc = distinct_commits(commits)
    w = Window.partitionBy("run_id", *PARTITION_KEY).orderBy("batch_id")
    paired = dc.select(
        "run_id",
        *PARTITION_KEY,
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        "batch_id",
        F.lag("until_offset").over(w).alias("prev_until"),
        F.col("from_offset").alias("next_from"),
    )
    broken = paired.where(F.col("prev_batch_id").isNotNull() & (F.col("next_from") != F.col("prev_until")))
    kind = F.when(F.col("next_from") > F.col("prev_until"), F.lit("gap")).otherwise(F.lit("overlap"))
    return broken.withColumn("kind", kind)


def rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose until offset is below that of the partition's previous commit."""
    dc = distinct_commits(commits)
    w = Window.partitionBy(*PARTITION_KEY).orderBy("run_id", "batch_id")
    paired = dc.select(
        *PARTITION_KEY,
        "run_id",
        "batch_id",
        F.lag("until_offset").over(w).alias("previous_offset"),
        F.col("until_offset").alias("new_offset"),
    )
    return paired.where(F.col("new_offset") < F.col("previous_offset")).withColumn(
        "drop", F.col("previous_offset") - F.col("new_offset")
    )


def coverage(commits: DataFrame) -> DataFrame:
    """Per partition: offsets covered once or more, twice or more, and the deepest cover.

    A sweep over range ends: +1 at each ``from_offset``, -1 at each
    ``until_offset``, summed per position and accumulated in offset order;
    each stretch between positions is covered as deeply as the running sum.
    Work is proportional to the number of commits, not to the offsets they
    span.
    """
    dc = distinct_commits(commits)
    events = dc.select(*PARTITION_KEY, F.col("from_offset").alias("pos"), F.lit(1).alias("d")).unionByName(
        dc.select(*PARTITION_KEY, F.col("until_offset").alias("pos"), F.lit(-1).alias("d"))
    )
    steps = events.groupBy(*PARTITION_KEY, "pos").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*PARTITION_KEY).orderBy("pos")
    depth = steps.select(
        *PARTITION_KEY,
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("depth"),
        (F.lead("pos").over(w) - F.col("pos")).alias("length"),
    ).where(F.col("length") > 0)
    return depth.groupBy(*PARTITION_KEY).agg(
        F.sum(F.when(F.col("depth") >= 1, F.col("length")).otherwise(0)).cast("bigint").alias("covered"),
        F.sum(F.when(F.col("depth") >= 2, F.col("length")).otherwise(0)).cast("bigint").alias("reprocessed"),
        F.coalesce(F.max(F.when(F.col("depth") >= 1, F.col("depth"))), F.lit(0)).cast("bigint").alias("max_times"),
    )


def deliveries(appended: DataFrame, commits: DataFrame) -> DataFrame:
    """Each record with the commits that cover its offset: ``covered``, ``recommitted``, ``first_commit``.

    ``appended`` has ``topic, partition, offset`` and any other columns. ``recommitted``
    tells whether two or more runs cover the record, ``first_commit`` is the
    earliest ``committed_at`` of them.

    The ends of all commits cut a partition's offsets into stretches that are
    covered alike. Commits are matched to stretches by number, and a record takes
    the stretch that starts nearest before it, so no range join is needed.
    """
    dc = commits.where("from_offset < until_offset").select(*PARTITION_KEY, "run_id", "from_offset", "until_offset", "committed_at").distinct()
    cuts = dc.select(*PARTITION_KEY, F.explode(F.array("from_offset", "until_offset")).alias("offset")).distinct()
    numbered = cuts.withColumn("_no", F.row_number().over(Window.partitionBy(*PARTITION_KEY).orderBy("offset")))

    def number_of(column: str, name: str) -> DataFrame:
        return numbered.select(*PARTITION_KEY, F.col("offset").alias(column), F.col("_no").alias(name))

    spans = dc.join(number_of("from_offset", "_a"), [*PARTITION_KEY, "from_offset"]).join(
        number_of("until_offset", "_b"), [*PARTITION_KEY, "until_offset"]
    )
    alike = (
        spans.select(*PARTITION_KEY, "run_id", "committed_at", F.explode(F.sequence("_a", F.col("_b") - 1)).alias("_no"))
        .groupBy(*PARTITION_KEY, "_no")
        .agg((F.min("run_id") < F.max("run_id")).alias("recommitted"), F.min("committed_at").alias("first_commit"), F.lit(True).alias("covered"))
    )
    cover = F.struct("covered", "recommitted", "first_commit").alias("_cover")
    stretches = numbered.join(alike, [*PARTITION_KEY, "_no"], "left").select(*PARTITION_KEY, "offset", cover, F.lit(0).alias("_record"))
    both = appended.withColumn("_record", F.lit(1)).unionByName(stretches, allowMissingColumns=True)
    block = F.shiftright("offset", 20)
    found = with_nearest(both, PARTITION_KEY, ["offset", "_record"], F.col("_cover"), "_found", block).where("_record = 1")
    return found.select(
        *appended.columns,
        F.coalesce("_found.covered", F.lit(False)).alias("covered"),
        F.coalesce("_found.recommitted", F.lit(False)).alias("recommitted"),
        "_found.first_commit",
    )


def log_ends(coordinates: DataFrame) -> DataFrame:
    """Per log partition: ``end_offset`` (largest offset plus one)."""
    return coordinates.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))


def offsets_at_or_after(coordinates: DataFrame, starts: DataFrame, start: str, name: str) -> DataFrame:
    """Per log partition, the distinct offsets at or after its ``start`` column.

    All offsets count where the start is null. ``starts`` has one row per
    partition.
    """
    joined = coordinates.join(starts.select(*PARTITION_KEY, start), PARTITION_KEY, "left")
    keep = F.col(start).isNull() | (F.col("offset") >= F.col(start))
    return joined.groupBy(*PARTITION_KEY).agg(
        F.count_if(keep).alias(name), F.min(F.when(keep, F.col("offset"))).alias(f"_first_{name}")
    )


def lag_against(coordinates: DataFrame, positions: DataFrame, position: str, pending: str) -> DataFrame:
    """Per log partition: end offset, a stored position, lag and records pending."""
    ends = log_ends(coordinates)
    counts = offsets_at_or_after(coordinates, positions, position, pending)
    out = ends.join(positions.select(*PARTITION_KEY, position), PARTITION_KEY, "left").join(counts, PARTITION_KEY)
    return out.select(
        *PARTITION_KEY,
        "end_offset",
        position,
        (F.col("end_offset") - F.col(position)).alias("lag"),
        pending,
    )


def log_end_as_of(records: DataFrame, probes: DataFrame, at: str, name: str = "log_end_offset") -> DataFrame:
    """For each probe row, the log's end offset in its partition as of time ``at``.

    ``records`` has ``topic, partition, offset, timestamp``; ``probes`` has
    ``topic, partition`` and the time column ``at``. The result adds ``name``:
    the largest offset appended at or before ``at``, plus one (null when none).

    An as-of join without a range join: records are reduced to the largest
    offset per partition and minute, forward-filled over a dense minute grid
    (its size follows the time span, not the data), and each probe takes the
    filled value of the minute before its own by equi-join. Within a minute,
    records and probes are put in order together and a running maximum gives
    each probe its value.
    """
    minute = F.date_trunc("minute", F.col("timestamp"))
    per_min = records.groupBy(*PARTITION_KEY, minute.alias("_m")).agg(F.max("offset").alias("_max"))
    span = per_min.groupBy(*PARTITION_KEY).agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    grid = span.select(
        *PARTITION_KEY, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MINUTE"))).alias("_m")
    )
    w = Window.partitionBy(*PARTITION_KEY).orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(per_min, [*PARTITION_KEY, "_m"], "left").select(
        *PARTITION_KEY, (F.col("_m") + F.expr("INTERVAL 1 MINUTE")).alias("_pm"), F.max("_max").over(w).alias("_before")
    )
    hi = span.select(*PARTITION_KEY, "_hi", F.col("_hi").alias("_hi_m"))
    last = filled.join(hi, PARTITION_KEY).where(F.col("_pm") == F.col("_hi_m") + F.expr("INTERVAL 1 MINUTE"))
    last = last.select(*PARTITION_KEY, F.col("_before").alias("_after_all"), "_pm")
    p = probes.withColumn("_pm", F.date_trunc("minute", F.col(at)))
    same = records.select(*PARTITION_KEY, minute.alias("_pm"), F.col("timestamp").alias(at), "offset", F.lit(False).alias("_probe"))
    asked = p.select(*PARTITION_KEY, "_pm", at).distinct().select("*", F.lit(None).cast("bigint").alias("offset"), F.lit(True).alias("_probe"))
    so_far = Window.partitionBy(*PARTITION_KEY, "_pm").orderBy(at, "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = same.unionByName(asked).withColumn("_inside", F.max("offset").over(so_far)).where("_probe").drop("offset", "_probe")
    out = p.join(filled, [*PARTITION_KEY, "_pm"], "left").join(inside, [*PARTITION_KEY, "_pm", at], "left")
    out = out.join(last.select(*PARTITION_KEY, F.col("_pm").alias("_end_m"), "_after_all"), PARTITION_KEY, "left")
    beyond = F.when(F.col("_pm") > F.col("_end_m"), F.col("_after_all"))
    best = F.greatest(F.col("_before"), F.col("_inside"), beyond)
    return out.withColumn(name, best + 1).drop("_pm", "_before", "_inside", "_end_m", "_after_all")
