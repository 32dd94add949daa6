"""Run history (``jobs``): payload fields, summaries, capacity, selection and the
bulk application of change logs. Everything is an aggregation or a join keyed on the
job id or type; nothing is done one row at a time."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postyard.functions import json as J
from postyard.functions.times import seconds_between
from postyard.operators.ranking import global_rank, rank_within, running_total

JOB_COLUMNS = ("id", "uuid", "created_at", "updated_at", "status", "type", "details")

# Capacity of a type whose limit is missing or zero.
DEFAULT_CAPACITY = 10

# Limit assumed by the saturation check when a type's payload gives none.
DEFAULT_SATURATION_LIMIT = 10

# Job types written by the jobs of this library.
POSTS_JOB_TYPE = "getTweets"
PROFILES_JOB_TYPE = "getTwitterUsers"
TAGS_JOB_TYPE = "getTags"


def _payload() -> Column:
    return J.parse(F.col("details"))


def _when_valid(valid: Column, value: Column) -> Column:
    return F.when(valid, value)


def details_fields(jobs: DataFrame) -> DataFrame:
    """The payload flattened into typed columns; all NULL unless it is a JSON object."""
    v = _payload()
    valid = J.is_json_object(F.col("details"))
    return jobs.select(
        "id",
        valid.alias("details_valid"),
        _when_valid(valid, J.json_text(v, "type")).alias("payload_type"),
        _when_valid(valid, J.json_digits_or_int(v, "newest_id")).alias("newest_id"),
        _when_valid(valid, J.json_int(v, "tweetLimit")).alias("tweet_limit"),
        _when_valid(valid, J.json_int(v, "maxRunning", "int")).alias("max_running_limit"),
        _when_valid(valid, J.json_int(v, "max_running", "int")).alias("max_running"),
        _when_valid(valid, J.json_int(v, "start")).alias("start_id"),
        _when_valid(valid, J.json_int(v, "end")).alias("end_id"),
        _when_valid(valid, J.json_text(v, "error")).alias("error"),
    )


def cursor_of(details: Column) -> Column:
    """Post cursor recorded in a payload: digit text or a JSON integer, else NULL."""
    return J.json_digits_or_int(J.parse(details), "newest_id")


def maxrunning_limit(details: Column) -> Column:
    """Per-type concurrency limit of a payload: a JSON integer within 32 bits, else NULL."""
    return J.json_int(J.parse(details), "maxRunning", "int")


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == F.lit(status))


def job_summary(jobs: DataFrame) -> DataFrame:
    """Highest and lowest id, number of runs and runs in progress, over all rows."""
    return jobs.agg(F.max("id").alias("max_id"), F.min("id").alias("min_id"),
                    F.count(F.lit(1)).alias("count"),
                    _count_status("running").alias("running"))


def job_summary_by_type(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("type").agg(
        F.max("id").alias("max_id"), F.min("id").alias("min_id"),
        F.count(F.lit(1)).alias("count"), _count_status("running").alias("running"))


def job_backlog(jobs: DataFrame) -> DataFrame:
    """Per type: the smallest limit over all rows (any status), running, pending, total."""
    return jobs.groupBy("type").agg(
        F.min(maxrunning_limit(F.col("details"))).alias("max_running"),
        _count_status("running").alias("running"),
        _count_status("pending").alias("pending"),
        F.count(F.lit(1)).alias("total"))


def capacity_expr(max_running: Column, running: Column,
                  default: int = DEFAULT_CAPACITY) -> Column:
    """``default`` when the limit is NULL or 0 (whatever is running), else the limit
    minus what is running, which may be zero or negative."""
    return (F.when(F.coalesce(max_running, F.lit(0)) == 0, F.lit(default).cast("bigint"))
             .otherwise(max_running.cast("bigint") - running))


def job_capacity(jobs: DataFrame) -> DataFrame:
    backlog = job_backlog(jobs)
    return backlog.select("type", "max_running", "running",
                          capacity_expr(F.col("max_running"), F.col("running")).alias("capacity"))


def job_saturation(jobs: DataFrame, default_limit: int = DEFAULT_SATURATION_LIMIT) -> DataFrame:
    """Per non-NULL type: running count against the ``max_running`` payload value of the
    type's highest-id row that has one (``default_limit`` otherwise)."""
    limit = J.json_int(_payload(), "max_running")
    agg = (jobs.where(F.col("type").isNotNull())
               .groupBy("type")
               .agg(_count_status("running").alias("running"),
                    F.max_by(limit, F.when(limit.isNotNull(), F.col("id"))).alias("_limit")))
    return agg.select("type", "running",
                      F.coalesce(F.col("_limit"), F.lit(default_limit).cast("bigint")).alias("limit"),
                      (F.col("running") >= F.coalesce(F.col("_limit"), F.lit(default_limit)))
                      .alias("saturated"))


def startable(jobs: DataFrame) -> DataFrame:
    """Per non-NULL type with spare capacity, its lowest-id pending rows, up to capacity,
    with their ``rank``. Ranks come from one range-partitioned rank over all pending rows,
    so a type that holds most of them never lands whole in one task."""
    caps = (job_capacity(jobs).where(F.col("type").isNotNull() & (F.col("capacity") > 0))
                              .select("type", "capacity"))
    pending = jobs.where((F.col("status") == "pending") & F.col("type").isNotNull())
    return rank_within(pending, "type", "id", "rank").join(caps, "type").where(
        F.col("rank") <= F.col("capacity")).drop("capacity")


def pending_within_capacity(jobs: DataFrame) -> DataFrame:
    """The pending runs that may start now, with their place in the queue of their type."""
    return startable(jobs.select("id", "type", "status", "details")).select(
        "id", "type", "details", F.col("rank").cast("int").alias("rank"))


def claims(jobs: DataFrame, clock) -> DataFrame:
    """The runs that may start now, as running since ``clock``."""
    return taken(startable(jobs), "running", clock)


def taken(jobs: DataFrame, status: str, clock) -> DataFrame:
    """``jobs`` with ``status``, set by this library at ``clock``."""
    at = F.lit(clock).cast("timestamp")
    return jobs.withColumns({"status": F.lit(status), "updated_at": at, "set_at": at})


def stuck_runs(jobs: DataFrame, hours: float = 24.0) -> DataFrame:
    """Running rows last updated more than ``hours`` before the newest update."""
    newest = jobs.agg(F.max("updated_at")).first()[0]
    idle = seconds_between(F.lit(newest).cast("timestamp"), F.col("updated_at"))
    return jobs.where((F.col("status") == "running") & (idle > F.lit(hours * 3600)))


def _json_string(text: Column) -> Column:
    """``text`` as a quoted, escaped JSON string literal."""
    quoted = F.to_json(F.array(text))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)


def with_member(details: Column, key: str, value: Column) -> Column:
    """The payload as a compact JSON object with ``key`` set to ``value`` (JSON text): an
    existing key keeps its place, otherwise it comes last. Other keys keep their order and
    their values the way they are written, so long numbers stay exact. A payload that is
    NULL or no JSON object counts as an empty one."""
    as_text = F.from_json(details, "map<string,string>")
    kinds = F.from_json(details, "map<string,variant>")

    def member(k: Column) -> Column:
        text, kind = F.element_at(as_text, k), F.schema_of_variant(F.element_at(kinds, k))
        old = F.when(text.isNull(), "null").when(kind == "STRING", _json_string(text)).otherwise(J.compact_json(text))
        return F.concat(_json_string(k), F.lit(":"), F.when(k == F.lit(key), value).otherwise(old))

    keys = F.map_keys(as_text)
    new = F.concat(F.lit(f"{json.dumps(key)}:"), value)
    members = F.transform(keys, member)
    members = F.when(F.array_contains(keys, key), members).otherwise(F.array_append(members, new))
    body = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return F.when(J.is_json_object(details) & as_text.isNotNull(), body).otherwise(
        F.concat(F.lit("{"), new, F.lit("}")))


def payload_with_id(details: Column, job_id: Column) -> Column:
    """What a runner gets: the payload with ``id`` set to the run's id."""
    return with_member(details, "id", job_id.cast("string"))


def payload_with_error(payload: Column, message: Column) -> Column:
    """The payload of a failed run: ``error`` says why."""
    return with_member(payload, "error", _json_string(message))


def latest_success(jobs: DataFrame) -> DataFrame:
    """Per non-NULL type, id and payload of its highest-id success row."""
    return (jobs.where(F.col("type").isNotNull() & (F.col("status") == "success"))
                .groupBy("type")
                .agg(F.max("id").alias("id"), F.max_by("details", "id").alias("details")))


def cursor_rows(jobs: DataFrame, job_type: str | None = None) -> DataFrame:
    rows = jobs.withColumn("cursor", cursor_of(F.col("details"))).where(F.col("cursor").isNotNull())
    if job_type is not None:
        rows = rows.where(F.col("type") == F.lit(job_type))
    return rows


def resume_cursor(jobs: DataFrame, explicit: int | None = None) -> DataFrame:
    """Per non-NULL type with a recorded cursor: the highest id among rows with one and
    that row's cursor (any status). An explicit cursor replaces it for every type."""
    rows = cursor_rows(jobs).where(F.col("type").isNotNull())
    out = rows.groupBy("type").agg(F.max("id").alias("job_id"),
                                   F.max_by("cursor", "id").alias("cursor"))
    if explicit is not None:
        out = out.withColumn("cursor", F.lit(explicit).cast("bigint"))
    return out


def saved_cursor(jobs: DataFrame, job_type: str = POSTS_JOB_TYPE) -> int | None:
    """The one cursor value a posts run starts from (read on the driver: one value)."""
    row = cursor_rows(jobs, job_type).agg(F.max_by("cursor", "id")).first()
    return None if row is None else row[0]


def job_by_id(jobs: DataFrame, job_id: int | None = None) -> DataFrame:
    if job_id is None:
        job_id = jobs.agg(F.max("id")).first()[0]
    return jobs.where(F.col("id") == F.lit(job_id))


def jobs_by_type_status(jobs: DataFrame, job_type: str, status: str) -> DataFrame:
    return jobs.where((F.col("type") == F.lit(job_type)) & (F.col("status") == F.lit(status)))


def run_duration_stats(jobs: DataFrame) -> DataFrame:
    """Seconds from creation to last update of finished runs, per type and outcome."""
    secs = seconds_between(F.col("updated_at"), F.col("created_at"))
    return (jobs.where(F.col("status").isin("success", "failed"))
                .groupBy("type", "status")
                .agg(F.count(F.lit(1)).alias("runs"), F.min(secs).alias("min_s"),
                     F.avg(secs).alias("avg_s"), F.max(secs).alias("max_s")))


def concurrent_runs(jobs: DataFrame) -> DataFrame:
    """Per type, the most runs ever open at once and the first moment at which they were.

    Finished runs were open from their creation up to their last update, running ones are open
    still. Starts and ends at one moment are added up first, so a run that ends as another
    starts does not overlap it, and then summed up in order of time."""
    still_open = F.col("status") == "running"
    closed = F.col("status").isin("success", "failed") & (F.col("updated_at") > F.col("created_at"))
    started = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("change"))
    ended = F.struct(F.col("updated_at").alias("at"), F.lit(-1).alias("change"))
    changes = jobs.where(still_open | closed).select(
        "type", F.inline(F.when(still_open, F.array(started)).otherwise(F.array(started, ended))))
    moments = changes.groupBy("type", "at").agg(F.sum("change").alias("change"))
    opened = running_total(moments, "type", "at", "change", "open")
    return opened.groupBy("type").agg(F.max("open").alias("max_open"),
                                      F.min_by("at", F.struct(-F.col("open"), "at")).alias("first_at"))


def stale_running_jobs(jobs: DataFrame, hours: float = 24.0) -> DataFrame:
    """Running rows not updated for more than ``hours`` before the newest update."""
    # Read once on the driver; NULL for an empty history, which leaves no row idle.
    reference = jobs.agg(F.max("updated_at")).first()[0]
    idle = seconds_between(F.lit(reference).cast("timestamp"), F.col("updated_at")) / F.lit(3600.0)
    return (jobs.where((F.col("status") == "running") & (idle > F.lit(float(hours))))
                .select("id", "type", "created_at", "updated_at", idle.alias("idle_hours")))


def _latest_where(cond: Column, value: Column) -> Column:
    """``value`` of the highest-seq change satisfying ``cond``."""
    return F.max_by(value, F.when(cond, F.col("seq")))


def fold_changes(changes: DataFrame) -> DataFrame:
    """One row per job id: the winning status, payload and timestamp of its change log.
    Order of arrival does not matter, only ``seq``; repeated rows change nothing."""
    has_status = F.col("status").isNotNull()
    has_details = F.col("details").isNotNull()
    return changes.groupBy("id").agg(
        _latest_where(has_status, F.col("status")).alias("_status"),
        F.max(F.when(has_status, F.col("seq"))).alias("_status_seq"),
        _latest_where(has_status, F.col("changed_at")).alias("_status_at"),
        _latest_where(has_details, F.col("details")).alias("_details"),
        F.max(F.when(has_details, F.col("seq"))).alias("_details_seq"),
        _latest_where(has_status | has_details, F.col("changed_at")).alias("_touched_at"),
        F.max(F.when(has_status | has_details, F.col("seq"))).alias("_touched_seq"))


def changes_since(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` without those reported before a run was last set by this library."""
    known = jobs.where(F.col("set_at").isNotNull()).select("id", "set_at")
    return changes.join(known, "id", "left").where(
        F.col("set_at").isNull() | (F.col("changed_at") > F.col("set_at"))).drop("set_at")


def apply_status_updates(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Last non-NULL status per job wins; ``updated_at`` takes its time; the payload stays."""
    folded = fold_changes(changes).select("id", "_status", "_status_at")
    merged = jobs.join(folded, "id", "left")
    return merged.select(
        "id", "uuid", "created_at",
        F.coalesce(F.col("_status_at"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("_status"), F.col("status")).alias("status"),
        "type", "details", *[c for c in jobs.columns if c not in JOB_COLUMNS])


def apply_job_updates(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """As ``apply_status_updates``, and the payload is replaced whole by the last
    non-NULL one; ``updated_at`` takes the time of the last change touching either."""
    return merge_folded(jobs, fold_changes(changes))


def merge_folded(jobs: DataFrame, folded: DataFrame) -> DataFrame:
    """``jobs`` with folded changes applied; columns beyond those of a run stay as they are."""
    merged = jobs.join(folded.select("id", "_status", "_details", "_touched_at"), "id", "left")
    return merged.select(
        "id", "uuid", "created_at",
        F.coalesce(F.col("_touched_at"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("_status"), F.col("status")).alias("status"),
        "type",
        F.when(F.col("_details").isNotNull(), F.col("_details")).otherwise(F.col("details"))
         .alias("details"),
        *[c for c in jobs.columns if c not in JOB_COLUMNS])


def new_job_uuid(job_id: Column, clock: Column) -> Column:
    """32 lower-case hex digits, derived from the new id and the clock so that a retried
    insert produces the same rows."""
    return F.md5(F.concat_ws(":", F.lit("job"), job_id.cast("string"), clock.cast("string")))


def new_jobs(jobs: DataFrame, requests: DataFrame, order: list[str], clock) -> DataFrame:
    """``requests`` (status, type, details) as runs whose ids follow the largest one of
    ``jobs`` in ``order``; uuid and timestamps are filled in."""
    base = jobs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ranked = global_rank(requests, order, "rank")
    clock_col = F.lit(clock).cast("timestamp")
    job_id = F.lit(base).cast("bigint") + F.col("rank")
    return ranked.select(job_id.alias("id"), new_job_uuid(job_id, clock_col).alias("uuid"),
                         clock_col.alias("created_at"), clock_col.alias("updated_at"), "status", "type", "details")


def insert_jobs(jobs: DataFrame, requests: DataFrame, order: list[str], clock) -> DataFrame:
    """``jobs`` with the new runs that ``requests`` ask for."""
    return jobs.unionByName(new_jobs(jobs, requests, order, clock), allowMissingColumns=True)
