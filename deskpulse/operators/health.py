"""Health monitoring: classify probe samples, find incidents, log checks and raise tickets.

Samples arrive raw: check types in mixed case, redelivered copies, readings
out of range. They are normalised once, classified by per-type thresholds,
and failing runs per (check_type, target) become incidents. Run detection
slices every key by time (see :mod:`deskpulse.functions.runs`), so the busy
monitor host never puts its whole history into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_THRESHOLDS, HealthThresholds
from deskpulse.functions.columns import fmt1, hours_between, iso_utc
from deskpulse.functions.joins import growing
from deskpulse.functions.runs import label_runs
from deskpulse.sources.tables import Dims

CHECK_TYPES = ("http", "disk", "cpu", "ram")
KEY = ["check_type", "target"]
GIB = 1 << 30
MIB = 1 << 20


def normalise_samples(samples: DataFrame) -> DataFrame:
    """Samples with ``check_type`` lower-cased and trimmed; unknown types dropped."""
    s = samples.withColumn("check_type", F.lower(F.trim("check_type")))
    return s.where(F.col("check_type").isin(*CHECK_TYPES))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with redelivered copies removed (copies share their id)."""
    return samples.dropDuplicates(["id"])


def classify(samples: DataFrame, th: HealthThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Status, value, priority and category of each normalised sample.

    HTTP: a code below the ok limit is ok with the code as value; anything
    else, a failed connection included, is critical with a null value.
    Percent types fail at their threshold; a null percent reading is dropped.
    Keeps ``reading``, ``error`` and ``free_bytes`` for the messages.
    """
    ct, r = F.col("check_type"), F.col("reading")
    is_http = ct == "http"
    http_ok = r.isNotNull() & (r < F.lit(th.http_ok_below))
    status = (
        F.when(is_http, F.when(http_ok, "ok").otherwise("critical"))
        .when(ct == "disk", F.when(r >= th.disk_critical, "critical").when(r >= th.disk, "warning").otherwise("ok"))
        .when(ct == "cpu", F.when(r >= th.cpu, "critical").otherwise("ok"))
        .when(ct == "ram", F.when(r >= th.ram, "critical").otherwise("ok"))
    )
    priority = (
        F.when(is_http, F.when(~http_ok, "high"))
        .when(ct == "disk", F.when(r >= th.disk_critical, "critical").when(r >= th.disk, "high"))
        .when(ct == "cpu", F.when(r >= th.cpu_critical, "critical").when(r >= th.cpu, "high"))
        .when(ct == "ram", F.when(r >= th.ram, "high"))
    )
    failing = status != "ok"
    category = F.when(failing, F.when(is_http, "network").otherwise("performance"))
    value = F.when(is_http, F.when(http_ok, r)).otherwise(r)
    kept = samples.where(is_http | r.isNotNull())
    return kept.select(
        "id", "check_type", "target", "checked_at",
        status.alias("status"), value.alias("value"), failing.alias("failing"),
        priority.alias("priority"), category.alias("category"),
        "reading", "error", "free_bytes",
        *(["received_at"] if "received_at" in samples.columns else []),
    )


CLASSIFIED_COLUMNS = ["id", "check_type", "target", "checked_at", "status", "value", "failing", "priority", "category"]


def classify_samples(samples: DataFrame, th: HealthThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Distinct, normalised samples with their classification."""
    return classify(distinct_samples(normalise_samples(samples)), th)


def label_incidents(classified: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Classified samples (copies allowed) with ``incident_id``, ``opens`` and ``ends_run``.

    Copies are dropped inside the (key, slice) windows, where they sit next
    to each other, so no separate shuffle by id is needed.
    """
    return label_runs(classified, KEY, "failing", slice_seconds=slice_seconds).withColumnRenamed("run_id", "incident_id")


def incidents_from_labels(labelled: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """One row per incident from labelled samples, in a single grouped aggregate.

    Columns in ``versions`` tell apart several labellings of the same samples.

    Failing samples group under their incident and the sample that ends an
    incident groups under the incident it ends; the aggregate is partial on
    the map side, so a long incident never gathers its samples in one task.
    """
    pos = F.struct("checked_at", "id")
    failing = F.col("failing")
    rows = labelled.where(failing | F.col("ends_run").isNotNull()).withColumn(
        "__incident", F.coalesce("incident_id", "ends_run")
    )
    opening = F.struct("checked_at", "priority", "reading", "error", "free_bytes", "check_type", "target")
    agg = rows.groupBy(*versions, "__incident").agg(
        F.min_by(F.when(failing, opening), F.when(failing, pos)).alias("__open"),
        F.count_if(failing).alias("failing_samples"),
        F.max(F.when(failing, F.col("checked_at"))).alias("last_failure_at"),
        F.max(F.when(~failing, F.col("checked_at"))).alias("recovered_at"),
    )
    return agg.select(
        *versions,
        F.col("__incident").alias("incident_id"),
        F.col("__open.check_type").alias("check_type"),
        F.col("__open.target").alias("target"),
        F.col("__open.checked_at").alias("opened_at"),
        F.col("__open.priority").alias("priority"),
        F.col("failing_samples").cast("long").alias("failing_samples"),
        "last_failure_at",
        "recovered_at",
        F.col("__open.reading").alias("reading"),
        F.col("__open.error").alias("error"),
        F.col("__open.free_bytes").alias("free_bytes"),
    )


INCIDENT_COLUMNS = [
    "incident_id", "check_type", "target", "opened_at", "priority", "failing_samples", "last_failure_at", "recovered_at",
]


def detect_incidents(samples: DataFrame, th: HealthThresholds = DEFAULT_THRESHOLDS, slice_seconds: int = 3600) -> DataFrame:
    """Incidents from raw samples: each opened by a failure after an ok sample, ended by the next ok."""
    classified = classify(normalise_samples(samples), th)
    return incidents_from_labels(label_incidents(classified, slice_seconds))


def _code_text(reading: Column) -> Column:
    return reading.cast("long").cast("string")


def _http_reason(reading: Column, error: Column) -> Column:
    return F.when(reading.isNotNull(), F.concat(F.lit("HTTP "), _code_text(reading))).otherwise(error)


def check_message(th: HealthThresholds = DEFAULT_THRESHOLDS) -> Column:
    """The health-check log message of a classified sample."""
    ct, r = F.col("check_type"), F.col("reading")
    pct = fmt1(r)
    ok = F.col("status") == "ok"
    return (
        F.when(
            ct == "http",
            F.when(ok, F.concat(F.lit("HTTP "), _code_text(r), F.lit(" OK"))).otherwise(
                F.concat(F.lit("HTTP check failed for "), F.col("target"), F.lit(": "), _http_reason(r, F.col("error")))
            ),
        )
        .when(
            ct == "disk",
            F.when(ok, F.concat(F.lit("Disk at "), pct, F.lit("%"))).otherwise(
                F.concat(F.lit("Disk "), F.col("target"), F.lit(" at "), pct, F.lit(f"% — threshold {th.disk}%"))
            ),
        )
        .when(ct == "cpu", F.concat(F.lit("CPU at "), pct, F.lit("%")))
        .when(ct == "ram", F.concat(F.lit("RAM at "), pct, F.lit("%")))
    )


def health_log(labelled: DataFrame, th: HealthThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One health-check row per distinct sample, linking failures to their incident."""
    return labelled.select(
        "id", "target", "check_type", "status", "value",
        check_message(th).alias("message"),
        F.when(F.col("failing"), F.col("incident_id")).alias("incident_id"),
        "checked_at",
    )


def incident_tickets(incidents: DataFrame, th: HealthThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One automatic ticket request per incident, titled and described by check type."""
    ct, target = F.col("check_type"), F.col("target")
    r = fmt1("reading")
    fb = F.col("free_bytes")
    title = (
        F.when(ct == "http", F.concat(F.lit("HTTP endpoint down: "), target))
        .when(ct == "disk", F.concat(F.lit("Disk usage alert: "), target, F.lit(" at "), r, F.lit("%")))
        .when(ct == "cpu", F.concat(F.lit("High CPU usage detected: "), r, F.lit("%")))
        .when(ct == "ram", F.concat(F.lit("High RAM usage detected: "), r, F.lit("%")))
    )

    def second(prefix: str, unit: str, div: int) -> Column:
        whole = F.floor(fb / F.lit(div)).cast("long").cast("string")
        return F.when(fb.isNotNull(), F.concat(F.lit("\n" + prefix), whole, F.lit(unit))).otherwise(F.lit(""))

    description = (
        F.when(
            ct == "http",
            F.concat(
                F.lit("HTTP check failed for "), target, F.lit(": "), _http_reason(F.col("reading"), F.col("error")),
                F.lit("\nTime: "), iso_utc("opened_at"),
            ),
        )
        .when(
            ct == "disk",
            F.concat(F.lit("Disk "), target, F.lit(" at "), r, F.lit(f"% — threshold {th.disk}%"), second("Free: ", " GB", GIB)),
        )
        .when(ct == "cpu", F.concat(F.lit("CPU at "), r, F.lit(f"% — threshold {th.cpu}%")))
        .when(
            ct == "ram",
            F.concat(F.lit("RAM at "), r, F.lit(f"% — threshold {th.ram}%"), second("Available: ", " MB", MIB)),
        )
    )
    return incidents.select(
        "incident_id",
        title.alias("title"),
        description.alias("description"),
        "priority",
        F.when(ct == "http", "network").otherwise("performance").alias("category"),
        F.lit("auto").alias("source"),
        F.lit("health_monitor").alias("reporter"),
    )


MONITOR_ACTOR = "health_monitor"


def monitor_tickets(incidents: DataFrame, dims: Dims, id_base: Column) -> DataFrame:
    """An open ticket for each incident, with the names of its priority and category and its incident_id.

    A ticket's id is the incident's above ``id_base``; it was created when the incident opened.
    """
    requests = incident_tickets(incidents).join(growing(incidents.select("incident_id", "opened_at")), "incident_id")
    status = dims.statuses.where("name = 'open'").select(F.col("id").alias("status_id"))
    for name, table in (("priority", dims.priorities), ("category", dims.categories), ("source", dims.sources)):
        ids = table.select(F.col("name").alias(name), F.col("id").alias(f"{name}_id"))
        requests = requests.join(F.broadcast(ids), name, "left")
    none = {"assignee": "string", "assignee_id": "long", "team_id": "long", "resolved_at": "timestamp"}
    return requests.join(F.broadcast(status), how="left").select(
        (id_base + F.col("incident_id")).alias("id"), "title", "description", "reporter",
        *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()],
        F.lit(False).alias("escalated"), F.lit(0).alias("escalation_count"), F.lit(False).alias("sla_breached"),
        F.col("opened_at").alias("created_at"), F.col("opened_at").alias("updated_at"),
        "status_id", "priority_id", "category_id", "source_id", "priority", "category", "incident_id",
    )


def incident_ticket_commands(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Ticket requests of incidents as create commands from the monitor, one per incident.

    ``seq`` is the incident id (unique), ``at`` the opening instant, and the
    payload carries title, description, priority, category, source and reporter.
    """
    opened = incidents.select("incident_id", "opened_at")
    payload = F.to_json(F.struct("title", "description", "priority", "category", "source", "reporter"))
    return requests.join(opened, "incident_id").select(
        F.col("incident_id").alias("seq"),
        F.col("opened_at").alias("at"),
        F.lit(MONITOR_ACTOR).alias("actor"),
        F.lit("create_ticket").alias("kind"),
        F.lit(None).cast("long").alias("ticket_id"),
        F.lit(None).cast("long").alias("user_id"),
        payload.alias("payload"),
    )


def health_gauges(classified: DataFrame) -> DataFrame:
    """Count of classified samples by (check_type, status), every group returned."""
    return classified.groupBy("check_type", "status").agg(F.count(F.lit(1)).alias("total"))


def sustained_load(
    samples: DataFrame, threshold: float = 90.0, minutes: float = 2.0, slice_seconds: int = 3600
) -> DataFrame:
    """CPU runs at or above ``threshold`` lasting strictly more than ``minutes`` on one target.

    Duration runs from the first to the last sample of the unbroken run.
    """
    cpu = normalise_samples(samples).where((F.col("check_type") == "cpu") & F.col("reading").isNotNull())
    cpu = cpu.withColumn("__hot", F.col("reading") >= F.lit(float(threshold)))
    labelled = label_runs(cpu, ["target"], "__hot", slice_seconds=slice_seconds)
    runs = labelled.where(F.col("__hot")).groupBy("run_id", "target").agg(
        F.min("checked_at").alias("started_at"),
        F.max("checked_at").alias("ended_at"),
        F.count(F.lit(1)).alias("samples"),
    )
    runs = runs.withColumn(
        "duration_seconds", (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / F.lit(1e6)
    )
    return runs.where(F.col("duration_seconds") > F.lit(minutes * 60.0)).select(
        "target", F.col("run_id").alias("first_id"), "started_at", "ended_at", "samples", "duration_seconds"
    )


def incident_daily_summary(incidents: DataFrame) -> DataFrame:
    """Per UTC day of opening and check type: opened, recovered, critical, mean hours to recover."""
    recovered = F.col("recovered_at").isNotNull()
    return incidents.groupBy(F.to_date("opened_at").alias("day"), "check_type").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(recovered).cast("long").alias("recovered"),
        F.count_if(F.col("priority") == "critical").cast("long").alias("critical"),
        F.avg(F.when(recovered, hours_between("opened_at", "recovered_at"))).alias("mean_hours_to_recover"),
    )


def failing_targets_daily(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and check type with failures: approximate distinct targets, exact failing samples.

    Distinct targets come from a HyperLogLog++ sketch merged map-side;
    ``classified`` must already be free of copies for the exact count.
    """
    failing = classified.where(F.col("failing"))
    return failing.groupBy(F.to_date("checked_at").alias("day"), "check_type").agg(
        F.approx_count_distinct("target", rsd).alias("targets"),
        F.count(F.lit(1)).alias("failing_samples"),
    )


def recent_checks(checks: DataFrame, limit: int = 50) -> DataFrame:
    """The latest ``limit`` health-check rows, newest first (ties by id descending), without id."""
    order = [F.col("checked_at").desc(), F.col("id").desc()]
    top = checks.orderBy(*order).limit(limit)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(
        "position", "target", "check_type", "status", "value", "message", "incident_id", "checked_at"
    )


# Reference SQL (DuckDB dialect): classification, and incidents as a sequential
# gaps-and-islands pass per key with unpartitioned-by-time windows.
CLASSIFY_SAMPLES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (id) id, lower(trim(check_type)) AS check_type, target, checked_at, reading
  FROM health_samples WHERE lower(trim(check_type)) IN ('http', 'disk', 'cpu', 'ram')
), k AS (
  SELECT *,
    CASE check_type
      WHEN 'http' THEN CASE WHEN reading IS NOT NULL AND reading < 400 THEN 'ok' ELSE 'critical' END
      WHEN 'disk' THEN CASE WHEN reading >= 95 THEN 'critical' WHEN reading >= 85 THEN 'warning' ELSE 'ok' END
      WHEN 'cpu' THEN CASE WHEN reading >= 90 THEN 'critical' ELSE 'ok' END
      ELSE CASE WHEN reading >= 90 THEN 'critical' ELSE 'ok' END END AS status
  FROM s WHERE check_type = 'http' OR reading IS NOT NULL
)
SELECT id, check_type, target, checked_at, status,
  CASE WHEN check_type = 'http' THEN CASE WHEN status = 'ok' THEN reading END ELSE reading END AS value,
  status <> 'ok' AS failing,
  CASE WHEN status = 'ok' THEN NULL
       WHEN check_type = 'http' THEN 'high'
       WHEN check_type = 'disk' THEN CASE WHEN reading >= 95 THEN 'critical' ELSE 'high' END
       WHEN check_type = 'cpu' THEN CASE WHEN reading >= 95 THEN 'critical' ELSE 'high' END
       ELSE 'high' END AS priority,
  CASE WHEN status = 'ok' THEN NULL WHEN check_type = 'http' THEN 'network' ELSE 'performance' END AS category
FROM k
"""

HEALTH_GAUGES_SQL = """
SELECT check_type, status, count(*)::BIGINT AS total FROM (""" + CLASSIFY_SAMPLES_SQL + """) GROUP BY check_type, status
"""

_INCIDENT_ROWS_SQL = """
WITH c AS (""" + CLASSIFY_SAMPLES_SQL + """), o AS (
  SELECT *, lag(failing) OVER w AS prev_failing FROM c WINDOW w AS (PARTITION BY check_type, target ORDER BY checked_at, id)
), g AS (
  SELECT *, sum(CASE WHEN failing AND NOT coalesce(prev_failing, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY check_type, target ORDER BY checked_at, id) AS run_no
  FROM o
)
"""

DETECT_INCIDENTS_SQL = _INCIDENT_ROWS_SQL + """
, runs AS (
  SELECT check_type, target, run_no,
         arg_min(id, (checked_at, id)) AS incident_id, min(checked_at) AS opened_at,
         arg_min(priority, (checked_at, id)) AS priority, count(*)::BIGINT AS failing_samples,
         max(checked_at) AS last_failure_at
  FROM g WHERE failing GROUP BY check_type, target, run_no
), ends AS (
  SELECT check_type, target, run_no, min(checked_at) AS recovered_at FROM g WHERE NOT failing AND run_no > 0
  GROUP BY check_type, target, run_no
)
SELECT r.incident_id, r.check_type, r.target, r.opened_at, r.priority, r.failing_samples, r.last_failure_at, e.recovered_at
FROM runs r LEFT JOIN ends e USING (check_type, target, run_no)
"""

SUSTAINED_LOAD_SQL = """
WITH s AS (
  SELECT DISTINCT ON (id) id, target, checked_at, reading >= 90 AS hot
  FROM health_samples WHERE lower(trim(check_type)) = 'cpu' AND reading IS NOT NULL
), o AS (
  SELECT *, lag(hot) OVER (PARTITION BY target ORDER BY checked_at, id) AS prev_hot FROM s
), g AS (
  SELECT *, sum(CASE WHEN hot AND NOT coalesce(prev_hot, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY target ORDER BY checked_at, id) AS run_no FROM o
), r AS (
  SELECT target, arg_min(id, (checked_at, id)) AS first_id, min(checked_at) AS started_at, max(checked_at) AS ended_at,
         count(*)::BIGINT AS samples,
         (epoch_us(max(checked_at)) - epoch_us(min(checked_at)))::DOUBLE / 1000000 AS duration_seconds
  FROM g WHERE hot GROUP BY target, run_no
)
SELECT * FROM r WHERE duration_seconds > 120
"""

INCIDENT_DAILY_SUMMARY_SQL = """
WITH i AS (""" + DETECT_INCIDENTS_SQL + """)
SELECT CAST(timezone('UTC', opened_at) AS DATE) AS day, check_type, count(*)::BIGINT AS opened,
       count(recovered_at)::BIGINT AS recovered, count(*) FILTER (WHERE priority = 'critical')::BIGINT AS critical,
       avg(CASE WHEN recovered_at IS NOT NULL THEN (epoch_us(recovered_at) - epoch_us(opened_at))::DOUBLE / 3600000000 END)
         AS mean_hours_to_recover
FROM i GROUP BY ALL
"""


def disk_full_forecast(samples: DataFrame, as_of: _dt.datetime, threshold: float = 85.0) -> DataFrame:
    """Days until each disk reaches the threshold, from the straight line through its readings.

    Returns target, readings, growth_per_day (percentage points), usage (the
    line at ``as_of``) and days_left: 0 above the threshold, null without noticeable growth.
    With readings at one instant only there is no line. Sums are kept around
    their means, so they merge without losing precision.
    """
    disk = distinct_samples(samples).where((F.lower(F.trim("check_type")) == "disk") & F.col("reading").between(0, 100))
    days = (F.unix_micros("checked_at") - F.unix_micros(F.lit(as_of))).cast("double") / F.lit(86_400e6)
    lines = disk.groupBy("target").agg(
        F.count(F.lit(1)).alias("readings"),
        F.regr_slope("reading", days).alias("growth_per_day"),
        F.avg("reading").alias("__reading"),
        F.avg(days).alias("__days"),
    )
    usage = F.col("__reading") - F.col("growth_per_day") * F.col("__days")
    growth = F.col("growth_per_day")
    left = F.when(F.col("usage") >= threshold, 0.0).when(growth >= 0.001, (F.lit(threshold) - F.col("usage")) / growth)
    return lines.withColumn("usage", usage).select("target", "readings", "growth_per_day", "usage", left.alias("days_left"))


def target_availability(classified: DataFrame, incidents: DataFrame) -> DataFrame:
    """Share of each target's monitored time outside incidents, their number and the longest one.

    Monitored time runs from a target's first to its last sample; an incident
    without recovery lasts until then.
    """
    seen = classified.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"), F.min("checked_at").alias("__first"), F.max("checked_at").alias("__last")
    )
    ends = incidents.select(*KEY, "opened_at", "recovered_at").join(seen.select(*KEY, "__last"), KEY)
    lasted = hours_between("opened_at", F.coalesce("recovered_at", "__last"))
    down = ends.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(lasted).alias("down_hours"), F.max(lasted).alias("longest_outage_hours")
    )
    monitored, hours = hours_between("__first", "__last"), F.col("monitored_hours")
    none = {"incidents": 0, "down_hours": 0.0, "longest_outage_hours": 0.0}
    share = F.when(hours > 0, F.greatest(F.lit(0.0), 1 - F.col("down_hours") / hours))
    rows = seen.join(down, KEY, "left").fillna(none).withColumn("monitored_hours", monitored)
    return rows.select(*KEY, "samples", "incidents", "monitored_hours", "down_hours", "longest_outage_hours", share.alias("availability"))
