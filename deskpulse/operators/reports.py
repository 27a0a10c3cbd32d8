"""Ticket reports: volume, SLA compliance, resolution time, trends and workloads.

Every report aggregates the ticket table by lookup ids first (partial
aggregation on the map side, so a hot key never concentrates rows) and only
then attaches names from the small dimensions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_RESOLUTION, PRIORITIES, ResolutionPolicy
from deskpulse.functions.columns import add_hours, map_lookup, minute_boundaries, norm, round_ratio_half_up
from deskpulse.operators.views import join_name, with_names
from deskpulse.sources.tables import Dims


def priority_rank(c: str | Column) -> Column:
    """Sort key critical, high, medium, low; any other name ranks null (first)."""
    return map_lookup(c, {p: i for i, p in enumerate(PRIORITIES)}, None)


def order_by_priority(df: DataFrame, column: str = "priority") -> DataFrame:
    return df.orderBy(priority_rank(column).asc_nulls_first(), F.col(column))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def category_summary(t: DataFrame, dims: Dims) -> DataFrame:
    """Per category: total, open, resolved (status) and escalated (flag); largest first."""
    st = with_names(t.select("category_id", "status_id", "escalated"), dims, ("status",), how="inner")
    agg = st.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status") == "open").alias("open"),
        _count_if(F.col("status") == "resolved").alias("resolved"),
        _count_if(F.col("escalated")).alias("escalated"),
    )
    out = join_name(agg, dims.categories, "category_id", "category", how="inner")
    return out.select("category", "total", "open", "resolved", "escalated").orderBy(F.desc("total"), "category")


def sla_compliance(t: DataFrame, dims: Dims) -> DataFrame:
    """Per priority: tickets, breached (stored flag) and 1 - breached/total to 4 places."""
    agg = t.groupBy("priority_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        _count_if(F.col("sla_breached")).alias("breached"),
    )
    out = join_name(agg, dims.priorities, "priority_id", "priority", how="inner")
    out = out.select(
        "priority",
        "total_tickets",
        "breached",
        round_ratio_half_up(F.col("total_tickets") - F.col("breached"), F.col("total_tickets"), 4).alias(
            "compliance_rate"
        ),
    )
    return order_by_priority(out)


def resolution_times(t: DataFrame, dims: Dims) -> DataFrame:
    """Per priority: average, minimum and maximum resolution hours to 2 places.

    Hours are minute boundaries crossed divided by 60; tickets count whenever
    ``resolved_at`` is set, whatever their status.
    """
    m = t.where(F.col("resolved_at").isNotNull()).select(
        "priority_id", minute_boundaries("created_at", "resolved_at").alias("minutes")
    )
    agg = m.groupBy("priority_id").agg(
        F.sum("minutes").alias("s"), F.count(F.lit(1)).alias("n"), F.min("minutes").alias("lo"), F.max("minutes").alias("hi")
    )
    out = join_name(agg, dims.priorities, "priority_id", "priority", how="inner")
    out = out.select(
        "priority",
        round_ratio_half_up("s", F.col("n") * F.lit(60), 2).alias("avg_resolution_hours"),
        round_ratio_half_up("lo", F.lit(60), 2).alias("min_resolution_hours"),
        round_ratio_half_up("hi", F.lit(60), 2).alias("max_resolution_hours"),
    )
    return order_by_priority(out)


def daily_trend(t: DataFrame, dims: Dims, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Tickets created per UTC day since ``as_of - days``, with open and resolved counts."""
    since = as_of - _dt.timedelta(days=days)
    recent = t.where(F.col("created_at") >= F.lit(since)).select("created_at", "status_id")
    recent = with_names(recent, dims, ("status",))
    out = recent.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status").isin("open", "in_progress", "escalated")).alias("open"),
        _count_if(F.col("status").isin("resolved", "closed")).alias("resolved"),
    )
    return out.orderBy("day")


def dashboard_stats(t: DataFrame, dims: Dims, username: str | None) -> DataFrame:
    """One row of counts by status name, breached tickets and the user's own tickets."""
    v = with_names(t.select("status_id", "sla_breached", "assignee"), dims, ("status",))
    me = norm(F.col("assignee")) == norm(F.lit(username)) if username is not None else F.lit(False)
    return v.agg(
        _count_if(F.col("status") == "open").alias("open"),
        _count_if(F.col("status") == "in_progress").alias("in_progress"),
        _count_if(F.col("status") == "escalated").alias("escalated"),
        _count_if(F.col("status") == "resolved").alias("resolved"),
        _count_if(F.col("sla_breached")).alias("sla_breached"),
        _count_if(me).alias("my_tickets"),
    )


def _lookup_labels(dims: Dims, names: dict[str, str]) -> DataFrame:
    """(metric, id, label) for each lookup whose metric name is given in ``names``."""
    out = None
    for attr, metric in names.items():
        part = getattr(dims, attr).select(F.lit(metric).alias("metric"), F.col("id").alias("__id"), F.col("name").alias("label"))
        out = part if out is None else out.unionByName(part)
    return out


def _ticket_counts_long(t: DataFrame) -> DataFrame:
    """Counts by status_id, priority_id and category_id plus breached, from one scan."""
    exploded = t.select(
        F.inline(
            F.array(
                F.struct(F.lit("status").alias("m"), F.col("status_id").alias("k"), F.lit(1).alias("n")),
                F.struct(F.lit("priority").alias("m"), F.col("priority_id").alias("k"), F.lit(1).alias("n")),
                F.struct(F.lit("category").alias("m"), F.col("category_id").alias("k"), F.lit(1).alias("n")),
                F.struct(
                    F.lit("sla_breached_total").alias("m"),
                    F.lit(None).cast("long").alias("k"),
                    F.when(F.col("sla_breached"), 1).otherwise(0).alias("n"),
                ),
            )
        )
    )
    return exploded.groupBy("m", "k").agg(F.sum("n").cast("long").alias("value"))


def ticket_gauges(t: DataFrame, dims: Dims) -> DataFrame:
    """Counts by status, priority and category name, plus the total breached, as one long table."""
    counts = _ticket_counts_long(t)
    labels = F.broadcast(_lookup_labels(dims, {"statuses": "status", "priorities": "priority", "categories": "category"}))
    named = counts.join(labels, (counts["m"] == labels["metric"]) & (counts["k"] == labels["__id"]), "inner").select(
        "metric", "label", "value"
    )
    breached = (
        counts.where(F.col("m") == "sla_breached_total")
        .select("value")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"))
        .select(F.lit("sla_breached_total").alias("metric"), F.lit(None).cast("string").alias("label"), "value")
    )
    return named.unionByName(breached)


def ticket_gauge_snapshot(t: DataFrame, dims: Dims) -> DataFrame:
    """Ticket gauges for every lookup value, writing zero for values with no tickets."""
    counts = _ticket_counts_long(t)
    labels = _lookup_labels(
        dims, {"statuses": "tickets_by_status", "priorities": "tickets_by_priority", "categories": "tickets_by_category"}
    )
    metric_of = F.concat(F.lit("tickets_by_"), counts["m"])
    per_value = F.broadcast(labels).join(
        counts, (labels["metric"] == metric_of) & (labels["__id"] == counts["k"]), "left"
    ).select("metric", "label", F.coalesce(counts["value"], F.lit(0)).cast("long").alias("value"))
    breached = (
        counts.where(F.col("m") == "sla_breached_total")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"))
        .select(F.lit("sla_breached_total").alias("metric"), F.lit(None).cast("string").alias("label"), "value")
    )
    return per_value.unionByName(breached)


def gauge_levels(gauges: DataFrame) -> DataFrame:
    """Colour band per gauge series, with the dashboard's inclusive thresholds."""
    v = F.col("value")
    metric, label = F.col("metric"), F.col("label")
    is_status = metric.isin("tickets_by_status", "status")
    level = (
        F.when(is_status & (label == "open") & (v >= 10), "red")
        .when(is_status & (label == "open") & (v >= 5), "yellow")
        .when(is_status & (label == "escalated") & (v >= 3), "red")
        .when(is_status & (label == "escalated") & (v >= 1), "orange")
        .when((metric == "sla_breached_total") & (v >= 1), "red")
        .when((metric == "health_checks") & label.endswith("/critical") & (v >= 1), "red")
        .otherwise("green")
    )
    return gauges.select("metric", "label", "value", level.alias("level"))


def backlog_aging(t: DataFrame, dims: Dims, as_of: _dt.datetime) -> DataFrame:
    """Active backlog by priority and age band at ``as_of``, with breached and escalated counts."""
    active = with_names(
        t.where(F.col("created_at") <= F.lit(as_of)).select(
            "priority_id", "status_id", "created_at", "sla_breached", "escalated"
        ),
        dims,
        ("status",),
        how="inner",
    ).where(F.col("status").isin("open", "in_progress", "escalated"))
    age_us = F.unix_micros(F.lit(as_of)) - F.unix_micros("created_at")
    hour_us = 3_600_000_000
    band = (
        F.when(age_us < hour_us, "<1h")
        .when(age_us < 4 * hour_us, "1-4h")
        .when(age_us < 24 * hour_us, "4-24h")
        .when(age_us < 72 * hour_us, "1-3d")
        .when(age_us < 168 * hour_us, "3-7d")
        .otherwise(">7d")
    )
    agg = active.groupBy("priority_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(F.col("sla_breached")).alias("breached"),
        _count_if(F.col("escalated")).alias("escalated"),
    )
    out = join_name(agg, dims.priorities, "priority_id", "priority")
    return out.select("priority", "band", "tickets", "breached", "escalated")


def team_workload(t: DataFrame, dims: Dims, as_of: _dt.datetime) -> DataFrame:
    """Per team (by team_id): active, breached and escalated active, resolved in the last 7 days."""
    since = as_of - _dt.timedelta(days=7)
    v = with_names(t.where(F.col("team_id").isNotNull()), dims, ("status",))
    active = F.col("status").isin("open", "in_progress", "escalated")
    agg = v.groupBy("team_id").agg(
        _count_if(active).alias("active"),
        _count_if(active & F.col("sla_breached")).alias("breached_active"),
        _count_if(active & F.col("escalated")).alias("escalated_active"),
        _count_if((F.col("resolved_at") >= F.lit(since)) & (F.col("resolved_at") < F.lit(as_of))).alias("resolved_7d"),
    )
    teams = dims.teams.select(F.col("id").alias("team_id"), F.col("name").alias("team"))
    out = teams.join(agg, "team_id", "left")
    return out.select(
        "team_id",
        "team",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active", "breached_active", "escalated_active", "resolved_7d")],
    )


def agent_workload(t: DataFrame, dims: Dims) -> DataFrame:
    """Per active user: tickets whose assignee text names them, by status and breached.

    Tickets are first counted per normalised assignee text (map-side partial
    aggregation), so the busiest accounts never concentrate ticket rows.
    """
    v = with_names(t.select("assignee", "status_id", "sla_breached"), dims, ("status",))
    per_name = v.where(F.col("assignee").isNotNull()).groupBy(norm("assignee").alias("__who")).agg(
        F.count(F.lit(1)).alias("my_tickets"),
        _count_if(F.col("status") == "open").alias("open"),
        _count_if(F.col("status") == "in_progress").alias("in_progress"),
        _count_if(F.col("status") == "escalated").alias("escalated"),
        _count_if(F.col("status") == "resolved").alias("resolved"),
        _count_if(F.col("sla_breached")).alias("breached"),
    )
    users = dims.users.where(F.col("is_active")).select(F.col("id").alias("user_id"), "username")
    out = users.join(per_name, norm(users["username"]) == per_name["__who"], "left")
    cols = ("my_tickets", "open", "in_progress", "escalated", "resolved", "breached")
    return out.select("user_id", "username", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def resolution_hours(t: DataFrame) -> DataFrame:
    """(priority_id, hours) for every ticket with a resolution time."""
    return t.where(F.col("resolved_at").isNotNull()).select(
        "priority_id", (minute_boundaries("created_at", "resolved_at").cast("double") / F.lit(60.0)).alias("hours")
    )


def approx_resolution_percentiles(t: DataFrame, dims: Dims, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile resolution hours per priority.

    Each value is an observed hours value whose rank is within n/accuracy of
    the exact rank; the sketch merges map-side, so it never gathers a group.
    """
    h = resolution_hours(t)
    agg = h.groupBy("priority_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    out = join_name(agg, dims.priorities, "priority_id", "priority", how="inner")
    return out.select(
        "priority",
        "n",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def resolution_sla(t: DataFrame, dims: Dims, as_of: _dt.datetime, policy: ResolutionPolicy = DEFAULT_RESOLUTION) -> DataFrame:
    """Resolution-time SLA per priority: breached when resolved (or still open) past the limit."""
    v = join_name(t.select("priority_id", "created_at", "resolved_at"), dims.priorities, "priority_id", "priority")
    limit = map_lookup("priority", dict(policy.resolution_hours), policy.default_hours)
    deadline = add_hours("created_at", limit)
    breached = F.coalesce(F.col("resolved_at"), F.lit(as_of)) > deadline
    agg = v.groupBy("priority").agg(F.count(F.lit(1)).alias("total_tickets"), _count_if(breached).alias("breached"))
    out = agg.select(
        "priority",
        "total_tickets",
        "breached",
        round_ratio_half_up(F.col("total_tickets") - F.col("breached"), F.col("total_tickets"), 4).alias(
            "compliance_rate"
        ),
    )
    return order_by_priority(out)


SYSTEM_EVENT_TYPES = ("created", "escalated")


def first_response_times(
    t: DataFrame, events: DataFrame, dims: Dims, policy=None, accuracy: int = 10000
) -> DataFrame:
    """First human response per ticket against the response SLA, summarised per priority.

    A response is the ticket's first audit event at or after creation whose
    type is not a system one (created, escalated). Events meet their ticket
    in a key join (events dated before creation are dropped), then reduce to
    one first-response instant per ticket with a partial aggregate.
    Columns: priority, tickets, responded, within_sla, p50_hours, p90_hours.
    """
    from deskpulse.config import DEFAULT_SLA
    from deskpulse.operators.sla import sla_hours

    policy = policy or DEFAULT_SLA
    human = events.where(~F.col("event_type").isin(*SYSTEM_EVENT_TYPES))
    tk = t.select(F.col("id").alias("ticket_id"), "created_at", "priority_id")
    timed = human.select("ticket_id", F.col("created_at").alias("__at")).join(tk, "ticket_id").where(
        F.col("__at") >= F.col("created_at")
    )
    first = timed.groupBy("ticket_id").agg(F.min("__at").alias("__first"))
    v = join_name(tk.join(first, "ticket_id", "left"), dims.priorities, "priority_id", "priority")
    hours = (F.unix_micros("__first") - F.unix_micros("created_at")).cast("double") / F.lit(3_600_000_000.0)
    within = F.col("__first").isNotNull() & (hours <= sla_hours("priority", policy))
    agg = v.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("__first").alias("responded"),
        _count_if(within).alias("within_sla"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select(
        "priority", "tickets", "responded", "within_sla",
        F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p90_hours"),
    )


def counts_over_time(changes: DataFrame, first: _dt.datetime, last: _dt.datetime, step_seconds: int = 15) -> DataFrame:
    """The running count of every label at each step from ``first`` to ``last``: label, value and observed_at.

    ``changes`` (label, at, n) add n from their time on; a null time lies
    before all steps. They are summed by step before any order matters, so
    that only one row per label and step is accumulated.
    """
    step_us = step_seconds * 1_000_000
    since = F.unix_micros("at") - F.unix_micros(F.lit(first))
    step = F.greatest(F.coalesce(F.ceil(since / F.lit(step_us)), F.lit(0)), F.lit(0)).cast("long")
    n_steps = int((last - first).total_seconds()) // step_seconds
    per_step = changes.select("label", "n", step.alias("step")).where(F.col("step") <= n_steps).groupBy("label", "step").agg(F.sum("n").alias("n"))
    grid = per_step.select("label").distinct().withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_steps).cast("long"))))
    so_far = Window.partitionBy("label").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("long")
    observed_at = F.timestamp_micros(F.unix_micros(F.lit(first)) + F.col("step") * F.lit(step_us))
    return grid.join(per_step, ["label", "step"], "left").select("label", value.alias("value"), observed_at.alias("observed_at"))


# Reference SQL (DuckDB dialect) of the reports above, over tables registered as views.
CATEGORY_SUMMARY_SQL = """
SELECT c.name AS category, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE s.name = 'open')::BIGINT AS open,
       count(*) FILTER (WHERE s.name = 'resolved')::BIGINT AS resolved,
       count(*) FILTER (WHERE t.escalated)::BIGINT AS escalated
FROM tickets t JOIN ticket_categories c ON c.id = t.category_id JOIN ticket_statuses s ON s.id = t.status_id
GROUP BY c.name
"""

SLA_COMPLIANCE_SQL = """
SELECT p.name AS priority, count(*)::BIGINT AS total_tickets,
       count(*) FILTER (WHERE t.sla_breached)::BIGINT AS breached,
       ((2 * (count(*) - count(*) FILTER (WHERE t.sla_breached)) * 10000 + count(*)) // (2 * count(*)))::DOUBLE / 10000
         AS compliance_rate
FROM tickets t JOIN ticket_priorities p ON p.id = t.priority_id
GROUP BY p.name
"""

RESOLUTION_TIMES_SQL = """
WITH m AS (
  SELECT t.priority_id, date_diff('minute', t.created_at, t.resolved_at)::BIGINT AS minutes
  FROM tickets t WHERE t.resolved_at IS NOT NULL
), a AS (
  SELECT priority_id, sum(minutes) AS s, count(*) AS n, min(minutes) AS lo, max(minutes) AS hi FROM m GROUP BY priority_id
)
SELECT p.name AS priority,
       sign(s) * ((2 * abs(s) * 100 + 60 * n) // (120 * n))::DOUBLE / 100 AS avg_resolution_hours,
       sign(lo) * ((2 * abs(lo) * 100 + 60) // 120)::DOUBLE / 100 AS min_resolution_hours,
       sign(hi) * ((2 * abs(hi) * 100 + 60) // 120)::DOUBLE / 100 AS max_resolution_hours
FROM a JOIN ticket_priorities p ON p.id = a.priority_id
"""

DASHBOARD_STATS_SQL = """
SELECT count(*) FILTER (WHERE s.name = 'open')::BIGINT AS open,
       count(*) FILTER (WHERE s.name = 'in_progress')::BIGINT AS in_progress,
       count(*) FILTER (WHERE s.name = 'escalated')::BIGINT AS escalated,
       count(*) FILTER (WHERE s.name = 'resolved')::BIGINT AS resolved,
       count(*) FILTER (WHERE t.sla_breached)::BIGINT AS sla_breached,
       count(*) FILTER (WHERE lower(rtrim(t.assignee)) = (SELECT lower(rtrim(username)) FROM users WHERE id = 2))::BIGINT
         AS my_tickets
FROM tickets t LEFT JOIN ticket_statuses s ON s.id = t.status_id
"""

TICKET_GAUGES_SQL = """
SELECT 'status' AS metric, s.name AS label, count(*)::BIGINT AS value
FROM tickets t JOIN ticket_statuses s ON s.id = t.status_id GROUP BY s.name
UNION ALL
SELECT 'priority', p.name, count(*)::BIGINT FROM tickets t JOIN ticket_priorities p ON p.id = t.priority_id GROUP BY p.name
UNION ALL
SELECT 'category', c.name, count(*)::BIGINT FROM tickets t JOIN ticket_categories c ON c.id = t.category_id GROUP BY c.name
UNION ALL
SELECT 'sla_breached_total', NULL, count(*) FILTER (WHERE sla_breached)::BIGINT FROM tickets
"""

AGENT_WORKLOAD_SQL = """
SELECT u.id AS user_id, u.username,
       count(t.status_id)::BIGINT AS my_tickets,
       count(*) FILTER (WHERE s.name = 'open')::BIGINT AS open,
       count(*) FILTER (WHERE s.name = 'in_progress')::BIGINT AS in_progress,
       count(*) FILTER (WHERE s.name = 'escalated')::BIGINT AS escalated,
       count(*) FILTER (WHERE s.name = 'resolved')::BIGINT AS resolved,
       count(*) FILTER (WHERE t.sla_breached)::BIGINT AS breached
FROM users u
LEFT JOIN tickets t ON lower(rtrim(t.assignee)) = lower(rtrim(u.username))
LEFT JOIN ticket_statuses s ON s.id = t.status_id
WHERE u.is_active
GROUP BY u.id, u.username
"""

DAILY_TREND_SQL = """
SELECT CAST(timezone('UTC', t.created_at) AS DATE) AS day, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE s.name IN ('open', 'in_progress', 'escalated'))::BIGINT AS open,
       count(*) FILTER (WHERE s.name IN ('resolved', 'closed'))::BIGINT AS resolved
FROM tickets t LEFT JOIN ticket_statuses s ON s.id = t.status_id
WHERE t.created_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
GROUP BY 1
"""

TEAM_WORKLOAD_SQL = """
SELECT tm.id AS team_id, tm.name AS team,
  count(*) FILTER (WHERE s.name IN ('open', 'in_progress', 'escalated'))::BIGINT AS active,
  count(*) FILTER (WHERE s.name IN ('open', 'in_progress', 'escalated') AND t.sla_breached)::BIGINT AS breached_active,
  count(*) FILTER (WHERE s.name IN ('open', 'in_progress', 'escalated') AND t.escalated)::BIGINT AS escalated_active,
  count(*) FILTER (WHERE t.resolved_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
                     AND t.resolved_at < TIMESTAMPTZ '2025-04-01 00:00:00+00')::BIGINT AS resolved_7d
FROM teams tm LEFT JOIN tickets t ON t.team_id = tm.id LEFT JOIN ticket_statuses s ON s.id = t.status_id
GROUP BY tm.id, tm.name
"""

RESOLUTION_SLA_SQL = """
WITH v AS (
  SELECT p.name AS priority,
         coalesce(epoch_us(t.resolved_at), epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00'))
           > epoch_us(t.created_at) + CASE p.name WHEN 'critical' THEN 1 WHEN 'high' THEN 4 WHEN 'medium' THEN 24
                                                   WHEN 'low' THEN 72 ELSE 24 END * 3600000000 AS breached
  FROM tickets t LEFT JOIN ticket_priorities p ON p.id = t.priority_id
)
SELECT priority, count(*)::BIGINT AS total_tickets, count(*) FILTER (WHERE breached)::BIGINT AS breached,
       ((2 * (count(*) - count(*) FILTER (WHERE breached)) * 10000 + count(*)) // (2 * count(*)))::DOUBLE / 10000
         AS compliance_rate
FROM v GROUP BY priority
"""

BACKLOG_AGING_SQL = """
WITH a AS (
  SELECT t.priority_id, t.sla_breached, t.escalated,
         epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(t.created_at) AS age
  FROM tickets t JOIN ticket_statuses s ON s.id = t.status_id
  WHERE s.name IN ('open', 'in_progress', 'escalated') AND t.created_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT p.name AS priority,
       CASE WHEN age < 3600000000 THEN '<1h' WHEN age < 4 * 3600000000 THEN '1-4h'
            WHEN age < 24 * 3600000000 THEN '4-24h' WHEN age < 72 * 3600000000 THEN '1-3d'
            WHEN age < 168 * 3600000000 THEN '3-7d' ELSE '>7d' END AS band,
       count(*)::BIGINT AS tickets, count(*) FILTER (WHERE sla_breached)::BIGINT AS breached,
       count(*) FILTER (WHERE escalated)::BIGINT AS escalated
FROM a LEFT JOIN ticket_priorities p ON p.id = a.priority_id
GROUP BY 1, 2
"""

GAUGE_REFRESH_SQL = """
WITH lk AS (
  SELECT 'tickets_by_status' AS metric, id, name FROM ticket_statuses
  UNION ALL SELECT 'tickets_by_priority', id, name FROM ticket_priorities
  UNION ALL SELECT 'tickets_by_category', id, name FROM ticket_categories
), c AS (
  SELECT 'tickets_by_status' AS metric, status_id AS id, count(*) AS n FROM tickets GROUP BY 2
  UNION ALL SELECT 'tickets_by_priority', priority_id, count(*) FROM tickets GROUP BY 2
  UNION ALL SELECT 'tickets_by_category', category_id, count(*) FROM tickets GROUP BY 2
), s AS (
  SELECT DISTINCT ON (id) id, lower(trim(check_type)) AS check_type, reading
  FROM health_samples WHERE lower(trim(check_type)) IN ('http', 'disk', 'cpu', 'ram')
), h AS (
  SELECT check_type || '/' || CASE check_type
      WHEN 'http' THEN CASE WHEN reading IS NOT NULL AND reading < 400 THEN 'ok' ELSE 'critical' END
      WHEN 'disk' THEN CASE WHEN reading >= 95 THEN 'critical' WHEN reading >= 85 THEN 'warning' ELSE 'ok' END
      ELSE CASE WHEN reading >= 90 THEN 'critical' ELSE 'ok' END END AS label
  FROM s WHERE check_type = 'http' OR reading IS NOT NULL
)
SELECT lk.metric, lk.name AS label, coalesce(c.n, 0)::BIGINT AS value, TIMESTAMPTZ '2025-04-08 00:00:00+00' AS observed_at
FROM lk LEFT JOIN c ON c.metric = lk.metric AND c.id = lk.id
UNION ALL
SELECT 'sla_breached_total', NULL, count(*) FILTER (WHERE sla_breached)::BIGINT, TIMESTAMPTZ '2025-04-08 00:00:00+00'
FROM tickets
UNION ALL
SELECT 'health_checks', label, count(*)::BIGINT, TIMESTAMPTZ '2025-04-08 00:00:00+00' FROM h GROUP BY label
"""

GAUGE_LEVELS_SQL = """
SELECT metric, label, value,
  CASE WHEN metric = 'tickets_by_status' AND label = 'open' AND value >= 10 THEN 'red'
       WHEN metric = 'tickets_by_status' AND label = 'open' AND value >= 5 THEN 'yellow'
       WHEN metric = 'tickets_by_status' AND label = 'escalated' AND value >= 3 THEN 'red'
       WHEN metric = 'tickets_by_status' AND label = 'escalated' AND value >= 1 THEN 'orange'
       WHEN metric = 'sla_breached_total' AND value >= 1 THEN 'red'
       WHEN metric = 'health_checks' AND label LIKE '%/critical' AND value >= 1 THEN 'red'
       ELSE 'green' END AS level
FROM (""" + GAUGE_REFRESH_SQL + """)
"""

FIRST_RESPONSE_TIMES_SQL = """
WITH f AS (
  SELECT t.id, min(e.created_at) AS first_at
  FROM tickets t JOIN ticket_events e ON e.ticket_id = t.id
  WHERE e.event_type NOT IN ('created', 'escalated') AND e.created_at >= t.created_at
  GROUP BY t.id
), v AS (
  SELECT p.name AS priority, f.first_at,
         (epoch_us(f.first_at) - epoch_us(t.created_at))::DOUBLE / 3600000000 AS hours,
         CASE p.name WHEN 'critical' THEN 0.25 WHEN 'high' THEN 1 WHEN 'medium' THEN 4 WHEN 'low' THEN 24 ELSE 4 END
           AS sla
  FROM tickets t LEFT JOIN f ON f.id = t.id LEFT JOIN ticket_priorities p ON p.id = t.priority_id
)
SELECT priority, count(*)::BIGINT AS tickets, count(first_at)::BIGINT AS responded,
       count(*) FILTER (WHERE first_at IS NOT NULL AND hours <= sla)::BIGINT AS within_sla
FROM v GROUP BY priority
"""
