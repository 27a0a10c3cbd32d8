"""Rules from the operations runbook: certificate expiry and bursts of similar reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.search import search_tickets

_DAY_US = 86_400_000_000


def expiring_certificates(certs: DataFrame, as_of: _dt.datetime, days: int = 14) -> DataFrame:
    """Domains whose latest certificate has expired (critical) or expires within ``days`` (high).

    The latest observation of a domain is the one with the greatest
    ``observed_at``, then the greatest ``expires_at``, then the smallest
    issuer (nulls last). Two partial aggregations pick it, so a domain with
    very many observations never gathers them in one task.
    """
    c = certs.withColumn("domain", F.lower(F.trim("domain")))
    per_instant = c.groupBy("domain", "observed_at", "expires_at").agg(F.min("issuer").alias("issuer"))
    latest = per_instant.groupBy("domain").agg(
        F.max_by(F.struct("expires_at", "issuer"), F.struct("observed_at", "expires_at")).alias("__l")
    )
    exp = F.col("__l.expires_at")
    horizon = as_of + _dt.timedelta(days=days)
    severity = F.when(exp <= F.lit(as_of), "critical").when(exp <= F.lit(horizon), "high")
    out = latest.select(
        "domain",
        exp.alias("expires_at"),
        F.col("__l.issuer").alias("issuer"),
        severity.alias("severity"),
        ((F.unix_micros(exp) - F.unix_micros(F.lit(as_of))).cast("double") / F.lit(float(_DAY_US))).alias("days_left"),
    )
    return out.where(F.col("severity").isNotNull())


def report_bursts(
    t: DataFrame, keyword: str = "vpn", n: int = 3, minutes: int = 30, slice_seconds: int = 86_400
) -> DataFrame:
    """Groups of tickets mentioning ``keyword`` reported close together.

    A matching ticket is an anchor when at least ``n`` matching tickets were
    created within ``[its created_at, + minutes]``. Anchor windows that
    overlap or touch merge into one group, which holds every matching ticket
    inside the merged windows.

    The time line is cut into slices that are processed in parallel. Each
    slice borrows the first ``minutes`` of the next slice (to count ahead)
    and the last ``minutes`` of the previous one (to see earlier anchors);
    only the per-slice first and last anchors are chained in order, on a
    table with one row per slice.
    """
    width_us = int(minutes) * 60_000_000
    slice_us = int(slice_seconds) * 1_000_000
    if width_us > slice_us:
        raise ValueError("the burst window must not be longer than a slice")
    m = search_tickets(t, keyword).select("id", F.unix_micros("created_at").alias("__t"), "created_at")
    m = m.withColumn("__slice", F.floor(F.col("__t") / F.lit(slice_us)).cast("long"))

    def start_of(s):
        return s * F.lit(slice_us)

    # 1. Anchors: count ahead inside the slice plus the borrowed head of the next slice.
    borrowed_head = m.where(F.col("__t") < start_of(F.col("__slice")) + F.lit(width_us)).withColumn(
        "__slice", F.col("__slice") - 1
    )
    ahead = m.withColumn("__own", F.lit(True)).unionByName(borrowed_head.withColumn("__own", F.lit(False)))
    # The first of several tickets of one instant sees all of them ahead, so that instant is found.
    nth = F.lead("__t", n - 1).over(Window.partitionBy("__slice").orderBy("__t"))
    counted = ahead.withColumn("__nth", nth)
    anchors = counted.where(F.col("__own") & (F.col("__nth") <= F.col("__t") + width_us)).select("id", "__t", "__slice")

    # 2. Group starts: a new group when an anchor is later than the previous anchor's window.
    per_slice = anchors.groupBy("__slice").agg(F.min("__t").alias("__first"), F.max("__t").alias("__last"))
    in_order = Window.orderBy("__slice")
    per_slice = per_slice.withColumn("__prev_last", F.lag("__last").over(in_order))
    w_slice = Window.partitionBy("__slice").orderBy("__t", "id")
    a = anchors.join(per_slice.select("__slice", "__prev_last"), "__slice")
    prev_t = F.coalesce(F.lag("__t").over(w_slice), F.col("__prev_last"))
    a = a.withColumn("__new", prev_t.isNull() | (F.col("__t") > prev_t + F.lit(width_us)))
    a = a.withColumn(
        "__local_start",
        F.last(F.when(F.col("__new"), F.col("__t")), ignorenulls=True).over(
            w_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    starts = a.groupBy("__slice").agg(F.max(F.when(F.col("__new"), F.col("__t"))).alias("__slice_start"))
    starts = starts.withColumn(
        "__incoming",
        F.last("__slice_start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
    )
    a = a.join(starts.select("__slice", "__incoming"), "__slice").select(
        "__t", "__slice", F.coalesce("__local_start", "__incoming").alias("__group")
    )

    # 3. Members: a matching ticket belongs to the group of any anchor within [t - minutes, t].
    borrowed_tail = a.where(F.col("__t") >= start_of(F.col("__slice") + 1) - F.lit(width_us)).withColumn(
        "__slice", F.col("__slice") + 1
    )
    marks = a.unionByName(borrowed_tail).select("__slice", "__t", "__group", F.lit(None).cast("long").alias("id"))
    tickets = m.select("__slice", "__t", F.lit(None).cast("long").alias("__group"), "id")
    # Anchors stand before tickets of the same instant, so the last anchor so far is the nearest.
    so_far = Window.partitionBy("__slice").orderBy("__t", F.col("__group").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    anchor = F.when(F.col("__group").isNotNull(), F.struct("__t", "__group"))
    covered = (
        marks.unionByName(tickets)
        .withColumn("__a", F.last(anchor, ignorenulls=True).over(so_far))
        .where(F.col("id").isNotNull() & (F.col("__a.__t") >= F.col("__t") - width_us))
        .withColumn("__g", F.col("__a.__group"))
    )
    groups = covered.groupBy("__g").agg(
        F.min_by("id", F.struct("__t", "id")).alias("first_ticket_id"),
        F.min("__t").alias("__s"),
        F.max("__t").alias("__e"),
        F.count(F.lit(1)).alias("tickets"),
    )
    return groups.select(
        "first_ticket_id",
        F.timestamp_micros("__s").alias("started_at"),
        F.timestamp_micros("__e").alias("ended_at"),
        "tickets",
    )


# Reference SQL (DuckDB dialect) at the default instant 2025-04-08 00:00:00 UTC and 14 days.
EXPIRING_CERTIFICATES_SQL = """
WITH c AS (
  SELECT lower(trim(domain)) AS domain, expires_at, observed_at, issuer,
         row_number() OVER (PARTITION BY lower(trim(domain))
                            ORDER BY observed_at DESC, expires_at DESC, issuer ASC NULLS LAST) AS rn
  FROM certificates
)
SELECT domain, expires_at, issuer,
       CASE WHEN expires_at <= TIMESTAMPTZ '2025-04-08 00:00:00+00' THEN 'critical' ELSE 'high' END AS severity,
       (epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2025-04-08 00:00:00+00'))::DOUBLE / 86400000000 AS days_left
FROM c WHERE rn = 1 AND expires_at <= TIMESTAMPTZ '2025-04-22 00:00:00+00'
"""

REPORT_BURSTS_SQL = """
WITH m AS (
  SELECT id, epoch_us(created_at) AS t FROM tickets
  WHERE lower(title) LIKE '%vpn%' OR lower(description) LIKE '%vpn%'
), a AS (
  SELECT m.id, m.t FROM m WHERE (SELECT count(*) FROM m m2 WHERE m2.t BETWEEN m.t AND m.t + 1800000000) >= 3
), g AS (
  SELECT t, sum(CASE WHEN prev IS NULL OR t > prev + 1800000000 THEN 1 ELSE 0 END) OVER (ORDER BY t, id) AS grp
  FROM (SELECT *, lag(t) OVER (ORDER BY t, id) AS prev FROM a)
), w AS (
  SELECT grp, min(t) AS s, max(t) + 1800000000 AS e FROM g GROUP BY grp
)
SELECT arg_min(m.id, (m.t, m.id)) AS first_ticket_id, make_timestamptz(min(m.t)) AS started_at,
       make_timestamptz(max(m.t)) AS ended_at, count(*)::BIGINT AS tickets
FROM m JOIN w ON m.t BETWEEN w.s AND w.e GROUP BY w.grp
"""
