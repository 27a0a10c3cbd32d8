"""What each day's deliveries of samples change in the incidents known before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.runs import label_runs
from deskpulse.operators.health import INCIDENT_COLUMNS, KEY, incidents_from_labels


def revised_incidents(classified: DataFrame, days: DataFrame) -> DataFrame:
    """The incidents that were opened, revised or withdrawn by the samples received on each of ``days`` (day).

    ``classified`` are all classified samples with received_at. Returns day,
    incident_id, change and the incident's columns after the day, or before it for a withdrawn one.

    A day's samples of a key can only change incidents after the last good
    sample of an earlier date than theirs. So each key is looked at from there
    on, once with and once without the day's samples, for all days at once.
    """
    rows = classified.withColumns({"received": F.to_date("received_at"), "checked": F.to_date("checked_at")}).drop("received_at")
    fresh = rows.join(days.select(F.col("day").alias("received")), "received").groupBy(*KEY, F.col("received").alias("day"))
    fresh = fresh.agg(F.min("checked").alias("since"))
    good = rows.where("not failing").groupBy(*KEY, "received", "checked").agg(F.max("checked_at").alias("good_at"))
    before = (F.col("g.received") < F.col("f.day")) & (F.col("g.checked") < F.col("f.since"))
    same_key = [F.col(f"f.{k}") == F.col(f"g.{k}") for k in KEY]
    for condition in same_key:
        before = before & condition
    zones = fresh.alias("f").join(good.alias("g"), before, "left").groupBy(*[F.col(f"f.{k}").alias(k) for k in KEY], F.col("f.day").alias("day"))
    zones = zones.agg(F.max("g.good_at").alias("good_at"))
    # Samples meet the days that need them by date, so that a busy key is spread over its dates.
    dates = rows.groupBy(*KEY, "checked").agg(F.min("received").alias("earliest"))
    zones = zones.join(dates, KEY).where((F.col("earliest") <= F.col("day")) & (F.col("good_at").isNull() | (F.col("checked") >= F.to_date("good_at"))))
    seen = rows.join(zones.drop("earliest"), [*KEY, "checked"])
    seen = seen.where((F.col("received") <= F.col("day")) & (F.col("good_at").isNull() | (F.col("checked_at") >= F.col("good_at"))))
    versions = F.when(F.col("received") < F.col("day"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    seen = seen.withColumn("after", F.explode(versions)).drop("received", "checked", "good_at")

    labelled = label_runs(seen, ["day", "after", *KEY], "failing").withColumnRenamed("run_id", "incident_id")
    found = incidents_from_labels(labelled, ["day", "after"])
    incident = F.struct(*[c for c in INCIDENT_COLUMNS if c != "incident_id"])
    changes = found.groupBy("day", "incident_id").agg(
        F.max(F.when(F.col("after"), incident)).alias("new"), F.max(F.when(~F.col("after"), incident)).alias("old")
    )
    change = F.when(F.col("old").isNull(), "opened").when(F.col("new").isNull(), "withdrawn").otherwise("revised")
    changes = changes.where(~F.col("new").eqNullSafe(F.col("old"))).withColumn("change", change)
    return changes.select("day", "incident_id", "change", F.coalesce("new", "old").alias("incident")).select("day", "incident_id", "change", "incident.*")


def current_incidents(revisions: DataFrame) -> DataFrame:
    """The incidents as the latest revision of each leaves them; withdrawn ones are gone."""
    last = revisions.groupBy("incident_id").agg(F.max_by(F.struct("change", *INCIDENT_COLUMNS[1:]), "day").alias("last"))
    return last.select("incident_id", "last.*").where("change != 'withdrawn'").drop("change")
