"""Report, view and search jobs over a ticket store location.

Each function takes a session and the folder of the store and returns the
job's result DataFrame with the documented default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import SNAPSHOT_AS_OF
from deskpulse.operators import reports as R
from deskpulse.operators import search as S
from deskpulse.operators import similar
from deskpulse.operators import views as V
from deskpulse.sources.tables import read_dims, read_table

DEFAULT_USER_ID = 2


def _tickets(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "tickets")


def category_summary(spark: SparkSession, location: str) -> DataFrame:
    return R.category_summary(_tickets(spark, location), read_dims(spark, location))


def sla_compliance(spark: SparkSession, location: str) -> DataFrame:
    return R.sla_compliance(_tickets(spark, location), read_dims(spark, location))


def resolution_times(spark: SparkSession, location: str) -> DataFrame:
    return R.resolution_times(_tickets(spark, location), read_dims(spark, location))


def daily_trend(spark: SparkSession, location: str) -> DataFrame:
    return R.daily_trend(_tickets(spark, location), read_dims(spark, location), SNAPSHOT_AS_OF, 7)


def dashboard_stats(spark: SparkSession, location: str) -> DataFrame:
    dims = read_dims(spark, location)
    return R.dashboard_stats(_tickets(spark, location), dims, V.username_of(dims.users, DEFAULT_USER_ID))


def ticket_gauges(spark: SparkSession, location: str) -> DataFrame:
    return R.ticket_gauges(_tickets(spark, location), read_dims(spark, location))


def backlog_aging(spark: SparkSession, location: str) -> DataFrame:
    return R.backlog_aging(_tickets(spark, location), read_dims(spark, location), SNAPSHOT_AS_OF)


def team_workload(spark: SparkSession, location: str) -> DataFrame:
    return R.team_workload(_tickets(spark, location), read_dims(spark, location), SNAPSHOT_AS_OF)


def agent_workload(spark: SparkSession, location: str) -> DataFrame:
    return R.agent_workload(_tickets(spark, location), read_dims(spark, location))


def approx_resolution_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return R.approx_resolution_percentiles(_tickets(spark, location), read_dims(spark, location))


def resolution_sla(spark: SparkSession, location: str) -> DataFrame:
    return R.resolution_sla(_tickets(spark, location), read_dims(spark, location), SNAPSHOT_AS_OF)


def ticket_view(spark: SparkSession, location: str) -> DataFrame:
    return V.ticket_view(_tickets(spark, location), read_dims(spark, location))


def attach_events(spark: SparkSession, location: str) -> DataFrame:
    return V.attach_events(_tickets(spark, location), read_table(spark, location, "ticket_events"))


def team_roster(spark: SparkSession, location: str) -> DataFrame:
    return V.team_roster(read_table(spark, location, "teams"), read_table(spark, location, "users"))


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    return V.user_profiles(read_table(spark, location, "users"), read_table(spark, location, "teams"))


def lookup_values(spark: SparkSession, location: str) -> DataFrame:
    return V.lookup_values(read_dims(spark, location))


def filter_tickets(spark: SparkSession, location: str) -> DataFrame:
    dims = read_dims(spark, location)
    return S.filter_tickets(
        _tickets(spark, location),
        dims,
        status="open",
        priority="high",
        assignee=V.username_of(dims.users, DEFAULT_USER_ID),
    )


def search_tickets(spark: SparkSession, location: str) -> DataFrame:
    return S.search_tickets(_tickets(spark, location), "vpn").select("id", "title")


def team_tickets(spark: SparkSession, location: str) -> DataFrame:
    users = read_table(spark, location, "users")
    username = V.username_of(users, DEFAULT_USER_ID)
    out = S.team_tickets(_tickets(spark, location), users, read_table(spark, location, "teams"), username or "")
    return out.select("id", "assignee")


def get_tickets(spark: SparkSession, location: str) -> DataFrame:
    return S.get_tickets(spark, _tickets(spark, location), [1, 2, 3, 99999999])


def active_in_category(spark: SparkSession, location: str) -> DataFrame:
    return S.active_in_category(_tickets(spark, location), read_dims(spark, location), "performance")


def missing_root_cause(spark: SparkSession, location: str) -> DataFrame:
    return S.missing_root_cause(_tickets(spark, location), read_dims(spark, location), 20)


def page_tickets(spark: SparkSession, location: str) -> DataFrame:
    return S.page_tickets(_tickets(spark, location), 50, 0)


def first_response_times(spark: SparkSession, location: str) -> DataFrame:
    return R.first_response_times(
        _tickets(spark, location), read_table(spark, location, "ticket_events"), read_dims(spark, location)
    )


def unowned_tickets(spark: SparkSession, location: str) -> DataFrame:
    return S.unowned_tickets(_tickets(spark, location), read_dims(spark, location))


def similar_resolved_tickets(spark: SparkSession, location: str) -> DataFrame:
    return similar.similar_resolved_tickets(_tickets(spark, location), read_dims(spark, location))
