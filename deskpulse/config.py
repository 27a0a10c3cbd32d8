"""Policies, thresholds and default points in time.

Operators never read the wall clock: every time-dependent job takes an
``as_of`` instant, and every rule takes a frozen policy object so a run can be
replayed with exactly the same inputs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from types import MappingProxyType

UTC = _dt.timezone.utc

# Snapshot instant of the stored tickets and the end of the command journal.
SNAPSHOT_AS_OF = _dt.datetime(2025, 4, 1, tzinfo=UTC)
JOURNAL_END = _dt.datetime(2025, 4, 8, tzinfo=UTC)

PRIORITIES = ("critical", "high", "medium", "low")
STATUSES = ("open", "in_progress", "escalated", "resolved", "closed")
CATEGORIES = ("hardware", "software", "network", "access", "performance", "security", "other")
SOURCES = ("manual", "auto", "escalation")


@dataclass(frozen=True)
class SlaPolicy:
    """Response-time SLA: hours allowed before first response, per priority name.

    A priority name outside the table (or a missing priority) gets
    ``default_hours``. A ticket is escalated at most ``max_escalations`` times.
    """

    response_hours: MappingProxyType = field(
        default_factory=lambda: MappingProxyType(
            # Response hours per priority: critical, high, medium, low.
            {"critical": 0.25, "high": 1.0, "medium": 4.0, "low": 24.0}
        )
    )
    default_hours: float = 4.0
    max_escalations: int = 3
    active_statuses: tuple = ("open", "in_progress")


@dataclass(frozen=True)
class ResolutionPolicy:
    """Resolution-time limits in hours per priority name (documented targets)."""

    resolution_hours: MappingProxyType = field(
        default_factory=lambda: MappingProxyType(
            # Resolution hours per priority: critical, high, medium, low.
            {"critical": 1.0, "high": 4.0, "medium": 24.0, "low": 72.0}
        )
    )
    default_hours: float = 24.0


@dataclass(frozen=True)
class HealthThresholds:
    """Failure thresholds of the health probes, in percent."""

    disk: float = 85.0
    disk_critical: float = 95.0
    cpu: float = 90.0
    cpu_critical: float = 95.0
    ram: float = 90.0
    http_ok_below: float = 400.0


@dataclass(frozen=True)
class AlertStyle:
    """Colours and emoji of outbox alerts, per priority name."""

    colors: MappingProxyType = field(
        default_factory=lambda: MappingProxyType(
            # Alert colour per priority: critical, high, medium, low.
            {"critical": "#f87171", "high": "#fb923c", "medium": "#fbbf24", "low": "#34d399"}
        )
    )
    default_color: str = "#6b7280"
    emoji: MappingProxyType = field(
        default_factory=lambda: MappingProxyType(
            # Priority emoji: critical red, high orange, medium yellow, low green circle.
            {"critical": "🔴", "high": "🟠", "medium": "🟡", "low": "🟢"}
        )
    )
    default_emoji: str = "⚪"
    breach_color: str = "#f87171"
    product_name: str = "deskpulse"


DEFAULT_SLA = SlaPolicy()
DEFAULT_RESOLUTION = ResolutionPolicy()
DEFAULT_THRESHOLDS = HealthThresholds()
DEFAULT_ALERT_STYLE = AlertStyle()

# Field limits of validated input, in characters.
TITLE_MIN, TITLE_MAX = 5, 255
PHONE_MAX, TIMEZONE_MAX, FULL_NAME_MAX, EMAIL_MAX = 50, 100, 200, 200
