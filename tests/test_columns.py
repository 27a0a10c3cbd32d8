"""Shared column expressions against Python's own arithmetic and formatting."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.functions.columns import (
    capitalize, float_text, fmt1, iso_utc, like_contains, minute_boundaries, round_ratio_half_up,
)
from tests.helpers import ts


def test_minute_boundaries_count_crossings(spark):
    df = spark.createDataFrame(
        [(ts("2025-01-01 10:00:59"), ts("2025-01-01 10:01:00")), (ts("2025-01-01 10:01:00"), ts("2025-01-01 10:00:59"))],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(minute_boundaries("a", "b")).collect()] == [1, -1]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_round_ratio_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_up("n", "d", 4)).collect()]
    want = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_fmt1_prints_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fmt1("x")).collect()]
    assert got == [f"{v:.1f}" for v in values]


def test_fmt1_ties_and_float_text(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1.0,), (24.0,), (2.5,)], "x double")
    assert [r[0] for r in df.select(fmt1("x")).collect()] == ["0.2", "0.3", "1.0", "24.0", "2.5"]
    assert [r[0] for r in df.select(float_text("x")).collect()] == ["0.25", "0.35", "1.0", "24.0", "2.5"]


def test_iso_utc_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame([(ts("2025-03-01 10:00:00"),), (ts("2025-03-01 10:00:00.000250"),)], "t timestamp")
    assert [r[0] for r in df.select(iso_utc("t")).collect()] == [
        "2025-03-01T10:00:00+00:00",
        "2025-03-01T10:00:00.000250+00:00",
    ]


def test_like_contains_wildcards_and_literals(spark):
    df = spark.createDataFrame([("VPN down",), ("path C:\\tmp full",), ("50% off",), ("[x] box",), (None,)], "s string")
    def hits(text):
        return [r[0] for r in df.where(like_contains("s", text)).collect()]
    assert hits("v_n") == ["VPN down"]
    assert hits("C:\\tmp") == ["path C:\\tmp full"]
    assert hits("[x]") == ["[x] box"]
    assert len(hits("")) == 4


def test_capitalize(spark):
    df = spark.createDataFrame([("HIGH",), ("critical",)], "s string")
    assert [r[0] for r in df.select(capitalize("s")).collect()] == ["High", "Critical"]
