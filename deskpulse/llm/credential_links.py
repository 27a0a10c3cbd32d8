"""Secrets in text: certain ones by pattern, weak candidates only where complementary parts stand nearby.

Everything is DataFrame expressions. Each text is scanned once for all kinds.
Matches become rows, whose offsets are running sums, and an interval join links
access identifiers, secrets and endpoints that lie within one scope.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored


class Kind(NamedTuple):
    """A pattern for Java's engine. Matches shorter than least are dropped; for group 2, it is measured instead."""

    name: str
    role: str
    certain: bool
    pattern: str
    group: int
    least: int


NOT_BEFORE = "(?<![{0}])[{0}]"
KINDS = (
    Kind(
        "assign",
        "secret",
        True,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Kind("access", "identifier", True, r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are maximal, so asking for 24 at once finds the same ones faster.
    Kind("hex", "secret", True, NOT_BEFORE.format("0-9a-f") + "{24,}", 0, 24),
    Kind(
        "login",
        "identifier",
        False,
        r"""(?i:\b(?:user(?:name)?|login|account|client_?id)\b)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
        0,
        3,
    ),
    # Long random-looking strings: letters of both cases and a digit.
    Kind(
        "blob",
        "secret",
        False,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}",
        0,
        32,
    ),
    Kind("endpoint", "endpoint", False, r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 9),
)

SPANS = "array<struct<start:long,kind:string,end:long>>"


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of a kind as structs: its number, their place, the gap before, the length and whether they count."""
    pattern = F.lit(kind.pattern)
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(kind.group))

    def match(x: Column, i: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            i.alias("i"),
            F.char_length(F.get(gaps, i)).cast("long").alias("gap"),
            F.char_length(x).cast("long").alias("length"),
            (F.char_length(F.get(measured, i)) >= kind.least).alias("counts"),
        )

    return F.when(text.rlike(kind.pattern), F.transform(found, match))


def find_secrets(documents: DataFrame, keep: list[str], scope: int = 200) -> DataFrame:
    """The columns `keep` of documents with `secrets`: the spans of secrets in column text.

    A span is (start, kind, end) in code points, end exclusive; spans stand by start,
    then in the order of KINDS. Certain kinds always count. A weak login or
    secret counts if the other part stands within `scope` characters, an endpoint
    if both do. Kinds may overlap. A null text is empty and has no spans. Repeated
    rows give repeated results; a kept column named secrets is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<kind:int,i:int,gap:long,length:long,counts:boolean>>")
    parts = F.concat(*[F.coalesce(_matches(text, n, k), none) for n, k in enumerate(KINDS)])
    row = F.struct(*[F.col(c) for c in keep if c != "secrets"])
    scanned = documents.select(row.alias("row"), parts.alias("parts"))
    # Texts with the same matches at the same places share one result, so copies cost nothing more.
    key = F.when(F.size("parts") > 0, F.sha2(F.to_json("parts").cast("binary"), 256))
    scanned = stored(scanned.withColumn("key", key), "scanned")

    before = Window.partitionBy("key", "part.kind").orderBy("part.i")
    found = scanned.where("key is not null").select("key", "parts").dropDuplicates(["key"])
    found = found.select("key", F.explode("parts").alias("part"))
    end = F.sum(F.col("part.gap") + F.col("part.length")).over(before)
    found = found.select("key", "part.*", end.alias("end")).where("counts")
    found = stored(found.select("key", "kind", (F.col("end") - F.col("length")).alias("start"), "end"), "matches")

    def of(role: str, certain: bool | None = None) -> DataFrame:
        kinds = [n for n, k in enumerate(KINDS) if k.role == role and certain in (None, k.certain)]
        return found.where(F.col("kind").isin(kinds))

    def near(rows: DataFrame, role: str) -> DataFrame:
        """The rows that have a part of the role within the scope, not overlapping them."""
        other = of(role).select("key", F.col("start").alias("from"), F.col("end").alias("to"))
        # Each part stands in the slots it may reach from, so that rows compare with close parts only.
        reached = F.sequence(F.floor((F.col("from") - scope) / scope) - 1, F.floor((F.col("to") + scope) / scope))
        other = other.withColumn("slot", F.explode(reached))
        # The other part may stand before the start or behind the end, which lie far apart in long rows.
        ends = F.array_distinct(F.array(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)))
        placed = rows.withColumn("slot", F.explode(ends))
        apart = (F.col("from") >= F.col("end")) & (F.col("from") - F.col("end") <= scope) | (F.col("to") <= F.col("start")) & (
            F.col("start") - F.col("to") <= scope
        )
        pair = [placed["key"] == other["key"], placed["slot"] == other["slot"], apart]
        return placed.join(other, pair, "left_semi").drop("slot").distinct()

    weak = near(of("identifier", False), "secret").unionByName(near(of("secret", False), "identifier"))
    weak = weak.unionByName(near(near(of("endpoint"), "identifier"), "secret"))
    sure = found.where(F.col("kind").isin([n for n, k in enumerate(KINDS) if k.certain]))
    spans = F.sort_array(F.collect_list(F.struct("start", "kind", "end")))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")))
    spans = sure.unionByName(weak).groupBy("key").agg(spans.alias("spans")).select("key", named.cast(SPANS).alias("secrets"))
    spans = stored(spans, "secrets")

    empty = F.array().cast(SPANS)
    clean = scanned.where("key is null").select("row.*", empty.alias("secrets"))
    marked = scanned.where("key is not null").join(spans, "key", "left")
    return clean.unionByName(marked.select("row.*", F.coalesce("secrets", empty).alias("secrets")))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by the mark. Null stays null."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(made: Column, span: Column) -> Column:
        between = F.substr(text, made["at"] + 1, F.greatest(span["start"] - made["at"], F.lit(0)))
        put = F.when(span["start"] >= made["at"], F.lit(mark)).otherwise("")
        return F.struct(F.concat(made["done"], between, put).alias("done"), F.greatest(made["at"], span["end"]).alias("at"))

    whole = F.aggregate(secrets, begin, step, lambda made: F.concat(made["done"], F.substr(text, made["at"] + 1)))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
