"""Categories for ticket requests, learned from the wording of past tickets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deskpulse.operators.commands import parse_payload
from deskpulse.sources.tables import distinct_commands

#: Stands for every ticket, so that its counts are those of all tickets.
EVERY = ""
#: The words count as much as this many past tickets of the same title.
WORDS_WEIGHT = 5
#: Logarithms are added up as whole numbers of this unit, so that no order of rows changes a sum.
UNIT = 1e-6


def plain(text: Column) -> Column:
    """Lower-cased text with single spaces; null becomes empty."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)\s+", " ")))


def wording(title: Column, description: Column) -> Column:
    """What a ticket's text tells: its whole title, the title's words and the description's, each once."""

    def words(text: Column, mark: str) -> Column:
        found = F.regexp_extract_all(plain(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
        return F.transform(F.array_distinct(found), lambda word: F.concat(F.lit(mark), word))

    return F.concat(F.array(F.concat(F.lit("="), plain(title))), words(title, "t "), words(description, "d "))


def learn_wording(tickets: DataFrame, categories: list[Row]) -> DataFrame:
    """How many tickets of each category (in the given order) have a title or word: sign and counts."""
    signs = F.concat(F.array(F.lit(EVERY)), wording(F.col("title"), F.col("description")))
    rows = tickets.where(F.col("category_id").isin([c["id"] for c in categories])).select("category_id", F.explode(signs).alias("sign"))
    counts = rows.groupBy("sign").agg(*[F.count_if(F.col("category_id") == c["id"]).alias(f"n{i}") for i, c in enumerate(categories)])
    return counts.select("sign", F.array(*[f"n{i}" for i in range(len(categories))]).alias("counts"))


def category_requests(commands: DataFrame) -> DataFrame:
    """Create commands with a title: seq, title, description and the category that they give."""
    parsed = parse_payload(distinct_commands(commands, "create_ticket"), ["title", "description", "category"])
    fields = [F.col(f"p_{name}").alias(name) for name in ("title", "description")]
    return parsed.where(F.col("__ok") & (plain(F.col("p_title")) != "")).select("seq", *fields, F.col("p_category").alias("given"))


def suggest_categories(requests: DataFrame, learned: DataFrame, categories: list[Row]) -> DataFrame:
    """The likeliest category of each request and the estimated chance that it is right.

    The words give a first estimate (naive Bayes, tempered because words of one
    text depend on each other). Past tickets with the same title then outweigh
    it, the more of them there are. Among equal chances the first category wins.
    """
    total = learned.where(F.col("sign") == EVERY).first()
    totals = list(total["counts"]) if total else [0] * len(categories)
    places = range(len(categories))
    is_title = F.col("sign").startswith("=")
    asked = requests.select("seq", F.explode(wording(F.col("title"), F.col("description"))).alias("sign"))
    known = asked.join(learned, "sign")
    evidence = [F.round(F.log((F.col("counts")[i] + 0.5) / F.lit(totals[i] + 1.0)) / UNIT).cast("long") for i in places]
    found = known.groupBy("seq").agg(
        F.count_if(~is_title).alias("words"),
        *[F.sum(F.when(~is_title, e)).alias(f"e{i}") for i, e in enumerate(evidence)],
        *[F.sum(F.when(is_title, F.col("counts")[i])).alias(f"n{i}") for i in places],
    )
    rows = requests.select("seq", "given").join(found, "seq", "left").na.fill(0, ["words", *[f"{x}{i}" for x in "en" for i in places]])
    calm = F.sqrt(F.greatest("words", F.lit(1)))
    scores = [F.lit(math.log(totals[i] + 1)) + F.col(f"e{i}") * UNIT / calm for i in places]
    rows = rows.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    rows = rows.withColumn("shares", F.transform("scores", lambda s: F.exp(s - F.col("best"))))
    whole = F.aggregate("shares", F.lit(0.0), lambda a, b: a + b)
    alike = sum((F.col(f"n{i}") for i in places), F.lit(0))
    rows = rows.withColumns({"whole": whole, "alike": alike})
    chances = [(F.col(f"n{i}") + WORDS_WEIGHT * F.col("shares")[i] / F.col("whole")) / (F.col("alike") + WORDS_WEIGHT) for i in places]
    rows = rows.withColumn("chances", F.array(*chances)).withColumn("confidence", F.array_max("chances"))
    names = F.array(*[F.lit(c["name"]) for c in categories])
    suggested = F.element_at(names, F.array_position("chances", F.col("confidence")).cast("int"))
    return rows.select("seq", "given", suggested.alias("suggested"), F.least("confidence", F.lit(1.0)).alias("confidence"))
