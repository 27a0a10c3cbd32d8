"""Resolved tickets whose titles are like those of active ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.views import join_name
from deskpulse.sources.tables import Dims

ACTIVE = ("open", "in_progress", "escalated")
#: A description must be this long to tell what the cause was.
ROOT_CAUSE_CHARS = 20


def title_words(title: Column) -> Column:
    """The distinct lower-cased words (runs of letters) of a title, in order."""
    words = F.regexp_extract_all(title, F.lit(r"(\p{L}+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def similar_resolved_tickets(tickets: DataFrame, dims: Dims, k: int = 3, min_score: float = 0.5) -> DataFrame:
    """For each active ticket, up to ``k`` resolved ones of its category with the most similar titles.

    The score is the share of words that both titles have among those that
    either has. Better scores come first, then later resolutions (none last),
    then larger ids. Returns ticket_id, rank, similar_id and score.

    Tickets with the same words are compared once, and only the first ``k`` of
    them can be suggestions. Two sets that are similar enough share one of
    their rarest words, so sets meet by these words alone, however many
    contain the common ones.
    """
    named = join_name(tickets, dims.statuses, "status_id", "status", how="inner")
    named = named.select("id", "category_id", "status", "resolved_at", "description", title_words(F.col("title")).alias("words"))
    named = named.where((F.size("words") > 0) & F.col("category_id").isNotNull())
    active = named.where(F.col("status").isin(*ACTIVE)).select("id", "category_id", "words")
    documented = F.char_length(F.rtrim("description")) >= ROOT_CAUSE_CHARS
    solved = named.where((F.col("status") == "resolved") & documented)
    group = ["category_id", "words"]
    latest = [F.desc_nulls_last("resolved_at"), F.desc("id")]
    best = F.row_number().over(Window.partitionBy(*group).orderBy(*latest))
    solved = solved.withColumn("__n", best).where(F.col("__n") <= k).select(*group, "id", "resolved_at")

    asked, known = active.select(*group).distinct(), solved.select(*group).distinct()
    common = asked.unionByName(known).select("category_id", F.explode("words").alias("word"))
    counts = common.groupBy("category_id", "word").agg(F.count(F.lit(1)).alias("n"))

    def by_rare_words(sets: DataFrame, name: str) -> DataFrame:
        each = sets.select(*group, F.explode("words").alias("word")).join(counts, ["category_id", "word"])
        rare = each.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("rare"))
        # A similar set shares at least min_score of the words, so one of them is among these.
        least = F.ceil(F.lit(min_score) * F.size("rare") - F.lit(1e-9))
        first = F.slice("rare", F.lit(1), F.greatest(F.size("rare") - least + 1, F.lit(1)).cast("int"))
        return rare.select("category_id", F.col("words").alias(name), F.explode(F.transform(first, lambda x: x["word"])).alias("word"))

    pairs = by_rare_words(asked, "asked").join(by_rare_words(known, "known"), ["category_id", "word"])
    sizes = F.size("asked"), F.size("known")
    pairs = pairs.where(F.least(*sizes) >= F.lit(min_score) * F.greatest(*sizes) - F.lit(1e-9))
    pairs = pairs.select("category_id", "asked", "known").distinct()
    both = F.size(F.array_intersect("asked", "known"))
    score = both.cast("double") / (F.size("asked") + F.size("known") - both)
    pairs = pairs.withColumn("score", score).where(F.col("score") >= min_score)

    found = pairs.join(solved.select("category_id", F.col("words").alias("known"), "id", "resolved_at"), ["category_id", "known"])
    rank = F.row_number().over(Window.partitionBy("category_id", "asked").orderBy(F.desc("score"), *latest))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    found = found.select("category_id", F.col("asked").alias("words"), "rank", F.col("id").alias("similar_id"), "score")
    return active.join(found, group).select(F.col("id").alias("ticket_id"), "rank", "similar_id", "score")
