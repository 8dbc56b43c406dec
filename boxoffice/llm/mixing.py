"""Mixing sources to target weights: how often each document enters the training mix.

Each source gets a share of the word budget by its weight, at most
`max_epochs` times its own size; what exceeds that is shared among the others by
weight, until no source is above its limit.  A source first takes all its
documents as many whole times as its target allows.  The rest of the target is
filled by weighted sampling without replacement (Efraimidis and Spirakis): every
document draws an exponential key divided by its quality weight, and documents
are taken by ascending key until their sizes reach the rest.

Keys come from a hash of id and text, so reruns agree.  No task sorts a whole
source: sizes are summed over slices of the key range first, and only the slice
in which the budget runs out is sorted.  The outcome is one cut-off key for each
source.

Nulls: a null text has size 0; a null source is a source of its own.  Rows with
equal id and text share their key, so they are taken together.  An empty table
gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.common import small, unit_hash, word_count
from boxoffice.session import cut_lineage

SLICE_ROWS = 4096
LEAST_QUALITY = 0.1


def text_quality(text: Column) -> Column:
    """Between `LEAST_QUALITY` and 1: the share of characters that are no markup or currency symbols."""
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]")) / (F.length(text) + 1)
    return F.greatest(F.lit(LEAST_QUALITY), 1 - F.coalesce(symbols, F.lit(0.0)))


def draw(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds `size` in words and the sampling key `_key` of each document."""
    key = -F.log(unit_hash(F.col(doc_id), F.lit("\n"), F.col(text))) / text_quality(F.col(text))
    return docs.withColumns({"size": word_count(F.col(text)), "_key": key})


def source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Adds `target` to one row per source with `source_size` and `weight`."""
    limit = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        spent, open_weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        raised = (total * share - spent) / open_weight
        if raised <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = raised


def plan_mix(
    drawn: DataFrame, weights: DataFrame, source: str = "source", share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """One row per source: `source_size`, `target`, whole `epochs`, and the `cut` key up to which documents get one more.

    `weights` has `source` and `weight`, one row for each source in `drawn`.
    """
    drawn = drawn.select(F.col(source).alias("source"), "size", "_key")
    sizes = drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("size").alias("documents"), F.avg("_key").alias("mean_key")
    )
    sources = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).drop(weights["source"])
    plan = source_targets(cut_lineage(sources), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(
        plan.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    of = plan.select(F.col("source").alias("_of"), "documents", "mean_key", "rest")
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    # Exponential keys fill these slices about evenly; any rising function of the key would be right.
    rank = F.floor(slices * (1 - F.exp(-F.col("_key") / F.col("mean_key")))).alias("slice")
    placed = drawn.join(small(of), drawn["source"].eqNullSafe(F.col("_of"))).select("source", "size", "_key", "rest", rank)
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        placed.groupBy("source", "slice", "rest")
        .agg(F.sum("size").alias("in_slice"), F.max("_key").alias("last_key"))
        .withColumn("before", F.sum("in_slice").over(up_to) - F.col("in_slice"))
        .where(F.col("before") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("slice", "before")).alias("at"), F.max(F.struct("slice", "last_key")).alias("last"))
    )
    ends = cut_lineage(ends.select(F.col("source").alias("_of"), "at.slice", "at.before"))
    inside = placed.join(
        small(ends), placed["source"].eqNullSafe(ends["_of"]) & (placed["slice"] == ends["slice"])
    ).select("source", "size", "_key", "rest", "before")
    by_key = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A document that straddles the end of the budget is taken if that comes closer to the target.
    taken = F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2 <= F.col("rest")
    cuts = (
        inside.withColumn("taken", taken)
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken"), F.col("_key"))).alias("cut"), F.min("_key").alias("first_key"))
    )
    cuts = cuts.select(F.col("source").alias("_of"), F.coalesce("cut", F.col("first_key") * (1 - 1e-15)).alias("cut"))
    return plan.join(cuts, plan["source"].eqNullSafe(cuts["_of"]), "left").select(
        "source", "source_size", "target", "epochs", "cut"
    )


def count_uses(drawn: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Adds the source's `source_size` and `target`, and `uses`: how often the mix takes the document."""
    of = plan.withColumnRenamed("source", "_of")
    uses = F.col("epochs") + F.coalesce(F.col("_key") <= F.col("cut"), F.lit(False)).cast("long")
    return (
        drawn.join(small(of), drawn[source].eqNullSafe(of["_of"]))
        .withColumn("uses", uses)
        .drop("_of", "epochs", "cut", "_key")
    )


def cycle_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """Gives the sources of `docs`, in code point order with null last, these weights in turn."""
    distinct = docs.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return distinct.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights)))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it."""
    entries = cut_lineage(draw(docs.select("doc_id", "text", "source")).select("source", "size", "_key"))
    plan = cut_lineage(plan_mix(entries, cycle_weights(entries, weights), "source", share, max_epochs))
    # Whole rows travel in one column, so that none of theirs is mistaken for a result.
    drawn = draw(docs.select(F.struct("*").alias("row")), "row.doc_id", "row.text")
    times = F.explode(F.sequence(F.lit(1), F.col("uses").cast("int")))
    return count_uses(drawn, plan, "row.source").where(F.col("uses") > 0).select("row", times).select("row.*")
