"""Quality rules that look across documents: lines that many documents of one host repeat.

Menus, cookie notices and other boilerplate stand in many pages of a host, so a
page is judged by what is left of it without such lines.  Lines are normalised
(ASCII white space at the edges dropped, lower case, digits as 0) and hashed
together with their host.  A line is removed if it stands in more than
`max_documents` different documents of its host.

Different is the point: exact copies of one good document must not condemn each
other, so they count once.  `judge_documents` counts all others, near copies
included.

`keep_good_documents` is for corpora that still hold near copies, of which one is
to stay, so it counts near copies once as well.  Boilerplate comes with
text of the page's own, whereas a near copy is no longer than what it shares.  So
documents that consist mostly of lines in more than `max_documents` documents are
put together by the smallest hash of these lines.  Those that exceed the lines
common to most of their group by less than `MIN_OWN_SHARE` of their text are near
copies of each other.  Pages with even less text of their own look the same; their
boilerplate is only found if other pages hold it too.

A few per-document rules come first (`base_failed`): fewer than `MIN_WORDS`
words, or more than half of the words in repeated three-word windows.

Nulls: a null text is an empty one and fails for having no words; a null host is
a host of its own.  Equal rows get equal verdicts.  An empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.common import NOT_SPACE, let, small, words
from boxoffice.session import cut_lineage

MIN_WORDS = 50
MAX_DOCUMENTS = 20
MIN_KEPT_SHARE = 0.3
MIN_OWN_SHARE = 0.05
WINDOW = 3


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of `window` words that occur at least twice in the list."""

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])
        )

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next one's start, at most its own length.
        steps = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def positions(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = let(
            tagged,
            lambda s: F.filter(
                s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])
            ),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    count = let(
        windows(word_list),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(positions(h), covered)),
    )
    return F.when(F.size(word_list) <= window, F.lit(0)).otherwise(count).cast("long")


def normalised(line: Column) -> Column:
    edges = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"
    return F.translate(F.lower(F.regexp_replace(line, edges, "")), "123456789", "0" * 9)


def document_statistics(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Adds the per-document counts, `base_failed`, and the hashed lines that the cross-document rule compares."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
                "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
                "_doc": F.xxhash64(F.col(host), F.lit("\n"), F.col(text)),
                "_lines": F.transform(
                    "_lines",
                    lambda x: F.struct(
                        F.xxhash64(F.col(host), F.lit("\n"), normalised(x)).alias("line"), F.length(x).alias("chars")
                    ),
                ),
            }
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        )
        .drop("_words")
    )


def one_for_near_copies(profile: DataFrame) -> DataFrame:
    """`line` and `counted` for the shared lines of each document: itself, or what stands for all its near copies."""
    kin = F.when(2 * F.col("in_shared") >= F.col("all"), F.array_min("lines.line")).alias("kin")
    documents = profile.select("_doc", "all", "lines", kin)
    held = documents.where("kin is not null").select("kin", F.explode("lines").alias("x")).groupBy("kin", "x.line")
    held = cut_lineage(held.agg(F.count(F.lit(1)).alias("n"), F.max("x.chars").alias("chars")))
    sizes = held.where("line = kin").select("kin", F.col("n").alias("size"))  # all of a group hold this line
    common = held.join(sizes, "kin").where("2 * n > size").groupBy("kin").agg(F.sum("chars").alias("common"))
    near_copy = F.col("common") >= (1 - MIN_OWN_SHARE) * F.col("all")
    counted = F.when(near_copy, F.col("kin")).otherwise(F.col("_doc")).alias("counted")
    return documents.join(small(cut_lineage(common)), "kin", "left").select(F.explode("lines.line").alias("line"), counted).distinct()


def documents_with_frequent_lines(
    stats: DataFrame, max_documents: int, min_kept_share: float, near_copies_once: bool
) -> DataFrame:
    """`_doc`, its `frequent` lines, and whether it is `depleted`: keeps under `min_kept_share` of its characters without them."""
    distinct = stats.where(F.size("_lines") > 0).groupBy("_doc").agg(F.any_value("_lines").alias("_lines"))
    lines = distinct.select("_doc", F.explode("_lines").alias("x")).groupBy("_doc", "x.line")
    lines = lines.agg(F.sum("x.chars").alias("chars"))
    shared = lines.groupBy("line").count().where(F.col("count") > max_documents).select("line", F.lit(True).alias("shared"))
    shared_chars = F.when(F.col("shared"), F.col("chars"))
    profile = (
        lines.join(small(cut_lineage(shared)), "line", "left")
        .groupBy("_doc")
        .agg(
            F.sum("chars").alias("all"),
            F.sum(shared_chars).alias("in_shared"),
            F.collect_list(F.when(F.col("shared"), F.struct("line", "chars"))).alias("lines"),
        )
        .where("in_shared > 0")
    )
    if not near_copies_once:
        depleted = 1 - F.col("in_shared") / F.col("all") < min_kept_share
        return profile.select("_doc", F.col("lines.line").alias("frequent"), depleted.alias("depleted"))
    profile = cut_lineage(profile)
    counts = one_for_near_copies(profile).groupBy("line").count()
    frequent = cut_lineage(counts.where(F.col("count") > max_documents).select("line"))
    removed = profile.select("_doc", "all", F.explode("lines").alias("x")).select("_doc", "all", "x.*")
    removed = removed.join(small(frequent), "line", "left_semi").groupBy("_doc", "all")
    removed = removed.agg(F.sum("chars").alias("removed"), F.collect_list("line").alias("frequent"))
    return removed.select("_doc", "frequent", (1 - F.col("removed") / F.col("all") < min_kept_share).alias("depleted"))


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """The other columns of `docs` without the text, with the counts, `base_failed`, `depleted` and `kept`."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    others = [c for c in docs.columns if c not in (text, *names, "depleted", "kept", "_doc", "_lines")]
    stats = cut_lineage(document_statistics(docs, text, host).select(*others, *names, "_doc", "_lines"))
    found = documents_with_frequent_lines(stats, max_documents, min_kept_share, near_copies_once=False)
    depleted = cut_lineage(found.where("depleted").select("_doc", "depleted"))
    return (
        stats.drop("_lines")
        .join(small(depleted), "_doc", "left")
        .withColumn("depleted", F.coalesce("depleted", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("_doc")
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source", length: str | None = None) -> DataFrame:
    """The rows of `docs` that pass every rule, their text without frequent lines; `length` names a column that holds its length."""
    stats = cut_lineage(document_statistics(docs.select(text, host), text, host).select("_doc", "base_failed", "_lines"))
    found = documents_with_frequent_lines(stats, MAX_DOCUMENTS, MIN_KEPT_SHARE, near_copies_once=True)
    failed = stats.where("base_failed").select("_doc", F.lit(None).cast("array<long>").alias("frequent"), F.lit(True).alias("depleted"))
    changes = found.unionByName(failed).groupBy("_doc")
    changes = cut_lineage(changes.agg(F.max("depleted").alias("rejected"), F.first("frequent", ignorenulls=True).alias("frequent")))
    key = F.xxhash64(docs[host], F.lit("\n"), docs[text])
    joined = docs.join(small(changes), key == changes["_doc"], "left").where(~F.coalesce(changes["rejected"], F.lit(False)))
    frequent = changes["frequent"]
    own = F.filter(
        F.split(docs[text], "\n"),
        lambda x: ~F.array_contains(frequent, F.xxhash64(docs[host], F.lit("\n"), normalised(x))),
    )
    cleaned = F.when(frequent.isNull(), docs[text]).otherwise(F.array_join(own, "\n")).alias(text)
    kept = joined.select(*[cleaned if c == text else docs[c] for c in docs.columns], frequent.isNotNull().alias("_cleaned"))
    if length:
        new_length = F.when(F.col("_cleaned"), F.length(text)).otherwise(F.col(length))
        kept = kept.withColumn(length, new_length.cast(docs.schema[length].dataType))
    return kept.drop("_cleaned")
