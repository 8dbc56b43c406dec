"""URL verdicts from host and path rules, backed by a blocklist of domains held in a cascade of Bloom filters.

A Bloom filter answers "listed" for some hosts that are not.  The hosts of the
corpus are all known beforehand, so those false positives can be found and put
into a second filter; listed hosts that the second filter wrongly takes for
false positives go into a third, and so on until a level has no errors.  A host
then has the parity of the first level that does not hold it, which is exact for
every host of the corpus.  Pages are judged by arithmetic on their own host; the
page table is never joined or shuffled.

The filters take about two bytes for each listed host and reach the executors
with the query, so a list above `MAX_LISTED` hosts is joined instead.

Nulls: a null url, or one without `://`, has an empty host and path and is
allowed.  Equal urls get equal verdicts; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.session import cut_lineage

BITS_PER_KEY = 10
PROBES = 5
MAX_LISTED = 20_000_000


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def in_domain(host: Column, domain: str) -> Column:
    return (host == domain) | host.endswith("." + domain)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of the rules (`domain/path`) that the url falls under, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(in_domain(host, domain) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def probes(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + i)), F.lit(n_bits)) for i in range(PROBES)]


def bloom_filter(keys: DataFrame, level: int, n_bits: int) -> DataFrame:
    """One row: the filter's bits in an array of 64-bit words."""
    bit = keys.select(F.explode(F.array(*probes(F.col("key"), level, n_bits))).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    words = bit.select(F.expr("bit div 64").alias("word"), one.alias("bits"))
    blank = keys.sparkSession.range(n_bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    full = words.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return full.agg(F.transform(in_order, lambda x: x["bits"]).alias("bits"))


def held(key: Column, level: int, n_bits: int, bits: Column) -> Column:
    """Whether the filter says that it holds the key."""
    found = F.lit(True)
    for at in probes(key, level, n_bits):
        word = F.get(bits, F.floor(at / 64).cast("int"))
        found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
    return found


class BloomCascade:
    """Exact membership of a list, for every key of a known universe."""

    def __init__(self, universe: DataFrame) -> None:
        """`universe` has distinct `key` and boolean `listed`."""
        self.levels: list[tuple[int, DataFrame]] = []
        listed = True
        rest = cut_lineage(universe.select("key", "listed"))
        while n := rest.where(F.col("listed") == listed).count():
            level = len(self.levels)
            n_bits = 64 * -(-BITS_PER_KEY * n // 64)
            bits = cut_lineage(bloom_filter(rest.where(F.col("listed") == listed), level, n_bits))
            self.levels.append((n_bits, bits))
            # Still to tell apart: the keys just stored, and those of the other kind that seem to be stored too.
            stored = held(F.col("key"), level, n_bits, bits.scalar())
            rest = cut_lineage(rest.where((F.col("listed") == listed) | stored))
            listed = not listed
            if not rest.where(F.col("listed") == listed).limit(1).count():
                break

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level, (n_bits, bits) in reversed(list(enumerate(self.levels))):
            answer = F.when(held(key, level, n_bits, bits.scalar()), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def hosts_of_domains(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Distinct `key` of `hosts`, with `listed` true for those in or under one of the `domain`s."""
    labels = F.split("key", r"\.")
    suffix = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    under = hosts.select("key", F.explode(suffix).alias("domain")).join(domains, "domain", "left_semi")
    return hosts.join(under.select("key").distinct().withColumn("listed", F.lit(True)), "key", "left").select(
        "key", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def judge_urls(
    pages: DataFrame, allow: Iterable[str], block: Iterable[str], blocked_domains: DataFrame, url: str = "url"
) -> DataFrame:
    """Adds `host`, `path`, `rule` and `verdict`.

    The longest fitting rule decides; without one, a host in or under one of
    `blocked_domains` (column `domain`) is blocked and any other allowed.
    """
    allow, block = set(allow), set(block)
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule = matching_rule(F.col("host"), F.col("path"), allow | block)
    judged = judged.withColumn("rule", rule)
    hosts = pages.select(url_host(F.col(url)).alias("key")).distinct()
    universe = cut_lineage(hosts_of_domains(hosts, blocked_domains.select("domain").distinct()))
    if universe.where("listed").count() <= MAX_LISTED:
        listed = BloomCascade(universe).contains(F.col("host"))
    else:
        judged = judged.join(universe.select(F.col("key").alias("host"), F.col("listed").alias("_listed")), "host", "left")
        listed = F.col("_listed")
    by_rule = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block")
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(listed, "block").otherwise("allow"))).drop("_listed")
