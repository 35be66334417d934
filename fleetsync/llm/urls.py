"""URL filter: host and path rules, then exact membership of hosts in a block list.

The block list is held as a cascade of Bloom filters. The first holds the listed hosts; the next
one the hosts of the corpus that the first lets through by mistake; the next the listed hosts that
this one wrongly matches, and so on until no mistake is left. The hosts of the whole corpus are
known when the cascade is built, so its answer for each of them is exact, and pages are judged by
bit tests, without a join. The list itself comes from what the hosts' pages contain. Everything here
is Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import stage, table

# (host, path, verdict); a rule's text is host + path.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# A host is listed if more than this percentage of its pages' characters are such symbols.
JUNK_SYMBOLS, MOST_JUNK = "#$%*", 1.5

BITS_PER_KEY, HASHES = 10, 7
# Every executor holds the filters: at 10 bits a key this many listed hosts take 125 MB. Longer lists
# are dealt into parts by hash, and pages are judged part by part.
PART_KEYS = 100_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``, or null. A rule covers subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def bit_places(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(size)) for i in range(HASHES)]


class FilterCascade:
    """Exact membership of a corpus's keys in a list, by alternating Bloom filters."""

    def __init__(self, keys: DataFrame):
        """``keys(key, listed)``: every key of the corpus once. Null keys are never listed."""
        self.filters: list[tuple[DataFrame, int]] = []
        keys = stage(keys.where("key is not null"), "url_keys")
        inside = True
        while True:
            held = keys.where(F.col("listed") == inside)
            count = held.count()
            if not count:
                break
            size = -(-count * BITS_PER_KEY // 64) * 64
            level = len(self.filters)
            self.filters.append((self._filter(held, level, size), size))
            # The next filter must tell apart what this one matches though it holds it not.
            keys = stage(keys.where((F.col("listed") == inside) | self._matches(F.col("key"), level)),
                         "url_keys")
            inside = not inside

    @staticmethod
    def _filter(held: DataFrame, level: int, size: int) -> DataFrame:
        """One row with the filter's bits as an array of longs."""
        bits = held.select(F.explode(F.array(*bit_places(F.col("key"), level, size))).alias("bit"))
        words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        every = held.sparkSession.range(size // 64).withColumnRenamed("id", "word")
        row = every.join(words, "word", "left").agg(F.array_sort(F.collect_list(
            F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("w"))
        return stage(row.select(F.col("w.bits").alias("words")), "url_filter")

    def _matches(self, key: Column, level: int) -> Column:
        words, size = self.filters[level]
        held = words.scalar()  # read once and sent to the executors as a constant
        found = F.lit(True)
        for bit in bit_places(key, level, size):
            word = F.element_at(held, (F.shiftright(bit, 6) + 1).cast("int"))
            found = found & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first filter that lacks it decides."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self._matches(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def with_membership(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: whether their ``key`` is listed in ``keys``, which holds every one."""
    keys = stage(keys, "url_list")
    n_parts = keys.where("listed").count() // PART_KEYS + 1
    part = F.pmod(F.xxhash64(F.lit("part"), "key"), F.lit(n_parts))
    found = [rows.where(part == i).withColumn(
        "listed", FilterCascade(keys.where(part == i)).contains(F.col("key"))) for i in range(n_parts)]
    return reduce(DataFrame.unionByName, found)


def junk_hosts(pages: DataFrame) -> DataFrame:
    """``key, listed`` of every host: whether junk symbols make up too much of all its pages."""
    size = F.length("html")
    junk = size - F.length(F.translate("html", JUNK_SYMBOLS, ""))
    return pages.groupBy(F.col("host").alias("key")).agg(
        F.coalesce(100 * F.sum(junk) > MOST_JUNK * F.sum(size), F.lit(False)).alias("listed"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    Where no rule fits, pages of listed hosts are blocked. A url that is null or has no ``://`` has an
    empty host and path; such pages count as one host. Repeated pages stay, each with the same
    verdict; a null page has no characters.
    """
    stored = table(spark, root, "pages").withColumn("host", url_host(F.col("url")))
    pages = stored.select("page_id", F.col("host").alias("key"), url_path(F.col("url")).alias("path"))
    judged = with_membership(pages, junk_hosts(stored))
    return judged.withColumn("found", longest_rule(F.col("key"), F.col("path"))).select(
        "page_id", F.col("key").alias("host"), "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
