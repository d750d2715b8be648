"""URL verdicts: path rules first, then a Bloom filter cascade over hosts.

The cascade answers exactly whether a host is listed, for every host of the corpus, without
a join. Its first level is a Bloom filter of the listed hosts. The next encodes the other
hosts that pass it by mistake, the one after it the listed hosts that pass both, and so on,
until no mistake is left. A level is an array of 64-bit words, read through a scalar
subquery. All of it is built-in Spark functions.

A level needs about ten bits for each host it encodes. Lists beyond ``MAX_LISTED`` hosts
are held against the corpus by a join instead, with the same result.

A null url, or one without ``://``, has an empty host and path; no rule fits it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.session import checkpoint_root

#: verdict, host, start of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: A host is listed if a part of its name is one of these words.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
MAX_LISTED = 2_000_000
PROBES = 4


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-cased host, and the path up to ``?`` or ``#``."""
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, text.substr(at + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """struct<rule, verdict> of the longest rule for the host, or a domain above it, and the path; else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _bits(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + i)), F.lit(words * 64)) for i in range(PROBES)]


def bloom_level(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row with the filter's words; ``keys`` has one column, key."""
    spark = keys.sparkSession
    set_bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, words))).alias("bit"))
    word = set_bits.groupBy((F.col("bit") / 64).cast("long").alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word")
    )
    every = spark.range(words).join(word, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    return every.agg(F.expr("transform(array_sort(collect_list(struct(id, word))), x -> x.word)").alias("words")).checkpoint()


class Cascade:
    """Levels of Bloom filters over the listed keys and, in turn, the mistakes of the level before."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        checkpoint_root(listed.sparkSession)
        self.levels: list[tuple[DataFrame, int]] = []
        inside = listed.select("key").dropna().distinct().checkpoint()
        outside = universe.select("key").dropna().distinct().join(inside, "key", "left_anti").checkpoint()
        while n := inside.count():
            words = max(1, -(-n * 10 // 64))
            self.levels.append((bloom_level(inside, len(self.levels), words), words))
            inside, outside = outside.filter(self._passes(F.col("key"), len(self.levels) - 1)).checkpoint(), inside

    def _passes(self, key: Column, level: int) -> Column:
        table, words = self.levels[level]
        filter_words = table.scalar()
        hits = [F.getbit(F.get(filter_words, (b / 64).cast("int")), (b % 64).cast("int")) == 1 for b in _bits(key, level, words)]
        return reduce(Column.__and__, hits)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level that it fails tells."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            out = F.when(self._passes(key, level), out).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(out, F.lit(False))


def judge_urls(pages: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of ``pages`` (page_id, url).

    ``listed`` has the hosts to block in a column key; by default, the corpus's hosts with one
    of ``LISTED_WORDS`` in their name. A matching rule goes before the list.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    universe = rows.select(F.col("host").alias("key")).distinct()
    if listed is None:
        listed = universe.filter(F.arrays_overlap(F.split("key", r"[.-]"), F.array(*map(F.lit, LISTED_WORDS))))
    if listed.count() <= MAX_LISTED:
        rows = rows.withColumn("listed", Cascade(listed, universe).contains(F.col("host")))
    else:
        marked = listed.select(F.col("key").alias("host"), F.lit(True).alias("listed")).distinct()
        rows = rows.join(marked, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path")))
    verdict = F.coalesce("match.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))
