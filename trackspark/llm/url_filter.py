"""URL verdicts from host and path rules and a host block list, by a cascade of Bloom filters.

A Bloom filter never misses a listed key but passes some others. A cascade repairs that: the second filter holds
those others, found by testing every key the corpus has; the third holds the listed keys that the second passes by
mistake, and so on until no mistakes are left. Membership is then exact for every key of the corpus, and each
URL is judged where it is read, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.text_arrays import mix
from trackspark.session import work_dir

#: Bits for each key, and hash functions, of one filter.
BITS_PER_KEY = 10
PROBES = 7
#: More listed keys than this (some megabytes of filters) are looked up by a join instead.
CASCADE_KEYS = 2_000_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and the paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass
class Cascade:
    """Bit arrays by level. A key is listed if the first level that lacks it is an odd one (from 0)."""

    levels: list[np.ndarray] = field(default_factory=list)

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], np.int64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which 64-bit keys are listed."""
        out, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            inside = passes(bits, keys[open_], level)
            out[open_[~inside]] = level % 2 == 1
            open_ = open_[inside]
        out[open_] = len(self.levels) % 2 == 1
        return out


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of each key in a filter of ``size`` bits, a row for each probe."""
    first = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(2 * level + 1))
    step = mix(first) | np.uint64(1)
    return np.stack([(first + np.uint64(k) * step) % np.uint64(size) for k in range(PROBES)])


def passes(bits: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    at = places(keys, level, 8 * len(bits))
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def build_cascade(universe: DataFrame) -> Cascade:
    """The cascade that tells listed keys of ``universe`` (key long, listed boolean; distinct keys) from the others.

    Only the keys that a level takes in reach the driver: the listed ones, at most ``CASCADE_KEYS``, and
    the ever fewer mistakes after them, whose size is checked the same way.
    """
    cascade = Cascade()
    while True:
        level = len(cascade.levels)
        levels = list(cascade.levels)

        @F.pandas_udf("boolean")
        def taken(keys: pd.Series) -> pd.Series:
            keys = keys.to_numpy()
            inside = np.ones(len(keys), bool)
            for k, bits in enumerate(levels):
                inside &= passes(bits, keys, k)
            return pd.Series(inside)

        wanted = universe.where(F.col("listed") if level % 2 == 0 else ~F.col("listed"))
        found = (wanted.where(taken("key")) if level else wanted).select("key").limit(CASCADE_KEYS + 1).toPandas()["key"].to_numpy(np.int64)
        if len(found) > CASCADE_KEYS:
            raise ValueError("more keys than a cascade is meant for")
        if not len(found):
            return cascade
        # Mistakes among many keys would fill small filters again and again, so each has some room.
        bits = np.zeros(max(64, -(-len(found) * BITS_PER_KEY // 8)), np.uint8)
        at = places(found, level, 8 * len(bits)).ravel()
        np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        cascade.levels.append(bits)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end, with A-Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), capitals, capitals.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_keys(rules: list[Rule]) -> Column:
    """All rule keys that could fit a URL, the longest first: each domain above the host with each path prefix."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sizes = sorted({len(x.path) for x in rules}, reverse=True)
    fits = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes))
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(F.array_compact(fits), lambda path: F.concat(domain, path))))
    return F.array_sort(F.array_distinct(keys), lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule and verdict (allow or block).

    The longest rule that fits decides; ``rule`` is its host and path. URLs that no rule fits are blocked if
    their host is in ``blocked_hosts`` (host), else allowed. A null URL, or one without ``://``, has an empty
    host and path, fits no rule and is allowed.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    named = urls.withColumn("keys", _rule_keys(rules) if rules else F.array().cast("array<string>"))
    # A host's own key ends in a line feed, which no rule has.
    host_key = F.xxhash64(F.concat("host", F.lit("\n")))
    listed = blocked_hosts.select(host_key.alias("key"), F.lit("host").alias("kind"))
    for verdict in ("block", "allow"):
        keys = [(x.key,) for x in rules if x.verdict == verdict]
        listed = listed.union(spark.createDataFrame(keys, "rule string").select(F.xxhash64("rule"), F.lit(verdict)))
    seen = named.select(F.explode(F.transform("keys", lambda x: F.xxhash64(x))).alias("key")).union(urls.select(host_key)).distinct()

    path = work_dir(spark, "url-filter")
    kinds = listed.groupBy("key").agg(*(F.max(F.col("kind") == x).alias(x) for x in ("host", "block", "allow")))
    seen.join(kinds, "key", "left").na.fill(False).write.parquet(path)
    universe = spark.read.parquet(path)
    if universe.where("host").count() > CASCADE_KEYS:
        known = universe.where("host").select(F.col("key").alias("host_key"), F.lit(True).alias("blocked"))
        named = named.withColumn("host_key", host_key).join(known, "host_key", "left").na.fill(False, ["blocked"])
        cascades = {}
    else:
        named = named.withColumn("host_key", host_key).withColumn("blocked", F.lit(False))
        cascades = {"host": build_cascade(universe.select("key", F.col("host").alias("listed")))}
    for verdict in ("block", "allow"):
        cascades[verdict] = build_cascade(universe.select("key", F.col(verdict).alias("listed")))

    @F.pandas_udf("rule string, verdict string")
    def judge(keys: pd.Series, hashes: pd.Series, host: pd.Series, blocked: pd.Series) -> pd.DataFrame:
        sizes = [len(x) for x in hashes]
        flat = np.concatenate([*hashes, np.zeros(0, np.int64)]).astype(np.int64)
        block, allow = cascades["block"].contains(flat), cascades["allow"].contains(flat)
        bad = cascades["host"].contains(host.to_numpy()) if "host" in cascades else blocked.to_numpy()
        out, start = [], 0
        for own, n, is_bad in zip(keys, sizes, bad):
            hit = np.flatnonzero((block | allow)[start : start + n])
            if len(hit):
                out.append((own[hit[0]], "block" if block[start + hit[0]] else "allow"))
            else:
                out.append((None, "block" if is_bad else "allow"))
            start += n
        return pd.DataFrame(out, columns=["rule", "verdict"])

    hashes = F.transform("keys", lambda x: F.xxhash64(x))
    return named.withColumn("judged", judge("keys", hashes, "host_key", "blocked")).select("page_id", "host", "path", "judged.*")


def hosts_with_terms(pages: DataFrame, terms: list[str]) -> DataFrame:
    """The distinct hosts of ``pages`` that have one of ``terms`` as a whole part of their name."""
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*map(F.lit, terms))))
