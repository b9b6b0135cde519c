"""Verdicts on URLs from a list of rules of any length.

A rule names a host with all its subdomains and the start of a path.  A
blocked Bloom filter over the rules' canonical keys, one 64-bit word per key,
passes the few (host, path) prefixes of a URL that may be listed; an exact
hash join with the rules removes the filter's false hits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.llm.bits import long_table

#: Most 64-bit words of the filter (128 KB).  With very many rules more false hits reach the join.
MOST_WORDS = 1 << 14
BITS_PER_RULE = 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _word(host: Column, path: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(words))


def _mask(host: Column, path: Column) -> Column:
    """Four bits of a word, from a second hash."""
    code = F.xxhash64(path, host, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages, replacing columns so named.

    ``rules`` has ``rule``, written host/path, and ``verdict``.  A rule fits its
    host and all subdomains where the URL's path starts with the rule's path;
    the longest fitting rule decides, and among equal rules the verdict that
    sorts last.  Without one, ``rule`` is null and the verdict ``default``.  A
    null URL, or one without ``://``, has an empty host and path and fits no
    rule.  Repeated rows stay; each distinct URL is judged once.
    """
    listed = (
        rules.where("instr(rule, '/') > 1")
        .select(
            "rule", "verdict", F.substring_index("rule", "/", 1).alias("host"),
            F.expr("substring(rule, instr(rule, '/'))").alias("path"),
        )
    )
    about = listed.agg(F.count("*").alias("n"), F.array_sort(F.collect_set(F.length("path"))).alias("lengths")).first()
    words = 1
    while words * 64 < about.n * BITS_PER_RULE and words < MOST_WORDS:
        words *= 2
    table = np.zeros(words, np.int64)
    for at, bits in (
        listed.groupBy(_word(F.col("host"), F.col("path"), words).alias("at"))
        .agg(F.bit_or(_mask(F.col("host"), F.col("path"))))
        .toLocalIterator()
    ):
        table[at] = bits
    bloom = long_table(table)

    def maybe_listed(key: Column) -> Column:
        mask = _mask(key["host"], key["path"])
        word = F.element_at(bloom, (_word(key["host"], key["path"], words) + 1).cast("int"))
        return word.bitwiseAND(mask) == mask

    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*map(F.lit, about.lengths)) if about.lengths else F.array().cast("array<int>")
    paths = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    keys = F.flatten(
        F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path"))))
    )
    seen = pages.select(F.col(url).alias("seen")).where("seen IS NOT NULL").distinct()
    hits = (
        seen.select("seen", url_host(F.col("seen")).alias("host"), url_path(F.col("seen")).alias("path"))
        .select("seen", F.explode(F.filter(keys, maybe_listed)).alias("key"))
        .select("seen", "key.host", "key.path")
    )
    fits = F.max(F.struct(F.length("rule").alias("n"), F.length("host"), "verdict", "rule")).alias("best")
    judged = hits.join(listed, ["host", "path"]).groupBy("seen").agg(fits)
    names = {"host", "path", "rule", "verdict"}
    left = pages.withColumn("seen_url", F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in names]
    return left.join(judged, F.col("seen_url") == F.col("seen"), "left").select(
        *kept,
        url_host(F.col("seen_url")).alias("host"),
        url_path(F.col("seen_url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


#: Rules applied to the crawled pages.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def judged_pages(spark, folder: str) -> DataFrame:
    """Whether each crawled page may be used, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
