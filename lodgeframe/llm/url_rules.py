"""Allow and block lists for web addresses.

A rule names a host and the beginning of a path; it covers the host's
subdomains. The keys that could match an address, every ending of its host with
every beginning of its path that is as long as some rule's, are tested in a
blocked Bloom filter of all rules. Only hits go on to an exact hash join, which
removes the false positives. Most addresses match nothing and never reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BITS_PER_KEY = 5


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next slash, question mark, hash sign or the end; A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, a hash sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    """The 64-bit block of the filter that holds all bits of a key."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit("bits"))
    out = F.lit(0).cast("long")
    for k in range(_BITS_PER_KEY):
        # shiftleft needs a constant distance, so the bit is looked up among the 64 powers of two.
        out = out.bitwiseOR(F.get(F.lit(_POWERS), F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int")))
    return out


_POWERS = [1 << k if k < 63 else -(1 << 63) for k in range(64)]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", filter_blocks: int = 1 << 14,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page, repeated rows included: page_id, host, path, rule, verdict.

    ``rules`` has the columns host, path and verdict (allow or block); hosts
    in lower case. The longest rule wins. An address that no rule fits gets a null rule and
    the verdict ``otherwise``: what is on no list passes. Null or relative
    addresses have an empty host and path. ``filter_blocks`` sets the fixed size
    of the filter; 16,384 blocks of 64 bits hold some 100,000 rules well,
    and beyond that only more false positives reach the join.
    """
    if otherwise not in ("allow", "block"):
        raise ValueError("otherwise must be allow or block")
    known = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    known = known.dropna()
    url = F.col(url_column)
    judged = pages.select(F.col(id_column).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))

    bits = known.select(_block(_key("rule_host", "rule_path"), filter_blocks).alias("id"),
                        _mask(_key("rule_host", "rule_path")).alias("mask")).groupBy("id").agg(F.bit_or("mask").alias("mask"))
    blocks = pages.sparkSession.range(filter_blocks).join(bits, "id", "left")
    bloom = blocks.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))))["mask"])
    lengths = known.agg(F.collect_set(F.length("rule_path")))

    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    keys = (judged.select("host", "path").distinct()
            .select("host", "path", F.explode(lengths.scalar()).alias("length")).filter(F.length("path") >= F.col("length"))
            .select("host", "path", F.explode(endings).alias("rule_host"), F.expr("substring(path, 1, length)").alias("rule_path")))
    key = _key("rule_host", "rule_path")
    possible = keys.filter(F.get(bloom.scalar(), _block(key, filter_blocks)).bitwiseAND(_mask(key)) == _mask(key))
    fits = possible.join(known, ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    longest = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule), F.length("rule_host"), "verdict", rule.alias("rule"))).alias("best"))
    return judged.join(longest, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def _key(host: str, path: str) -> Column:
    return F.concat_ws(" ", host, path)
