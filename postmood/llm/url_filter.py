"""Allow or block web addresses by rules and by a long list of addresses.

A short list of rules decides first. All other addresses are looked up in a
list that may be far larger than memory: a blocked Bloom filter of fixed size,
small enough to send to every executor, lets most addresses pass at once, and
only possible hits go on to an exact join with the list. The filter has no
misses and the join removes its false hits, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host, path, verdict): the rule holds for the host and its subdomains and for
# paths that start with the rule's path.
Rule = tuple[str, str, str]

# A block has 4 words of 64 bits, of which each address sets up to 6.
WORDS_PER_BLOCK = 4
BITS_PER_URL = 6
# 65,536 blocks are 2 MB of bits whatever the length of the list; with up to
# about 1.5 million listed addresses, fewer than 2 in 100 others pass as
# possible hits. A longer list stays exact and sends more rows to the join.
FILTER_BLOCKS = 65_536

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that lead to the same page.

    Drops the scheme, a leading ``www.``, the fragment, tracking parameters
    and slashes at the end of the path. Empty without ``://``.
    """
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&", "")
    page = F.concat(
        F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", "")
    )
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def _filter_bits(url: Column) -> list[Column]:
    """The bits that an address sets in each word of its block."""
    source = F.xxhash64(url, F.lit("bits"))
    places = [
        F.shiftrightunsigned(source, 8 * i).bitwiseAND(F.lit(64 * WORDS_PER_BLOCK - 1)).cast("int")
        for i in range(BITS_PER_URL)
    ]

    def bit_in(word: int, place: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)))
        return F.when(F.shiftright(place, 6) == word, bit).otherwise(F.lit(0).cast("bigint"))

    return [
        reduce(Column.bitwiseOR, [bit_in(word, place) for place in places])
        for word in range(WORDS_PER_BLOCK)
    ]


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_filter(listed: DataFrame, url: str = "url", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row per used block with the bits that the listed addresses set in it."""
    address = F.col(url)
    bits = [word.alias(f"word_{i}") for i, word in enumerate(_filter_bits(address))]
    return (
        listed.select(_block(address, blocks).alias("block"), *bits)
        .groupBy("block")
        .agg(*[F.bit_or(f"word_{i}").alias(f"filter_{i}") for i in range(WORDS_PER_BLOCK)])
    )


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (length, host length, rule, verdict), or NULL."""
    fits = [
        F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
            F.struct(
                F.lit(len(rule_host + rule_path)).alias("length"),
                F.lit(len(rule_host)).alias("host_length"),
                F.lit(rule_host + rule_path).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for rule_host, rule_path, verdict in rules
    ]
    return F.array_max(F.array(*fits))


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[Rule],
    key: str = "page_id",
    url: str = "url",
    blocks: int = FILTER_BLOCKS,
) -> DataFrame:
    """One row per page: ``key``, host, path, the rule that decided, and the verdict.

    ``listed`` holds addresses in a column named ``url``; they are compared in
    canonical form. A page that no rule fits is blocked when its address is
    listed and allowed otherwise. ``rules`` is a short list: it becomes part of
    the expression. Repeated pages give repeated rows; a NULL address or one
    without ``://`` has an empty host and path and is allowed; NULL, empty and
    repeated list entries change nothing.
    """
    addresses = (
        listed.select(canonical_url(F.col("url")).alias("address"))
        .where(F.col("address") != "")
        .distinct()
    )
    bits = [word.alias(f"word_{i}") for i, word in enumerate(_filter_bits(F.col("address")))]
    judged = pages.select(
        F.col(key),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        F.coalesce(canonical_url(F.col(url)), F.lit("")).alias("address"),
    ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules or [("", "none", "")]))
    found = reduce(
        lambda a, b: a & b,
        [F.col(f"word_{i}").bitwiseAND(F.col(f"filter_{i}")) == F.col(f"word_{i}") for i in range(WORDS_PER_BLOCK)],
    )
    # The filter has at most `blocks` rows of a few longs, so it can be broadcast.
    probed = (
        judged.withColumn("block", _block(F.col("address"), blocks))
        .select("*", *bits)
        .join(F.broadcast(bloom_filter(addresses, "address", blocks)), "block", "left")
        .withColumn("possible", F.col("fit").isNull() & F.coalesce(found, F.lit(False)))
    )
    columns = [key, "host", "path", "fit", "address"]
    passed = probed.where(~F.col("possible")).select(*columns, F.lit(False).alias("is_listed"))
    checked = (
        probed.where("possible")
        .select(*columns)
        .join(addresses.withColumn("is_listed", F.lit(True)), "address", "left")
        .select(*columns, F.coalesce("is_listed", F.lit(False)).alias("is_listed"))
    )
    by_list = F.when(F.col("is_listed"), "block").otherwise("allow")
    return passed.unionByName(checked).select(
        key,
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_list).alias("verdict"),
    )
