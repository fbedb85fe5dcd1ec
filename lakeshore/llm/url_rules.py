"""Allowing and blocking URLs by rules on hosts and paths.

A rule names a host, which covers its subdomains, and the start of a path. The longest
rule that fits decides. A URL can only fit rules under the keys made of its host's
suffixes and its path's folders. Nearly all of those keys are in no rule, so a blocked
Bloom filter of the rules' keys turns them away, and only what passes is joined with the
rules themselves, which removes its false positives.

The filter is a table of 64-bit blocks: a key belongs to one block and sets a few bits in
it. Its size is fixed, so it can be broadcast however long the list of rules is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks in the filter: 16 bytes each, 4 MB at most. About two rules a block keep false
# positives near 3 in 1000; a longer list gets more of them, and stays right.
BLOCKS = 1 << 18
_BITS = 4  # that a key sets in its block


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _hash(key: Column) -> Column:
    return F.xxhash64(key)


def _block(key: Column) -> Column:
    return F.pmod(_hash(key), F.lit(BLOCKS))


def _mask(key: Column) -> Column:
    """The bits of a key in its block."""
    bits = F.lit(0).cast("bigint")
    for i in range(_BITS):
        place = F.shiftrightunsigned(_hash(key), 64 - 6 * (i + 1)).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def _keys(host: Column, path: Column, depths: list[tuple[int, int]]) -> Column:
    """The last labels of the host with the first folders of the path, as many of each as
    some rule has; and the whole host without a folder, which every URL has."""
    labels, folders = F.size(F.split(host, r"\.")), F.char_length(path) - F.char_length(F.replace(path, F.lit("/")))

    def key(depth: Column) -> Column:
        begin = F.when(depth["folders"] == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), depth["folders"]), F.lit("/")))
        return F.concat(F.call_function("substring_index", host, F.lit("."), -depth["labels"]), F.lit("\n"), begin)

    pairs = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("folders")) for n, m in depths])
    known = F.filter(pairs, lambda d: (d["labels"] <= labels) & (d["folders"] <= folders))
    return F.array_union(F.array(F.concat(host, F.lit("\n"))), F.transform(known, key))


def judge_urls(
    pages: DataFrame, rules: DataFrame, page: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    longest rule that fits, else null) and ``verdict`` (that rule's, else ``otherwise``).

    ``rules`` has ``host``, ``path`` and ``verdict``. Of equally long rules the one with the
    longer host decides, and of equal ones ``block``. URLs that are null or have no ``://``
    fit no rule. Other columns are not read.
    """
    # One row for each pair of depths, however many rules have it.
    folder = _folder(F.col("path"))
    depths = rules.where("host is not null and path is not null").select(
        F.size(F.split("host", r"\.")), F.char_length(folder) - F.char_length(F.replace(folder, F.lit("/")))
    ).distinct().collect()
    rules = rules.select(
        F.concat("host", F.lit("\n"), _folder(F.col("path"))).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("depth"), F.col("verdict").alias("verdict"),
            F.concat("host", "path").alias("rule"), F.col("path").alias("begin"),
        ).alias("found"),
    )
    blocks = rules.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    pages = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(page).alias("page_id"),
        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
    )
    keys = pages.select("*", F.explode(_keys(F.col("host"), F.col("path"), sorted(map(tuple, depths)) or [(1, 0)])).alias("key"))
    keys = keys.withColumn("block", _block(F.col("key"))).join(F.broadcast(blocks), "block", "left")
    passed = F.coalesce(F.col("bits").bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key")), F.lit(False))
    # The key without labels or folders is kept for each URL, so that none gets lost.
    first = F.col("key") == F.concat("host", F.lit("\n"))
    hits = keys.where(passed | first).drop("block", "bits").join(rules, "key", "left")
    fits = F.when((F.col("host") != "") & F.startswith("path", F.col("found.begin")), F.col("found"))
    best = hits.groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("best"))
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
