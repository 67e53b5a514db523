"""Judge page URLs by host and path rules, and by a list of blocked URLs.

The listed URLs, made canonical, are folded into a blocked Bloom filter: each URL
sets eight bits within one 256-bit block. The number of blocks follows the list's length
up to a fixed bound, so the filter can always be broadcast, and only URLs that it may hold
reach the shuffle of the exact join with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.sources.workdir import new_work_dir

MOST_BLOCKS = 1 << 20  # 40 MB with their numbers
URLS_A_BLOCK = 16
WORDS = 4  # 64-bit words in a block, two bits of each set by one URL
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRACKING = "^(utm_[a-z]+|fbclid|gclid)="
UNRESERVED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-._~"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def without_needless_escapes(url: Column) -> Column:
    """``%61`` is the letter ``a``, while ``%2F`` is no slash that divides a path; escapes that stay are in capitals."""
    letters = F.create_map(*[F.lit(x) for c in UNRESERVED for x in (f"{ord(c):02X}", c)])
    pieces = F.split(url, "%")

    def read(piece: Column) -> Column:
        code = F.upper(F.substring(piece, 1, 2))
        return F.concat(F.coalesce(F.try_element_at(letters, code), F.concat(F.lit("%"), code)), piece.substr(F.lit(3), F.length(piece)))

    rest = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), read)
    return F.when(url.contains("%"), F.concat(pieces[0], F.array_join(rest, ""))).otherwise(url)


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that lead to the same page.

    Scheme and its usual port, leading ``www.``, closing slash, fragment, needless escapes
    and tracking parameters are dropped, and the other parameters are sorted. Null if there
    is no host.
    """
    url = F.regexp_replace(without_needless_escapes(url), r"(?i)^(http://[^/?#]*):80(?=[/?#]|$)|^(https://[^/?#]*):443(?=[/?#]|$)", "$1$2")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat_ws("?", page, F.when(F.size(kept) > 0, F.concat_ws("&", kept))))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule (host and path prefix) that fits a URL on the rule's host or below it, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        below = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(below & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _masks(url: Column) -> list[Column]:
    bits = F.xxhash64(url, F.lit("bits"))

    def bit(i: int) -> Column:
        place = F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(WORDS)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The non-empty blocks of the filter over column ``canonical``: ``block, w0..w3``."""
    words = [m.alias(f"m{i}") for i, m in enumerate(_masks(F.col("canonical")))]
    return (
        listed.select(_block(F.col("canonical"), blocks).alias("block"), *words)
        .groupBy("block")
        .agg(*[F.bit_or(f"m{i}").alias(f"w{i}") for i in range(WORDS)])
    )


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id",
               url_col: str = "url", blocks: int | None = None) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict, listed``.

    ``listed`` has the blocked URLs in its column ``url``. A rule's verdict comes
    first; without a rule a listed URL is blocked and any other allowed. A null URL or
    one without ``://`` has an empty host and path and is allowed. Repeated rows are
    judged row by row; nulls and repeats in the list change nothing; other columns are
    ignored; an empty list blocks nothing and an empty table gives an empty result.
    """
    url = F.col(url_col)
    pages = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"),
                         canonical_url(url).alias("canonical"))
    # Stored, so that the exact join can be split where many pages have one listed URL.
    path = new_work_dir(pages.sparkSession, "listed-urls")
    listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct().write.parquet(path)
    listed = pages.sparkSession.read.schema("canonical string").parquet(path)
    blocks = blocks or min(MOST_BLOCKS, listed.count() // URLS_A_BLOCK + 1)
    held = [F.col(f"w{i}").bitwiseAND(m) == m for i, m in enumerate(_masks(F.col("canonical")))]
    tested = (
        pages.withColumn("block", _block(F.col("canonical"), blocks))
        .join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
        .withColumn("possible", F.coalesce(held[0] & held[1] & held[2] & held[3], F.lit(False)))
        .select(*pages.columns, "possible")
    )
    hits = tested.where("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = hits.unionByName(tested.where("not possible").withColumn("listed", F.lit(False)))
    rule, is_listed = matching_rule(F.col("host"), F.col("path"), rules), F.coalesce("listed", F.lit(False))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
        is_listed.alias("listed"),
    )
