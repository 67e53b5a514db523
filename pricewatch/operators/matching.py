"""Match shop page titles to catalog products, and compare stored offers by product.

Page titles often add a colour or other detail after a comma, so a title belongs to the
longest catalog name that equals it or its text before one of its commas. Every such text
is a candidate key of an equi-join; nothing is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import clean_price, clean_text, parse_amount, parse_iso_date
from pricewatch.operators.feed import drop_copies
from pricewatch.operators.normalize import PAGE_SOURCES, rounded_price, typed_offers

SPREAD = 16
NO_TITLE = "N/A"


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "left") -> DataFrame:
    """Join ``lookup``, which has one row per ``key``, so that a frequent key does not end in one task.

    Each lookup row is repeated ``SPREAD`` times and ``row_id`` decides which copy a row
    meets. As both sides are shuffled for this join alone, adaptive execution can split
    what is still too large, or broadcast a small lookup.
    """
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(SPREAD)).cast("int"))
    return spread.join(copies, [key, "_part"], how).drop("_part")


def catalog_names(catalog: DataFrame) -> DataFrame:
    """The distinct clean product names of the catalog, as ``name``."""
    return catalog.select(clean_text("product").alias("name")).where("name != ''").distinct()


def page_titles(raw: DataFrame) -> DataFrame:
    """``title, n_offers, last_run_date``: the distinct clean titles of shop pages that have one."""
    pages = raw.where(F.col("source_order").isin(*PAGE_SOURCES)).withColumn("title", clean_text("product"))
    return (
        drop_copies(pages.where((F.col("title") != "") & (F.col("title") != NO_TITLE)), "offer_id", "title", "run_date")
        .groupBy("title")
        .agg(F.count("*").alias("n_offers"), F.max("run_date").alias("last_run_date"))
    )


def match_titles(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``product``, the longest of ``names`` that equals the title or its text before a comma, else null."""
    parts = F.split("title", ",", -1)
    heads = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.btrim(F.array_join(F.slice(parts, 1, n), ",")))
    keys = titles.select("title", F.explode(F.array_distinct(heads)).alias("name"))
    found = join_lookup(keys, names, "name", "title", "inner").groupBy("title").agg(
        F.max_by("name", F.length("name")).alias("product"))
    return titles.join(found, "title", "left")


def with_product(offers: DataFrame, matched: DataFrame) -> DataFrame:
    """Replace each stored offer's ``product`` by the catalog product it is for, null if unknown.

    Shop offers get what their title was matched to (``matched`` has ``title, product``),
    all others their clean text.
    """
    title = clean_text("product")
    on_page = F.coalesce(F.col("source_order").isin(*PAGE_SOURCES), F.lit(False))
    titled = offers.withColumn("title", F.when(on_page, title)).withColumn("named", F.when(~on_page & (title != ""), title))
    known = matched.where("product is not null").select("title", F.col("product").alias("found"))
    return join_lookup(titled.drop("product"), known, "title", "offer_id").withColumn(
        "product", F.coalesce("named", "found")).drop("title", "named", "found")


def comparable_offers(raw: DataFrame, matched: DataFrame) -> DataFrame:
    """``offer_id, product, obs_date, seller, price``: stored offers with all of these.

    Shop prices are read in English or German format, all others by the generic cleaner.
    """
    on_page = F.col("source_order").isin(*PAGE_SOURCES)
    price = F.when(on_page, parse_amount("price_text")).otherwise(rounded_price(clean_price("price_text")))
    typed = raw.withColumn("price", price).withColumn("obs_date", parse_iso_date("date_text"))
    usable = typed.where("price is not null and obs_date is not null and seller is not null and product is not null")
    offers = drop_copies(usable, "offer_id", "product", "source_order", "obs_date", "seller", "price")
    return with_product(offers, matched).where("product is not null").select("offer_id", "product", "obs_date", "seller", "price")


def misread_prices(raw: DataFrame, matched: DataFrame) -> DataFrame:
    """Stored offers whose price, as read, is about 100 or 1,000 times above or below the product's median.

    Generic reading takes ``12,99 €`` for 1299. ``times_off`` is the power of ten and
    ``likely_price`` the price without it. The median covers all offers of the product,
    misread ones included; it is an exact aggregate over distinct prices, combined before
    the shuffle.
    """
    typed = typed_offers(raw).where("price > 0 and obs_date is not null")
    priced = drop_copies(typed, "offer_id", "product", "source_order", "price", "price_text")
    offers = with_product(priced, matched).where("product is not null")
    medians = offers.groupBy("product").agg(F.median("price").alias("median_price"))
    power = F.floor(F.log10(F.col("price") / F.col("median_price")) + 0.5).cast("int")
    times = F.coalesce(*[F.when(power == k, F.lit(t)) for k, t in ((-3, 0.001), (-2, 0.01), (2, 100.0), (3, 1000.0))])
    compared = join_lookup(offers, medians, "product", "offer_id", "inner").withColumn("times_off", times)
    return compared.where("times_off is not null").select(
        "offer_id", "product", "price_text", "price", "median_price", "times_off",
        (F.col("price") / F.col("times_off")).alias("likely_price"))
