"""Collection: catalog and URL lists plus landed responses to raw offers.

The flow of one collection run, re-expressed as table operators:

1. requests: one comparison-site search per usable catalog entry and one page
   fetch per listing URL;
2. every landed attempt is reduced right after the scan to a few fields: its
   failure reason, its search price (JSON read JVM-side with
   ``try_parse_json`` and variant getters) or its page fields (the one Python
   stage, a ``mapInPandas`` page reader);
3. per ``(site, request_key, fetch_date)`` the latest attempt counts; it is
   chosen among those narrow rows, so no page or JSON body is ever shuffled;
4. an equi-join pairs requests with the counting attempts of each run date;
   unusable ones go to a quarantine with their reason, and a run never aborts
   on one response;
5. offers from the two shops and the catalog are unioned and numbered 1..N per
   run without a single-task window.

``attach_responses`` keeps the bodies for callers that want the paired raw
responses themselves.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewatch import OWN_SELLER
from pricewatch.functions import html as page_html
from pricewatch.functions import parse_price_de, repr_double
from pricewatch.functions.html import FieldRule
from pricewatch.operators.numbering import number_rows, seq_bucket

# Executors receive the page reader by value, so the Python stage does not
# depend on the package being installed on every worker.
cloudpickle.register_pickle_by_value(page_html)

SEARCH_SITE = "search"
SHOP_SITES = ("shop_a", "shop_b")
SEARCH_DOMAIN = "pricefinder.example"
SEARCH_SELLER = "Preisportal marketplace"
SHOP_B_SELLER = "Market B"
SOURCE_ORDER = {"shop_a": 0, "shop_b": 1, "catalog": 2}

RESPONSE_KEY = ["site", "request_key"]
LANDED_KEY = ["site", "request_key", "fetch_date"]
MOST_BROADCAST = 1_000_000  # ids

# Page fields per shop: (product rule, seller rule or fixed label, price rule).
SHOP_A_RULES = (
    FieldRule("span", elem_id="productTitle", join="pieces", default="N/A"),
    FieldRule("a", elem_id="sellerProfileTriggerId", join="pieces", default="N/A"),
    FieldRule("span", classes=("aok-offscreen",), join="pieces", default="Sold Out"),
)
SHOP_B_RULES = (
    FieldRule("h1", classes=("x-item-title__mainTitle",), join="whole", default="N/A"),
    SHOP_B_SELLER,
    FieldRule("span", inside=FieldRule("div", classes=("x-price-primary",)), join="whole", default="Sold Out"),
)
SHOP_B_BOLD_SELLER = FieldRule(
    "span", classes=("ux-textspans", "ux-textspans--BOLD"), join="whole", default=SHOP_B_SELLER
)


# --- inputs ------------------------------------------------------------------


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog entries with a name, a listing URL and a usable (non-NaN) own price."""
    usable = (
        F.col("product").isNotNull()
        & F.col("listing_url").isNotNull()
        & F.col("own_price").isNotNull()
        & ~F.isnan("own_price")
    )
    return catalog.where(usable).select("input_seq", "product", "listing_url", "own_price")


def listing_url_list(urls: DataFrame) -> DataFrame:
    """The URLs to fetch on the two shops; repeated, empty and null URLs stay."""
    return urls.where(F.col("site").isin(*SHOP_SITES)).select("input_seq", "site", "url")


def search_requests(clean: DataFrame, domain: str = SEARCH_DOMAIN) -> DataFrame:
    """One comparison-site search per catalog entry; the query is the request key."""
    return clean.select(
        "input_seq",
        "product",
        F.concat(F.lit(f"site:{domain} "), F.col("product")).alias("request_key"),
        F.lit("google").alias("engine"),
        F.lit("de").alias("language"),
        F.lit("de").alias("country"),
    )


def requests(catalog: DataFrame, urls: DataFrame, domain: str = SEARCH_DOMAIN) -> DataFrame:
    """All requests of a run: searches (with product and own price) and page fetches."""
    clean = clean_catalog(catalog)
    searches = clean.select(
        F.lit(SEARCH_SITE).alias("site"),
        "input_seq",
        F.concat(F.lit(f"site:{domain} "), F.col("product")).alias("request_key"),
        "product",
        "own_price",
    )
    pages = listing_url_list(urls).select("site", "input_seq", F.col("url").alias("request_key"))
    return searches.unionByName(pages, allowMissingColumns=True)


# --- responses -----------------------------------------------------------------


def latest_responses(responses: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Per ``(site, request_key, fetch_date)`` the latest attempt (ties: highest id), body included.

    The few attempts that a later one replaces are found among narrow rows and taken out of
    the scan. Up to ``most_broadcast`` of their ids are broadcast, so bodies are neither
    sorted nor shuffled; only beyond that does the join shuffle.
    """
    later_first = W.partitionBy(*LANDED_KEY).orderBy(F.desc("fetched_at"), F.desc("response_id"))
    replaced = responses.select(*LANDED_KEY, "fetched_at", "response_id").withColumn("n", F.row_number().over(later_first))
    replaced = replaced.where("n > 1").select("response_id")
    if replaced.limit(most_broadcast + 1).count() <= most_broadcast:
        replaced = F.broadcast(replaced)
    return responses.join(replaced, "response_id", "left_anti").select(
        *LANDED_KEY, "response_id", "status", "body", "error")


def attach_responses(reqs: DataFrame, latest: DataFrame) -> DataFrame:
    """Pair every request with the counting response of each run date for its key."""
    return reqs.join(latest, ["site", "request_key"]).withColumnRenamed("fetch_date", "run_date")


def is_json_object(body) -> Column:
    """True when ``body`` is valid JSON whose top level is an object.

    The parser stops after a complete value, so the body is read as the first of two array
    elements: text after the object then breaks the array or adds to it. Objects that
    repeat a key are valid where ``spark.sql.variant.allowDuplicateKeys`` is set, as it is
    by :func:`pricewatch.session.get_session`.
    """
    b = F.col(body) if isinstance(body, str) else body
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit(",0]"))), "$", "array<variant>")
    kind = F.schema_of_variant(F.get(pair, 0))
    return F.coalesce((F.size(pair) == 2) & kind.startswith("OBJECT"), F.lit(False))


def failure_reason() -> Column:
    """Why an attached response cannot be used, or null when it can.

    ``transport``: no status or no body. Searches also need status 200
    (``http_status``) and a JSON object body (``bad_json``). A page with any
    status and a body is usable; an error page just yields default fields.
    """
    search = F.col("site") == F.lit(SEARCH_SITE)
    return (
        F.when(F.col("status").isNull() | F.col("body").isNull(), "transport")
        .when(search & (F.col("status") != 200), "http_status")
        .when(search & ~is_json_object("body"), "bad_json")
    )


# --- search results -----------------------------------------------------------


def _text_field(elem: Column, key: str) -> Column:
    value = F.try_variant_get(elem, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(elem, f"$.{key}", "string")).otherwise(
        F.lit("")
    )


def first_search_price(search_rows: DataFrame, domain: str = SEARCH_DOMAIN) -> DataFrame:
    """Price of the first result that links to ``domain`` and shows a euro sign.

    The first qualifying result decides even when its snippet has no German
    amount (then the price is null). A missing or non-list result list, and
    missing or non-text link or snippet values, count as empty.
    """
    results = F.coalesce(
        F.try_variant_get(F.try_parse_json("body"), "$.organic_results", "array<variant>"),
        F.array().cast("array<variant>"),
    )
    qualifying = F.filter(
        results,
        lambda e: _text_field(e, "link").contains(domain) & _text_field(e, "snippet").contains("€"),
    )
    first = F.get(qualifying, 0)
    snippet = F.when(first.isNotNull(), _text_field(first, "snippet"))
    return search_rows.withColumn("price", parse_price_de(snippet))


def catalog_offers(priced: DataFrame, own: str = OWN_SELLER, market_seller: str = SEARCH_SELLER) -> DataFrame:
    """Per searched catalog entry: the comparison-site row if priced, then always ours."""
    rows = F.array(
        F.struct(F.lit(0).alias("row_order"), F.lit(market_seller).alias("seller"), F.col("price").alias("price")),
        F.struct(F.lit(1).alias("row_order"), F.lit(own).alias("seller"), F.col("own_price").alias("price")),
    )
    return (
        priced.select("run_date", "input_seq", "product", F.inline(rows))
        .where((F.col("row_order") == 1) | F.col("price").isNotNull())
        .select(
            "run_date",
            "input_seq",
            F.col("row_order").cast("int").alias("row_order"),
            "product",
            "seller",
            F.col("price").cast("double").alias("price"),
            F.lit(SOURCE_ORDER["catalog"]).alias("source_order"),
        )
    )


# --- pages ---------------------------------------------------------------------


def _page_reader(rules, keys):
    product_rule, seller_rule, price_rule = rules
    fixed_seller = seller_rule if isinstance(seller_rule, str) else None
    parse_rules = [product_rule, price_rule] + ([] if fixed_seller is not None else [seller_rule])
    nothing = [None] * len(parse_rules)

    def read_pages(batches):
        for pdf in batches:
            fields = [nothing if b is None else page_html.extract_fields(b, parse_rules) for b in pdf["body"]]
            out = {k: pdf[k] for k in keys}
            out["product"] = [f[0] for f in fields]
            out["seller"] = [fixed_seller] * len(fields) if fixed_seller is not None else [f[2] for f in fields]
            out["price_text"] = [f[1] for f in fields]
            yield pd.DataFrame(out)

    return read_pages


def page_offers(pages: DataFrame, rules, keys=("run_date", "input_seq")) -> DataFrame:
    """Title, seller and price text per page, read by the HTML page reader.

    Only the ``keys`` columns and ``body`` cross into Python (Arrow batches);
    the body is dropped right after. A null body gives null title and price.
    """
    keys = list(keys)
    schema = StructType(
        [pages.schema[k] for k in keys]
        + [StructField(c, StringType(), True) for c in ("product", "seller", "price_text")]
    )
    return pages.select(*keys, "body").mapInPandas(_page_reader(rules, keys), schema=schema)


def shop_rules(site: str, bold_seller: bool = False):
    if site == "shop_a":
        return SHOP_A_RULES
    if site == "shop_b":
        product, _, price = SHOP_B_RULES
        return (product, SHOP_B_BOLD_SELLER if bold_seller else SHOP_B_SELLER, price)
    raise ValueError(f"no page rules for site {site!r}")


# --- a whole run ------------------------------------------------------------------


ATTEMPT_COLS = LANDED_KEY + ["fetched_at", "response_id", "status"]


def latest_attempt(attempts: DataFrame) -> DataFrame:
    """Per ``(site, request_key, fetch_date)`` the latest attempt (ties: highest id).

    Runs on narrow rows (bodies already reduced to a few fields), so the
    shuffle and the aggregate's sort move no page or JSON text.
    """
    payload = [c for c in attempts.columns if c not in LANDED_KEY]
    order = F.struct("fetched_at", "response_id")
    return (
        attempts.groupBy(*LANDED_KEY)
        .agg(F.max_by(F.struct(*payload), order).alias("r"))
        .select(*LANDED_KEY, "r.*")
    )


def _attempts(responses: DataFrame, site: str | None = None) -> DataFrame:
    rows = responses if site is None else responses.where(F.col("site") == site)
    return rows.withColumn("reason", failure_reason())


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, failed)``: complementary halves of landed attempts, ``failed`` with its reason."""
    tagged = _attempts(responses)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def failed_requests(reqs: DataFrame, responses: DataFrame) -> DataFrame:
    """Request rows whose counting response of a run cannot be used, with the reason.

    The reason is decided per landed attempt at the scan; only narrow rows are
    shuffled to pick the counting attempt and to join the requests.
    """
    latest = latest_attempt(_attempts(responses).select(*ATTEMPT_COLS, "reason"))
    return (
        reqs.select("site", "input_seq", "request_key")
        .join(latest.where(F.col("reason").isNotNull()), RESPONSE_KEY)
        .select(F.col("fetch_date").alias("run_date"), "site", "input_seq", "request_key", "response_id",
                "status", "reason")
    )


def searched_catalog(reqs: DataFrame, responses: DataFrame, domain: str = SEARCH_DOMAIN) -> DataFrame:
    """Per run and catalog entry with a usable search: product, own price and found price.

    Every landed search body is parsed where it is scanned; the counting
    attempt is then chosen among narrow rows, and only its price joins the
    catalog requests.
    """
    priced = first_search_price(_attempts(responses, SEARCH_SITE), domain).select(*ATTEMPT_COLS, "reason", "price")
    latest = latest_attempt(priced).where(F.col("reason").isNull())
    return (
        reqs.where(F.col("site") == SEARCH_SITE)
        .select("site", "input_seq", "request_key", "product", "own_price")
        .join(latest, RESPONSE_KEY)
        .select(F.col("fetch_date").alias("run_date"), "input_seq", "product", "own_price", "price")
    )


def shown_pages(responses: DataFrame, site: str, bold_seller: bool = False) -> DataFrame:
    """Per page of ``site`` and fetch date whose counting attempt is usable: title, seller, price text.

    Pages are read by the page reader right after the scan, once per landed page; only
    the extracted fields are shuffled. Failed attempts pass through without a body.
    """
    attempts = _attempts(responses, site).withColumn("body", F.when(F.col("reason").isNull(), F.col("body")))
    fields = page_offers(attempts, shop_rules(site, bold_seller), keys=ATTEMPT_COLS + ["reason"])
    return latest_attempt(fields).where(F.col("reason").isNull())


def shop_offers(reqs: DataFrame, responses: DataFrame, site: str, bold_seller: bool = False) -> DataFrame:
    """Per run and listing URL of ``site`` with a usable page: title, seller, price text."""
    latest = shown_pages(responses, site, bold_seller)
    return (
        reqs.where(F.col("site") == site)
        .select("site", "input_seq", "request_key")
        .join(latest, RESPONSE_KEY)
        .select(F.col("fetch_date").alias("run_date"), "input_seq", "product", "seller", "price_text")
    )


def run_offers(reqs: DataFrame, responses: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """The unnumbered raw offers of every run: shop_a pages, shop_b pages, catalog rows."""
    catalog_rows = catalog_offers(searched_catalog(reqs, responses), own).select(
        "run_date", "input_seq", "row_order", "product", "seller",
        repr_double("price").alias("price_text"), "source_order",
    )
    shops = [
        shop_offers(reqs, responses, site).select(
            "run_date", "input_seq", F.lit(0).alias("row_order"), "product", "seller", "price_text",
            F.lit(SOURCE_ORDER[site]).alias("source_order"),
        )
        for site in SHOP_SITES
    ]
    return shops[0].unionByName(shops[1]).unionByName(catalog_rows)


def stamp_date(offers: DataFrame, run_date=None) -> DataFrame:
    """Set ``date_text`` to the run date as ``yyyy-MM-dd``, replacing any date.

    ``run_date`` is an explicit date (a run's parameter, never the clock); by
    default each row's own ``run_date`` column is used.
    """
    day = F.col("run_date") if run_date is None else F.lit(run_date)
    return offers.withColumn("date_text", F.date_format(day, "yyyy-MM-dd"))


def number_offers(offers: DataFrame) -> DataFrame:
    """Number each run's offers 1..N by source, input row and row order."""
    numbered = number_rows(
        offers,
        ["run_date"],
        ["source_order", "input_seq", "row_order"],
        seq_bucket(),
        "offer_id",
    )
    return stamp_date(numbered).select(
        "run_date",
        "offer_id",
        "product",
        "date_text",
        "seller",
        "price_text",
        F.col("source_order").cast("int").alias("source_order"),
        "input_seq",
        F.col("row_order").cast("int").alias("row_order"),
    )


def collect_offers(catalog: DataFrame, urls: DataFrame, responses: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Catalog, URL lists and landed responses to every run's numbered raw offers."""
    return number_offers(run_offers(requests(catalog, urls), responses, own))


def stale_listings(urls: DataFrame, visits: DataFrame, least_runs: int = 3) -> DataFrame:
    """Listing URLs whose latest ``least_runs`` or more pages all yield no price.

    ``visits`` has the columns of responses, with ``visit_id`` as the row id. A page yields
    no price without a title or when its price is missing, empty or sold out. Runs whose
    counting visit shows no page neither count nor end a streak. Gives the streak's length
    and first date, and the latest date with a price (null if there never was one).
    """
    responses = visits.withColumnRenamed("visit_id", "response_id")
    pages = shown_pages(responses, SHOP_SITES[0]).unionByName(shown_pages(responses, SHOP_SITES[1]))
    yields = (F.col("product") != "N/A") & ~F.col("price_text").isin("Sold Out", "")
    last_price = F.max(F.when(yields, F.col("fetch_date"))).over(W.partitionBy(*RESPONSE_KEY))
    streaks = (
        pages.withColumn("last_price_date", last_price)
        .where(F.col("last_price_date").isNull() | (F.col("fetch_date") > F.col("last_price_date")))
        .groupBy(*RESPONSE_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("fetch_date").alias("stale_since"),
            F.max("last_price_date").alias("last_price_date"),
        )
        .where(F.col("n_runs") >= least_runs)
        .withColumnRenamed("request_key", "url")
    )
    return streaks.join(listing_url_list(urls), ["site", "url"], "left_semi").select(
        "site", "url", "n_runs", "stale_since", "last_price_date"
    )


def collection_health(responses: DataFrame) -> DataFrame:
    """Per run date and site: attempts, keys, usable, transport and HTTP failures, retries.

    Usability is decided per attempt before the aggregate (JSON is parsed only
    for status-200 searches), so the shuffle carries small flags, not bodies.
    """
    status = F.col("status")
    has_body = F.col("body").isNotNull()
    usable = F.when(
        F.col("site") == SEARCH_SITE,
        F.when(status == 200, is_json_object("body")).otherwise(F.lit(False)),
    ).otherwise(status.isNotNull() & has_body)
    order = F.struct("fetched_at", "response_id")
    per_key = responses.groupBy("fetch_date", "site", "request_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct(status.alias("status"), has_body.alias("has_body"), usable.alias("usable")), order)
        .alias("w"),
    )
    w_status = F.col("w.status")
    return per_key.groupBy("fetch_date", "site").agg(
        F.sum("n").cast("long").alias("n_attempts"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("w.usable"), 1)).alias("n_usable"),
        F.count(F.when(w_status.isNull() | ~F.col("w.has_body"), 1)).alias("n_transport"),
        F.count(F.when(w_status.isNotNull() & (w_status != 200), 1)).alias("n_http_error"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_retried"),
    )
