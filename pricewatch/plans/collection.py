"""Jobs of the collection flow: inputs, responses, search prices, page offers, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.operators import collection as col_ops
from pricewatch.sources import read_catalog, read_runs, read_table, replace_runs, write_csv_offers


def _catalog(spark, tables_dir) -> DataFrame:
    return read_catalog(spark, f"{tables_dir.rstrip('/')}/catalog.parquet", "parquet")


def _urls(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "listing_urls")


def _responses(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries with a name, a listing URL and a usable own price."""
    return col_ops.clean_catalog(_catalog(spark, tables_dir))


def listing_url_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop URLs to collect, repeated URLs kept."""
    return col_ops.listing_url_list(_urls(spark, tables_dir))


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comparison-site search request per usable catalog entry."""
    return col_ops.search_requests(clean_catalog(spark, tables_dir))


def _attached(spark, tables_dir) -> DataFrame:
    reqs = col_ops.requests(_catalog(spark, tables_dir), _urls(spark, tables_dir))
    return col_ops.attach_responses(reqs, col_ops.latest_responses(_responses(spark, tables_dir)))


def attach_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request paired with the counting response of every run date for its key."""
    return _attached(spark, tables_dir).select(
        "run_date", "site", "input_seq", "request_key", "response_id", "status", "body", "error"
    )


def _inputs(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    reqs = col_ops.requests(_catalog(spark, tables_dir), _urls(spark, tables_dir))
    return reqs, _responses(spark, tables_dir)


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows of a run whose response cannot be used, with the reason."""
    return col_ops.failed_requests(*_inputs(spark, tables_dir))


def first_search_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable search, the comparison-site price of the first qualifying result."""
    return col_ops.searched_catalog(*_inputs(spark, tables_dir)).select("run_date", "input_seq", "product", "price")


def catalog_offers(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per run and searched catalog entry: the comparison-site offer if priced, and ours."""
    return col_ops.catalog_offers(col_ops.searched_catalog(*_inputs(spark, tables_dir)), own)


def shop_a_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, seller and price text from each landed shop_a product page."""
    return col_ops.shop_offers(*_inputs(spark, tables_dir), "shop_a")


def shop_b_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and price text from each landed shop_b page; the seller is the shop label."""
    return col_ops.shop_offers(*_inputs(spark, tables_dir), "shop_b")


def shop_b_offers_bold_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As shop_b_offers, with the seller taken from the first bold text span."""
    return col_ops.shop_offers(*_inputs(spark, tables_dir), "shop_b", bold_seller=True)


def collect_offers(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Every run's numbered raw offers from the catalog, URL lists and landed responses."""
    return col_ops.collect_offers(_catalog(spark, tables_dir), _urls(spark, tables_dir),
                                  _responses(spark, tables_dir), own)


def store_collected_offers(spark: SparkSession, tables_dir: str, out_dir: str, own: str = OWN_SELLER) -> None:
    """Run collection and store its outputs under ``out_dir``.

    ``offers``: numbered raw offers partitioned by run date; a rerun replaces
    only the runs it covers. ``failed_responses``: the quarantine, likewise.
    ``extract_csv``: the offers as a headed UTF-8 CSV extract.
    """
    reqs, responses = _inputs(spark, tables_dir)
    offers = col_ops.number_offers(col_ops.run_offers(reqs, responses, own))
    runs = responses.select(F.col("fetch_date").alias("run_date"))
    replace_runs(offers, f"{out_dir}/offers", runs)
    replace_runs(col_ops.failed_requests(reqs, responses), f"{out_dir}/failed_responses", runs)
    write_csv_offers(read_runs(spark, f"{out_dir}/offers"), f"{out_dir}/extract_csv")


def collection_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and site: landed, usable and failed fetches, and retries."""
    return col_ops.collection_health(_responses(spark, tables_dir))


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs whose pages stopped yielding a price for three or more runs, to be replaced."""
    return col_ops.stale_listings(_urls(spark, tables_dir), read_table(spark, tables_dir, "page_visits"))
