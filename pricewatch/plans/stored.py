"""Jobs over the stored raw offers (``raw_offers``) of past collection runs.

Stored rows keep every value as text and may hold copies (same ``offer_id``,
identical rows). These jobs parse, validate, quarantine, number and analyse
them, and run the what-if scenarios on the typed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch import OWN_SELLER
from pricewatch.functions import price_cents
from pricewatch.operators import market, matching, normalize, numbering, ranking, scenarios
from pricewatch.sources import read_csv_offers, read_table, save_offers_table, write_csv_offers, write_table
from pricewatch.sources.workdir import new_work_dir


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_offers")


def parse_price_de(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored offer's price text read as a German-format amount."""
    return normalize.parsed_fields(_raw(spark, tables_dir)).select("offer_id", "price_de")


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored offer's price text read by the generic cleaner."""
    return normalize.parsed_fields(_raw(spark, tables_dir)).select("offer_id", "price_clean")


def parse_offer_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored offer's ISO date and how many days before its run it lies."""
    return normalize.parsed_fields(_raw(spark, tables_dir)).select("offer_id", "obs_date", "days_late")


def normalize_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid offers (generic price cleaner, ISO dates), one per stored offer."""
    return normalize.normalize_offers(_raw(spark, tables_dir))


def normalize_offers_de(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid offers reading scraped page prices as German amounts."""
    return normalize.normalize_offers(_raw(spark, tables_dir), locale="de")


def rejected_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored offers whose price or date fails, with the reason."""
    return normalize.rejected_offers(_raw(spark, tables_dir))


def write_normalized(spark: SparkSession, tables_dir: str, offers_path: str, quarantine_path: str) -> None:
    """Store the typed offers (by run) and the quarantine of failing rows."""
    raw = _raw(spark, tables_dir)
    write_table(normalize.normalize_offers(raw), offers_path, partition_by=["run_date"])
    write_table(normalize.rejected_offers(raw), quarantine_path, partition_by=["run_date"])


def round_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed offer's price rounded to cents (halves to even) as a decimal."""
    return normalize.round_prices(normalize_offers(spark, tables_dir))


def number_run_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless 1..N numbering of each run's stored offers in stored source order."""
    return numbering.number_run_offers(_raw(spark, tables_dir))


def stored_offer_price_position(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Daily market figures, our price and rank from the cleaned stored offers."""
    offers = normalize.offers_in_cents(normalize_offers(spark, tables_dir))
    return market.price_position(offers, own)


def stored_offer_rank_changes(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Rank-change alerts from the cleaned stored offers."""
    offers = normalize.offers_in_cents(normalize_offers(spark, tables_dir), require_keys=True)
    ranks = ranking.own_ranks(ranking.product_ranks(offers), own)
    return ranking.latest_rank_changes(ranks)


# --- offers by catalog product ---------------------------------------------


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = matching.catalog_names(read_table(spark, tables_dir, "catalog"))
    return matching.match_titles(matching.page_titles(_raw(spark, tables_dir)), names)


def match_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop page title with the catalog product it belongs to, its offers and last run."""
    return _matched(spark, tables_dir).select("title", "product", "n_offers", "last_run_date")


def misread_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offers whose price was read 100 or 1,000 times too high or too low."""
    return matching.misread_prices(_raw(spark, tables_dir), _matched(spark, tables_dir))


def compare_matched_prices(spark: SparkSession, tables_dir: str, path: str, table: str = "matched_offers",
                           own: str = OWN_SELLER) -> DataFrame:
    """Store the comparable offers as ``table`` at ``path``, replacing earlier ones, and compare prices from it.

    The table is bucketed by product and day, so neither the means nor the ranks read from
    it need a shuffle, now or in later jobs.
    """
    offers = matching.comparable_offers(_raw(spark, tables_dir), _matched(spark, tables_dir))
    save_offers_table(offers, table, path, bucket_by=ranking.PRODUCT_DAY)
    stored = spark.read.table(table).select("product", "obs_date", "seller", price_cents("price").alias("price_cents"))
    return ranking.product_daily_position(ranking.product_ranks(stored), own).where("our_rank is not null")


def matched_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our price per product and day against all stored offers for it, shop pages included."""
    path = new_work_dir(spark, "matched-offers")
    return compare_matched_prices(spark, tables_dir, path, path.rsplit("/", 1)[1].replace("-", "_"))


# --- what-if scenarios -----------------------------------------------------


def expand_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed offer copied to each day from 2026-01-06 to 2026-01-26."""
    typed = normalize_offers(spark, tables_dir).select("offer_id", "product", "seller", "price")
    return scenarios.expand_calendar(typed).select("offer_id", "obs_date", "product", "seller", "price")


def price_drift_projection(spark: SparkSession, tables_dir: str, rate: float = 0.002) -> DataFrame:
    """Expanded offers with prices drifting up linearly per day, to cents."""
    drifted = scenarios.price_drift(expand_calendar(spark, tables_dir), rate, first_date=scenarios.CAL_START)
    return drifted.select("offer_id", "obs_date", "day_index", "product", "seller", "price")


def apply_markdown(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER, factor: float = 0.85) -> DataFrame:
    """The drifted offers with our prices on the last day cut by ``factor``."""
    cut = scenarios.apply_markdown(price_drift_projection(spark, tables_dir), own, factor,
                                   last_date=scenarios.CAL_END)
    return cut.select("offer_id", "obs_date", "product", "seller", "price")


def markdown_scenario(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Rank changes after spreading the latest run over 21 days, drifting and marking down."""
    snapshot = normalize.normalize_offers(scenarios.latest_run(_raw(spark, tables_dir)))
    expanded = scenarios.expand_calendar(snapshot.select("offer_id", "product", "seller", "price"))
    drifted = scenarios.price_drift(expanded, 0.002, first_date=scenarios.CAL_START)
    cut = scenarios.apply_markdown(drifted, own, 0.85, last_date=scenarios.CAL_END)
    offers = normalize.offers_in_cents(cut, require_keys=True)
    ranks = ranking.own_ranks(ranking.product_ranks(offers), own)
    return ranking.latest_rank_changes(ranks)


# --- CSV extract -----------------------------------------------------------


def export_offers_csv_to(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the stored offers as a headed UTF-8 CSV at ``path`` and read them back."""
    write_csv_offers(_raw(spark, tables_dir), path)
    return read_csv_offers(spark, path)


def export_offers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV round trip of the stored offers through a fresh folder under the checkpoint root."""
    return export_offers_csv_to(spark, tables_dir, new_work_dir(spark, "offers-csv"))
