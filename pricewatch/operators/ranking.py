"""Seller means, ranks, our rank history and rank changes.

Ranks are competition ranks: 1 plus the number of sellers in the group with a
strictly lower exact mean, so ties share the lowest rank and leave a gap. Means
come from exact cent sums and are ordered exactly (see
:func:`pricewatch.functions.mean_order`), so a rank never depends on how rows were
split across partitions.

Plan shape: a partial aggregate per ``(keys, seller)``; the rank window
partitions on the group keys (one row per seller, so a hot product spreads over
its dates); the per-product steps see one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.functions import exact_mean, mean_order

PRODUCT_DAY = ("product", "obs_date")
DAY = ("obs_date",)


def seller_means(offers: DataFrame, keys=PRODUCT_DAY) -> DataFrame:
    """Exact mean price per ``keys + seller`` with the number of offers averaged."""
    return (
        offers.groupBy(*keys, "seller")
        .agg(F.sum("price_cents").alias("sum_cents"), F.count(F.lit(1)).alias("n_offers"))
        .withColumn("mean_price", exact_mean("sum_cents", "n_offers"))
    )


def rank_sellers(means: DataFrame, keys=PRODUCT_DAY) -> DataFrame:
    """Add ``price_rank`` (cheapest first) and ``n_sellers`` within each group."""
    group = W.partitionBy(*keys)
    return means.withColumn("price_rank", F.rank().over(group.orderBy(mean_order("sum_cents", "n_offers"))).cast("int")).withColumn(
        "n_sellers", F.count(F.lit(1)).over(group)
    )


def product_ranks(offers: DataFrame) -> DataFrame:
    """Seller ranks per product and day.

    The rank window spreads a product over its days, so a product with a large part of
    all offers does not end in one task. Later per-product steps move only the rows of
    the seller they watch.
    """
    return rank_sellers(seller_means(offers))


def own_ranks(ranked: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Our rows of a ranking: rank first, filter second."""
    return ranked.where(F.col("seller") == F.lit(own))


def watched_ranks(ranked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ranks of each profile's watched seller, keyed by ``profile_id``.

    An equi-join on the exact seller text; the planner broadcasts the profile
    side only when its runtime size is under the broadcast threshold.
    """
    watch = profiles.select("profile_id", F.col("own_seller").alias("seller"))
    return ranked.join(watch, "seller")


def latest_rank_changes(ranks: DataFrame, keys=("product",)) -> DataFrame:
    """Per group, compare the ranks on its last two dates; keep the differing ones.

    A per-group top-2 (``row_number <= 2``, which Spark turns into a partial
    group limit before the shuffle) followed by an aggregate on the same
    partitioning. Groups with a single date give no row.
    """
    last_first = W.partitionBy(*keys).orderBy(F.col("obs_date").desc())
    point = F.struct(F.col("obs_date").alias("d"), F.col("price_rank").alias("r"))
    top2 = ranks.withColumn("_rn", F.row_number().over(last_first)).where(F.col("_rn") <= 2)
    pairs = top2.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(point, F.col("_rn")).alias("curr"),
        F.max_by(point, F.col("_rn")).alias("prev"),
    )
    return pairs.where((F.col("_n") == 2) & (F.col("prev.r") != F.col("curr.r"))).select(
        *keys,
        F.col("prev.d").alias("prev_date"),
        F.col("prev.r").alias("prev_rank"),
        F.col("curr.d").alias("curr_date"),
        F.col("curr.r").alias("curr_rank"),
    )


def rank_change_history(ranks: DataFrame, keys=("product",)) -> DataFrame:
    """Every change of rank between consecutive dates of each group."""
    by_date = W.partitionBy(*keys).orderBy("obs_date")
    return (
        ranks.select(*keys, "obs_date", "price_rank")
        .withColumn("prev_date", F.lag("obs_date").over(by_date))
        .withColumn("prev_rank", F.lag("price_rank").over(by_date))
        .where(F.col("prev_rank").isNotNull() & (F.col("prev_rank") != F.col("price_rank")))
        .select(
            *keys,
            "prev_date",
            "prev_rank",
            F.col("obs_date").alias("curr_date"),
            F.col("price_rank").alias("curr_rank"),
        )
    )


def withdrawn_changes(logged: DataFrame, ranks: DataFrame) -> DataFrame:
    """The ``logged`` rank changes that our ranks, with all data landed, no longer show, and the true ranks.

    Late rows can change a rank after its change was reported, or add a date of ours between
    the two of a change. Each product's ranks meet its changes as one map from date to rank,
    so ``ranks`` is computed and moved once.
    """
    keys = ["product", "prev_date", "prev_rank", "curr_date", "curr_rank"]
    of_product = ranks.where("obs_date is not null").groupBy("product").agg(
        F.map_from_entries(F.collect_list(F.struct("obs_date", "price_rank"))).alias("ranks"))
    between = F.exists(F.map_keys("ranks"), lambda d: (d > F.col("prev_date")) & (d < F.col("curr_date")))
    true = logged.join(of_product, "product", "left").select(
        *logged.columns, between.alias("between"), *[F.col("ranks")[F.col(f"{side}_date")].alias(f"true_{side}_rank") for side in ("prev", "curr")])
    holds = (F.col("true_prev_rank") == F.col("prev_rank")) & (F.col("true_curr_rank") == F.col("curr_rank")) & ~F.col("between")
    return true.where(~F.coalesce(holds, F.lit(False))).select(
        *keys, *[c for c in logged.columns if c not in keys], "true_prev_rank", "true_curr_rank")


def rank_change_causes(ranked: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """For every change of our rank, the competitors that became cheaper than us or stopped being so.

    ``effect`` is 1 or -1, and a change's effects add up to the difference of its ranks.
    ``cause`` says whether the competitor appeared, left or moved its mean, or we moved ours.
    Only sellers on the two dates of a change are joined, by product and day.
    """
    ours = F.struct("obs_date", "price_rank", "sum_cents", "n_offers")
    steps = own_ranks(ranked, own).select("product", ours.alias("curr"), F.lag(ours).over(
        W.partitionBy("product").orderBy("obs_date")).alias("prev")).where("prev.price_rank != curr.price_rank")
    dates = steps.withColumn("obs_date", F.explode(F.array("prev.obs_date", "curr.obs_date")))
    rivals = ranked.where(F.col("seller") != F.lit(own)).select(*PRODUCT_DAY, "seller", F.struct("sum_cents", "n_offers").alias("mean"))
    both = dates.join(rivals, list(PRODUCT_DAY)).groupBy("product", "prev", "curr", "seller").agg(*[
        F.max(F.when(F.col("obs_date") == F.col(f"{side}.obs_date"), F.col("mean"))).alias(f"their_{side}") for side in ("prev", "curr")])

    def order(c: str):
        return F.when(F.col(c).isNotNull(), mean_order(f"{c}.sum_cents", f"{c}.n_offers"))

    def below(side: str):
        return F.coalesce(order(f"their_{side}") < order(side), F.lit(False)).cast("int")

    they_moved, we_moved = order("their_prev") != order("their_curr"), order("prev") != order("curr")
    cause = (F.when(F.col("their_prev").isNull(), "appeared").when(F.col("their_curr").isNull(), "left")
             .when(they_moved & we_moved, "both").when(they_moved, "competitor").otherwise("own"))
    return both.withColumn("effect", below("curr") - below("prev")).where("effect != 0").select(
        "product", F.col("prev.obs_date").alias("prev_date"), F.col("curr.obs_date").alias("curr_date"), "seller", "effect",
        cause.alias("cause"), *[exact_mean(f"{c}.sum_cents", f"{c}.n_offers").alias(name) for c, name in (
            ("their_prev", "prev_price"), ("their_curr", "curr_price"), ("prev", "our_prev_price"), ("curr", "our_curr_price"))])


def current_ranks(ranks: DataFrame) -> DataFrame:
    """Per product: latest date with our rank, that rank and seller count, and the date count."""
    latest = F.struct("obs_date", "price_rank", "n_sellers")
    return (
        ranks.groupBy("product")
        .agg(F.max_by(latest, F.col("obs_date")).alias("l"), F.count(F.lit(1)).alias("n_dates"))
        .select(
            "product",
            F.col("l.obs_date").alias("last_date"),
            F.col("l.price_rank").alias("our_rank"),
            F.col("l.n_sellers").alias("n_sellers"),
            "n_dates",
        )
    )


def product_daily_position(ranked: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Per product and day: sellers, cheapest competitor mean, our mean and rank.

    Runs on the output of :func:`rank_sellers`, whose window already clusters
    rows by ``(product, obs_date)``, so this aggregate adds no shuffle.
    """
    mine = F.col("seller") == F.lit(own)
    return ranked.groupBy("product", "obs_date").agg(
        F.count(F.lit(1)).alias("n_sellers"),
        F.min(F.when(~mine, F.col("mean_price"))).alias("min_competitor_mean"),
        F.max(F.when(mine, F.col("mean_price"))).alias("our_mean"),
        F.max(F.when(mine, F.col("price_rank"))).alias("our_rank"),
    )


def price_gap_to_cheapest(position: DataFrame) -> DataFrame:
    """Per product and day with us and a competitor: our gap to the cheapest competitor.

    ``gap`` is our mean minus the cheapest competitor mean (negative when we
    are cheaper); ``gap_pct`` relates it to that competitor mean, null when the
    competitor mean is zero. Runs on :func:`product_daily_position` output.
    """
    both = position.where(F.col("our_mean").isNotNull() & F.col("min_competitor_mean").isNotNull())
    gap = F.col("our_mean") - F.col("min_competitor_mean")
    return both.select(
        "product",
        "obs_date",
        "our_mean",
        "min_competitor_mean",
        gap.alias("gap"),
        F.when(F.col("min_competitor_mean") != 0, gap / F.col("min_competitor_mean") * 100).alias("gap_pct"),
        "our_rank",
    )


def price_for_rank(means: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Per product and day with our offers: the highest price that gives us each rank, and our present one.

    At a price in whole cents our rank is 1 plus the competitors with a strictly lower mean.
    So each competitor mean, rounded down, is the highest price for the rank which the first
    competitor at that cent has among competitors. No price reaches the other ranks, and
    the last has no upper limit.
    """
    mine, mean = F.col("seller") == F.lit(own), mean_order("sum_cents", "n_offers")
    group = W.partitionBy(*PRODUCT_DAY)
    ranked = (
        means.select(*PRODUCT_DAY, mine.alias("mine"), mean.alias("mean"))
        .withColumn("ours", F.max(F.when(F.col("mine"), F.col("mean"))).over(group))
        .withColumn("our_rank", (F.count(F.when(F.col("mean") < F.col("ours"), 1)).over(group) + 1).cast("int"))
        .withColumn("target_rank", F.rank().over(W.partitionBy(*PRODUCT_DAY, "mine").orderBy("mean")))
        .where("ours is not null and not mine")
    )
    return ranked.groupBy(*PRODUCT_DAY, F.col("mean.cents").alias("cents")).agg(
        F.min("target_rank").alias("target_rank"), F.min("our_rank").alias("our_rank")
    ).select(*PRODUCT_DAY, "target_rank", (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("max_price"), "our_rank")


def undercut_rate(means: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Per competitor and month: product-days it was cheaper than, equal to or dearer than us.

    Compares exact means by cross-multiplying cent sums and counts, within
    each (product, day) where both the competitor and we have offers. Our sums
    reach the competitor rows through a window over (product, day), so no join
    is needed; the monthly counts are a partial aggregate.
    """
    group = W.partitionBy("product", "obs_date")
    mine = F.col("seller") == F.lit(own)
    with_ours = means.withColumn("_os", F.max(F.when(mine, F.col("sum_cents"))).over(group)).withColumn(
        "_on", F.max(F.when(mine, F.col("n_offers"))).over(group)
    )
    pairs = with_ours.where(~mine & F.col("_os").isNotNull())
    theirs = F.col("sum_cents").cast("decimal(38,0)") * F.col("_on")
    ours = F.col("_os").cast("decimal(38,0)") * F.col("n_offers")
    monthly = pairs.groupBy("seller", F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_product_days"),
        F.count(F.when(theirs < ours, 1)).alias("n_cheaper"),
        F.count(F.when(theirs == ours, 1)).alias("n_equal"),
        F.count(F.when(theirs > ours, 1)).alias("n_dearer"),
    )
    return monthly.withColumn("undercut_share", F.col("n_cheaper") / F.col("n_product_days"))
