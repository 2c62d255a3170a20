"""SKU recommendations from a mixture model: a customer picks a category, then a SKU within it.

Both distributions are estimated from purchase history, the first smoothed toward a global prior.
The SKU ranking within a category is the same for all customers, so a customer's best candidates
are the top unpurchased SKUs in their categories' rankings or in the global ranking. The `shelf`
column identifies the ranking. The cost is linear in the number of purchases, and a customer who
bought nearly everything is still recommended the remaining SKUs.
"""

from pyspark.sql import DataFrame

from ordermill.learning.training import HOLD_OUT_DAYS, with_cutoff_days
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import top_per_key
from ordermill.operators.sequences import with_position
from ordermill.storage.scratch import materialize

# Weight of the global prior, as a pseudo-count of a customer's own purchases.
_PRIOR_PURCHASES = 5
_GLOBAL_CATEGORY = "'*'"


def generate_recommendations(
    orders: DataFrame,
    items: DataFrame,
    top_k: int = 10,
    hold_out_days: int = HOLD_OUT_DAYS,
    page_size: int = 65_536,
) -> DataFrame:
    """Recommend the `top_k` unpurchased SKUs for each customer with purchases by the cutoff.

    `page_size` caps the number of purchases collected into one row; it does not affect results.
    """
    train_orders_df = with_cutoff_days(orders, hold_out_days).filter("day <= 0")
    purchases_df = materialize(
        items.join(train_orders_df, "order_id")
        .selectExpr("customer_id", "sku", "category")
        .distinct()
    )
    rankings_df = materialize(_rank_skus_by_popularity(purchases_df))
    candidates_df = (
        _find_unpurchased_candidates(
            purchases_df.join(rankings_df, "sku"), top_k, page_size
        )
        .join(rankings_df, ["position", "shelf"])
        .selectExpr(
            "customer_id",
            "sku",
            f"affinity * shelf_share + {_PRIOR_PURCHASES} * shop_share AS score",
        )
    )
    # A SKU can appear twice (category and global ranking), so keep 2 * top_k before deduplicating.
    order_by = "score DESC, sku"
    top_candidates_df = top_per_key(candidates_df, ["customer_id"], order_by, 2 * top_k)
    scores_df = aggregate(
        top_candidates_df, ["customer_id", "sku"], "max(score) AS score"
    )
    return top_per_key(scores_df, ["customer_id"], order_by, top_k).selectExpr(
        "customer_id", "place AS suggestion_no", "sku", "score"
    )


def _rank_skus_by_popularity(purchases_df: DataFrame) -> DataFrame:
    """Rank each SKU by descending popularity, both within its main category and globally."""
    skus_df = aggregate(
        aggregate(purchases_df, ["sku", "category"], "count(*) AS n"),
        ["sku"],
        "max(struct(n, category)).category AS category",
        "sum(n) AS buyers",
    )
    exploded_df = materialize(skus_df).selectExpr(
        "sku",
        "buyers",
        "-buyers AS rarity",
        f"explode(array({_GLOBAL_CATEGORY}, '/' || category)) AS shelf",
    )
    totals_df = aggregate(exploded_df, ["shelf"], "sum(buyers) AS shelf_buyers")
    ranked_df = with_position(exploded_df, ["shelf"], ["rarity", "sku"])
    return lookup_join(ranked_df, totals_df, ["shelf"]).selectExpr(
        "shelf",
        "position",
        "sku",
        "buyers / shelf_buyers AS shelf_share",
        f"try_divide(buyers, {purchases_df.count()}) AS shop_share",
    )


def _find_unpurchased_candidates(
    purchases_df: DataFrame, top_k: int, page_size: int
) -> DataFrame:
    """Return the first `top_k` unpurchased positions and the `affinity` per customer and ranking.

    Each page of a ranking that contains purchases is searched separately, up to the next such page.
    """
    partition_clause = "PARTITION BY customer_id, shelf"
    pages_df = aggregate(
        purchases_df,
        ["customer_id", "shelf", f"position - (position - 1) % {page_size} AS page"],
        "collect_set(position) AS taken",
    ).selectExpr(
        "*",
        f"IF(shelf = {_GLOBAL_CATEGORY}, 0, sum(size(taken)) OVER ({partition_clause})) AS affinity",
        f"sum(size(taken)) OVER ({partition_clause} ORDER BY page) - size(taken) AS taken_before",
        f"lead(page) OVER ({partition_clause} ORDER BY page) - 1 AS page_end",
    )
    start_position = "IF(taken_before = 0, 1, page)"
    remaining_count = f"{top_k} - ({start_position} - 1 - taken_before)"
    position_range = f"sequence({start_position}, least(page_end, {top_k} + taken_before + size(taken)))"
    return pages_df.filter(f"{remaining_count} > 0").selectExpr(
        "customer_id",
        "shelf",
        "affinity",
        f"explode(slice(array_except({position_range}, taken), 1, int({remaining_count}))) AS position",
    )
