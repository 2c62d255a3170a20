"""Exact item co-occurrence counts over distinct `(basket, item)` rows."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate
from ordermill.storage.scratch import materialize, scratch_tables

TILE_ITEMS = 64


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets.

    Returns `item_a` (the smaller item), `item_b`, `baskets`, `baskets_a` and `baskets_b`.

    Three optimizations limit the cost of very large baskets:

    - Items below the minimum support are pruned first.
    - The largest baskets are tracked in a per-item bitmask instead of being exploded into pairs.
      There are fewer than `min_baskets` of them, so any frequent pair also occurs elsewhere.
    - The remaining baskets are split into tiles (hash buckets), and each group holds at most two
      tiles of a basket.
    """
    tile_counts = aggregate(
        df, ["basket"], f"int(ceil(count(*) / {tile_items})) AS tiles"
    )
    large_baskets = materialize(tile_counts.filter("tiles > 1"))
    largest_baskets = large_baskets.orderBy(["tiles", "basket"], ascending=False).take(
        min(min_baskets - 1, 63)
    )
    bit_expr = " + ".join(
        f"IF(basket = {row.basket}, {1 << i}L, 0)"
        for i, row in enumerate(largest_baskets)
    )
    flagged_df = df.selectExpr("*", f"{bit_expr or 0} AS bit")

    item_counts = aggregate(
        flagged_df, ["item"], "count(*) AS baskets", "bit_or(bit) AS bits"
    )
    frequent_items = materialize(item_counts.filter(f"baskets >= {min_baskets}"))
    items_to_pair = (
        flagged_df.filter("bit = 0")
        .join(frequent_items, "item")
        .join(large_baskets, "basket", "left")
    )
    pairs = _pairs_by_tile(items_to_pair.fillna({"tiles": 1}))
    pair_counts = aggregate(
        pairs,
        [
            "a.item AS item_a",
            "b.item AS item_b",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
            "bit_count(a.bits & b.bits) AS in_largest",
        ],
        "count(*) AS in_others",
    )
    return pair_counts.selectExpr(
        "item_a",
        "item_b",
        "in_others + in_largest AS baskets",
        "baskets_a",
        "baskets_b",
    ).filter(f"baskets >= {min_baskets}")


def _pairs_by_tile(df: DataFrame) -> DataFrame:
    """Generate each item pair `(a, b)` once per basket, using one group per pair of tiles."""
    replicated_df = df.selectExpr(
        "basket",
        "struct(item, baskets, bits, pmod(hash(item), tiles) AS tile) AS member",
        "explode(sequence(0, tiles - 1)) AS partner",
    )
    group_keys = [
        "basket",
        "least(member.tile, partner) AS low",
        "greatest(member.tile, partner) AS high",
    ]
    return (
        aggregate(
            replicated_df, group_keys, "sort_array(collect_list(member)) AS members"
        )
        .selectExpr(
            "low = high AS one_tile", "members", "posexplode(members) AS (position, a)"
        )
        .selectExpr(
            "one_tile", "a", "explode(slice(members, position + 2, size(members))) AS b"
        )
        .filter("one_tile OR a.tile <> b.tile")
    )


def frequent_sets(df: DataFrame, min_baskets: int) -> DataFrame:
    """Find itemsets of two or more items that occur in at least `min_baskets` baskets.

    Returns `items` (sorted) and `baskets`.

    Uses parallel FP-growth, which avoids candidate generation. Set `min_baskets` to a fixed
    fraction of all baskets: the number of frequent items is then at most the mean basket size
    divided by that fraction, which bounds every array size regardless of data volume.
    """
    item_counts = aggregate(df, ["item"], "count(*) AS baskets")
    with scratch_tables() as store:
        frequent_items = store(item_counts.filter(f"baskets >= {min_baskets}"))
        basket_items = aggregate(
            df.join(frequent_items, "item", "left_semi"),
            ["basket"],
            "collect_list(item) AS items",
        )
        baskets = store(basket_items.filter("size(items) > 1").selectExpr("items"))
        min_support = (min_baskets - 0.5) / max(baskets.count(), min_baskets)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        itemsets = (
            FPGrowth(minSupport=min_support, numPartitions=num_partitions)
            .fit(baskets)
            .freqItemsets
        )
        result_df = itemsets.filter("size(items) > 1").selectExpr(
            "sort_array(items) items", "freq baskets"
        )
        return materialize(result_df)
