"""Frequent itemset mining with exact support counts for small itemsets.

Itemsets grow one item at a time: two frequent itemsets that differ only in their last item are
joined within the baskets that contain both. An *occurrence* is a row (basket, prefix, item),
meaning that the basket contains the sorted items in `prefix` and an `item` that sorts after them.

Generating all pairs in a basket is quadratic, so large baskets are handled by prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006). An itemset found in `min_support` baskets must occur in one
that is not among the `min_support - 1` largest baskets of either parent itemset. Those largest
baskets can therefore skip candidate generation, and are only probed for candidates generated from
other baskets.
"""

from pyspark.sql import DataFrame

from tiermart.operators.frames import aggregate_by, union_all
from tiermart.operators.joins import lookup_join, tiled_join
from tiermart.operators.picks import top_n_per_key
from tiermart.storage.scratch import materialize

# Up to this many items, generating all pairs in a basket is cheaper than probing it.
SMALL_BASKET_SIZE = 128

_ITEMSET_KEYS = ["prefix", "item"]
_GROUP_KEYS = ["basket", "prefix"]


class Baskets:
    """Frequent itemset miner over (`basket`, `item`) rows. Input rows are deduplicated."""

    def __init__(self, rows: DataFrame, small_basket: int = SMALL_BASKET_SIZE):
        self.contents = materialize(rows.select("basket", "item").distinct(), "baskets")
        sizes = aggregate_by(self.contents, ["basket"], size="count(*)")
        self.count, max_basket_size = sizes.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()
        self._small_basket = small_basket
        self._large = None
        if max_basket_size > small_basket:
            self._large = materialize(
                sizes.filter(f"size > {small_basket}"), "large-baskets"
            )

    def item_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        return aggregate_by(self.contents, ["item"], baskets="count(*)")

    def frequent_sets(
        self, min_support: int, min_size: int, max_size: int
    ) -> DataFrame:
        """Return itemsets of `min_size` to `max_size` items in at least `min_support` baskets.

        `items` is a sorted array of two or more items, and `baskets` is its support count.
        """
        empty_prefix = "slice(array(item), 1, 0)"
        occurrences = self.contents.selectExpr(
            "basket", f"{empty_prefix} AS prefix", "item"
        )
        if min_support > 1:
            frequent = lookup_join(
                occurrences,
                _count_frequent_itemsets(occurrences, min_support),
                _ITEMSET_KEYS,
                "left_semi",
            )
            occurrences = materialize(frequent, "frequent-items")
        itemset_dfs = []
        for size in range(2, max_size + 1):
            occurrences = self._grow(occurrences, min_support)
            if size < max_size:
                frequent = lookup_join(
                    occurrences,
                    _count_frequent_itemsets(occurrences, min_support),
                    _ITEMSET_KEYS,
                    "left_semi",
                )
                occurrences = materialize(frequent, f"sets-of-{size}")
            if size >= min_size:
                itemset_dfs.append(_count_frequent_itemsets(occurrences, min_support))
        return union_all(itemset_dfs).selectExpr(
            "array_append(prefix, item) AS items", "baskets"
        )

    def _grow(self, occurrences: DataFrame, min_support: int) -> DataFrame:
        """Extend the itemsets by one item and return all occurrences of the candidates."""
        if self._large is None:
            partners = occurrences.withColumnRenamed("item", "partner")
            pairs = occurrences.join(partners, _GROUP_KEYS).filter("item < partner")
        else:
            pairs = self._pairs_by_prefix_filter(occurrences, min_support)
        return pairs.selectExpr(
            "basket", "array_append(prefix, item) AS prefix", "partner AS item"
        )

    def _pairs_by_prefix_filter(
        self, occurrences: DataFrame, min_support: int
    ) -> DataFrame:
        with_size = lookup_join(occurrences, self._large, ["basket"], "left")
        large_baskets = with_size.filter("size IS NOT NULL")
        top_baskets = top_n_per_key(
            large_baskets, _ITEMSET_KEYS, ["size DESC", "basket"], min_support - 1
        )
        probe_only = materialize(top_baskets.select("basket", *_ITEMSET_KEYS), "silent")

        pair_inputs = lookup_join(
            with_size, probe_only, ["basket", *_ITEMSET_KEYS], "left_anti"
        )
        num_tiles_expr = f"coalesce(ceil(size / {self._small_basket}), 1)"
        partners = pair_inputs.withColumnRenamed("item", "partner")
        generated_pairs = materialize(
            tiled_join(
                pair_inputs, partners, _GROUP_KEYS, num_tiles_expr, spread_by="item"
            )
            .filter("item < partner")
            .drop("size"),
            "proposed",
        )

        def probe(probe_column: str, other_column: str) -> DataFrame:
            candidates = generated_pairs.select(*_ITEMSET_KEYS, "partner").distinct()
            partial_matches = lookup_join(
                candidates,
                probe_only.withColumnRenamed("item", probe_column),
                ["prefix", probe_column],
            )
            basket_items = large_baskets.withColumnRenamed("item", other_column)
            return lookup_join(
                partial_matches, basket_items, [*_GROUP_KEYS, other_column], "left_semi"
            )

        verified_pairs = (
            probe("item", "partner").unionByName(probe("partner", "item")).distinct()
        )
        return generated_pairs.unionByName(verified_pairs)


def _count_frequent_itemsets(occurrences: DataFrame, min_support: int) -> DataFrame:
    return aggregate_by(occurrences, _ITEMSET_KEYS, baskets="count(*)").filter(
        f"baskets >= {min_support}"
    )
