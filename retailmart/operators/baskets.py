"""Exact item co-occurrence in baskets, avoiding pair explosion in very large baskets.

An ordinary basket has at most ``LARGE_BASKET_THRESHOLD`` lines, which bounds the number of pairs
per line. Large baskets are included using two techniques that avoid enumerating their pairs:

* Prefix filtering: two items that share n baskets still share one after any n - 1 are excluded.
  Candidate pairs are therefore generated without each item's largest baskets, which are then
  probed only for those candidates.
* A sum over the other items in a basket is the basket total minus the item's own contribution.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import (
    filter_not_null,
    lookup,
    repartition_small_scan,
    union_all,
)
from retailmart.operators.ranking import top_k_per_group
from retailmart.workspace import materialize

LARGE_BASKET_THRESHOLD = 256

_ITEMS_PER_TILE = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, split by size.

    ``ordinary`` has a row per basket with its ``items``. ``large`` has a row per basket and
    ``item`` with the basket's ``size``, and is None if no basket is large.
    """

    ordinary: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        large_lines: int = LARGE_BASKET_THRESHOLD,
    ) -> Self:
        """Group rows into baskets of distinct items, ignoring null baskets and items."""
        lines = (
            filter_not_null(df, basket_col, item_col)
            .select(basket_col, item_col)
            .toDF("basket", "item")
        )
        counts = lines.groupBy("basket").count()
        large_basket_ids = materialize(
            counts.filter(F.col("count") > large_lines).select("basket")
        )
        large = None
        if not large_basket_ids.isEmpty():
            members = lookup(lines, large_basket_ids, "basket", "left_semi").distinct()
            sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
            large = materialize(lookup(members, sizes, "basket"))
            lines = lookup(lines, large_basket_ids, "basket", "left_anti")
        ordinary = lines.groupBy("basket").agg(F.collect_set("item").alias("items"))
        return cls(materialize(ordinary), large)

    def members(self) -> DataFrame:
        """Return one row per ``basket`` and ``item``, with the basket's ``size``."""
        members = self.ordinary.select(
            "basket",
            F.explode("items").alias("item"),
            F.size("items").cast("bigint").alias("size"),
        )
        return members if self.large is None else members.unionByName(self.large)

    def count(self) -> int:
        """Return the number of baskets."""
        large_count = (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )
        return self.ordinary.count() + large_count

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return frequent (``item``, ``other``) pairs in both directions, with a ``baskets`` count."""
        return _count_pairs(self._meetings(min_baskets), min_baskets)

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return sorted ``items`` and a ``baskets`` count per frequent itemset of size 2 to ``max_size``.

        Itemsets grow one item at a time: two frequent itemsets with the same prefix are joined on
        the baskets that contain both. Items are ordered by ascending degree, so a very popular item
        never has to generate all pairs of its neighbors.
        """
        cooccurrences = self._meetings(min_baskets)
        pairs = materialize(
            _orient_pairs_by_degree(materialize(self.frequent_pairs(min_baskets)))
        )
        itemsets_by_size = [
            pairs.select(F.array("item", "other").alias("items"), "baskets")
        ]
        occurrences = lookup(cooccurrences, pairs, ["item", "other"]).select(
            "basket", F.array("item").alias("head"), "last"
        )
        items = F.array_append("head", F.col("last.item"))
        for _ in range(2, max_size):
            occurrences = materialize(occurrences)
            candidates = (
                occurrences.join(
                    occurrences.withColumnRenamed("last", "next"), ["basket", "head"]
                )
                .filter(F.col("last") < F.col("next"))
                .select("basket", items.alias("head"), F.col("next").alias("last"))
            )
            frequent = materialize(
                _count_frequent_itemsets(candidates, ["head", "last"], min_baskets)
            )
            if frequent.isEmpty():
                break
            itemsets_by_size.append(frequent.select(items.alias("items"), "baskets"))
            occurrences = lookup(candidates, frequent, ["head", "last"], "left_semi")
        return union_all(itemsets_by_size).withColumn("items", F.sort_array("items"))

    def centrality(self, iterations: int, damping: float) -> DataFrame:
        """Compute PageRank on the co-occurrence graph, with edges weighted by shared baskets.

        Returns ``item``, ``partners`` (its degree) and ``score``. Isolated items are excluded.
        """
        edges = materialize(_count_pairs(self._ordinary_meetings(), 1))
        weights = (
            self.members().groupBy("item").agg(F.sum(F.col("size") - 1).alias("weight"))
        )
        nodes = materialize(weights.filter(F.col("weight") > 0))
        uniform_score = 1 / max(nodes.count(), 1)

        scores = nodes.withColumn("score", F.lit(uniform_score))
        updated_score = (
            (1 - damping) * uniform_score + damping * F.sum("received")
        ).alias("score")
        for _ in range(iterations):
            contributions = scores.select(
                "item", (F.col("score") / F.col("weight")).alias("offer")
            )
            incoming_by_item = self._receipts(contributions, edges).groupBy("item")
            scores = materialize(
                incoming_by_item.agg(F.sum("weight").alias("weight"), updated_score)
            )
        return self._partner_counts(edges).join(scores.drop("weight"), "item")

    def _ordinary_meetings(self) -> DataFrame:
        return (
            repartition_small_scan(self.ordinary)
            .withColumn("item", F.explode("items"))
            .select("basket", "item", F.explode("items").alias("other"))
            .filter(F.col("item") != F.col("other"))
        )

    def _meetings(self, min_baskets: int) -> DataFrame:
        """Return (``basket``, ``item``, ``other``) co-occurrences.

        The result is complete for every pair that occurs in at least ``min_baskets`` baskets.
        """
        if self.large is None:
            return self._ordinary_meetings()
        deferred, large_cooccurrences = self._spare_largest(min_baskets - 1)
        cooccurrences = self._ordinary_meetings().unionByName(large_cooccurrences)
        candidates = lookup(
            cooccurrences.select("item", "other").distinct(),
            deferred.drop("size"),
            "item",
        )
        return cooccurrences.unionByName(self._probe(candidates, "left_semi"))

    def _spare_largest(self, baskets_per_item: int) -> tuple[DataFrame, DataFrame]:
        """Return each item's largest baskets and its co-occurrences in the other large baskets."""
        order = [F.desc("size"), "basket"]
        deferred = top_k_per_group(self.large, ["item"], order, baskets_per_item).drop(
            "rank"
        )
        remaining = self.large.join(deferred, ["basket", "item"], "left_anti")

        # Salt the join key with a tile number to spread each basket across many tasks.
        tile_counts = remaining.groupBy("basket").agg(
            F.ceil(F.count("*") / _ITEMS_PER_TILE).alias("tiles")
        )
        salted = lookup(remaining, tile_counts, "basket").select(
            "basket", "item", F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile")
        )
        replicated = lookup(self.large, tile_counts, "basket").select(
            "basket",
            F.col("item").alias("other"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        )
        cooccurrences = salted.join(replicated.hint("merge"), ["basket", "tile"]).drop(
            "tile"
        )
        return deferred, cooccurrences.filter(F.col("item") != F.col("other"))

    def _probe(self, candidates: DataFrame, how: str) -> DataFrame:
        """Keep (left_semi) or drop (left_anti) the rows whose large basket contains ``other``."""
        members = self.large.select("basket", F.col("item").alias("other"))
        return lookup(candidates, members, ["basket", "other"], how)

    def _partner_counts(self, edges: DataFrame) -> DataFrame:
        """Compute each item's degree: the rest of its largest basket plus its neighbors outside it."""
        if self.large is None:
            return edges.groupBy("item").agg(F.count("*").alias("partners"))
        largest_baskets, large_cooccurrences = self._spare_largest(1)
        pairs = (
            edges.drop("baskets")
            .unionByName(large_cooccurrences.drop("basket"))
            .distinct()
        )
        pairs_outside_largest = self._probe(
            lookup(pairs, largest_baskets, "item", "left"), "left_anti"
        )
        partial_counts = largest_baskets.select(
            "item", (F.col("size") - 1).alias("partners")
        ).unionByName(pairs_outside_largest.select("item", F.lit(1).alias("partners")))
        return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))

    def _receipts(self, contributions: DataFrame, edges: DataFrame) -> DataFrame:
        """Propagate each item's PageRank contribution (``offer``) to the other items in its baskets.

        ``weight`` is the number of contributions summed into each ``received`` value.
        """
        contribution = F.col("offer")
        weight = F.col("baskets")
        incoming = lookup(edges, contributions, "item").select(
            "other", contribution * weight, weight
        )
        if self.large is not None:
            members = lookup(self.large, contributions, "item")
            totals = members.groupBy("basket").agg(F.sum(contribution).alias("total"))
            large_incoming = lookup(members, totals, "basket").select(
                "item", F.col("total") - contribution, F.col("size") - 1
            )
            incoming = incoming.union(large_incoming)
        return incoming.toDF("item", "received", "weight")


def _count_frequent_itemsets(
    occurrences: DataFrame, keys: list[str], min_baskets: int
) -> DataFrame:
    counts = occurrences.groupBy(keys).agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets)


def _count_pairs(cooccurrences: DataFrame, min_baskets: int) -> DataFrame:
    """Count each pair in one direction to halve the shuffle, then emit both directions."""
    item, other = F.col("item"), F.col("other")
    directions = F.array(
        F.struct(item, other), F.struct(other.alias("item"), item.alias("other"))
    )
    pair_counts = _count_frequent_itemsets(
        cooccurrences.filter(item < other), ["item", "other"], min_baskets
    )
    return pair_counts.select(F.inline(directions), "baskets")


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each pair toward its higher-degree item, adding that item's sort key as ``last``."""
    sort_key = F.struct(F.count("*").alias("partners"), "item")
    sort_keys = pairs.groupBy("item").agg(sort_key.alias("first"))
    keyed_pairs = lookup(
        lookup(pairs, sort_keys, "item"), sort_keys.toDF("other", "last"), "other"
    )
    return keyed_pairs.filter(F.col("first") < F.col("last")).drop("first")
