"""Exact self-join of documents on the Jaccard similarity of their word n-grams (shingles).

Two shingle sets are linked if they meet the similarity threshold. Spark co-locates every linked
pair in a small tile, which is then joined locally using a prefix tree:

1. Identical shingle sets are deduplicated into one set with a copy count.
2. Prefix filtering: under a global shingle order, the prefixes of two linked sets must overlap.
3. A shingle that occurs in several prefixes is bucketed by its anchor, the smallest id among those
   sets. Similar sets therefore share a few buckets instead of one per common shingle.
4. Prefixes are slightly extended, so each set can skip the buckets that only a few of its shingles
   map to. This prunes spurious candidates without losing any links.
5. In a large bucket, the sets close to the centroid are guaranteed to link with each other. They
   form a clique, whose links are counted without pairwise comparisons.
6. Large buckets are split into blocks of bounded size. A tile is a pair of blocks to compare.

A pair is compared only in the first bucket it shares, and a tile emits one row per linked set
rather than per pair. Cost is therefore linear in the size of a group of identical or very similar
documents. Only sets near the threshold cost their count times the group size, and that work is
spread over proportionally many tiles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_compact,
    array_contains,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starworks.functions.text import quoted
from starworks.llm.blocks import map_documents, make_text_udf
from starworks.llm.corpus import whole_text
from starworks.llm.prefix_tree import Members, join_similar_sets
from starworks.llm.shingles import ShingleFrequencyOrder, hash_shingle_set
from starworks.operators.components import find_component_roots
from starworks.operators.joins import lookup_join
from starworks.sources.scratch import materialize_to_parquet, releasing_shuffles, staged

# A set may skip one prefix shingle per this many shingles in the set.
_SHINGLES_PER_SLACK = 64
_BLOCK_SHINGLES = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, percent: int = 80, block_sets: int = 512
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their ``ngram_size``-word shingles is at least
    ``percent``. ``component_id`` is the smallest ``doc_id`` in the connected component. Rows with
    null text, no words or a null id are never linked. Duplicate rows link to each other, and
    different texts with the same id are assigned to the same component.
    """
    if not 10 <= percent <= 100:
        raise ValueError("The similarity must be from 10 to 100 percent.")
    docs = docs.select("doc_id", "text")
    order = docs.sparkSession.sparkContext.broadcast(
        ShingleFrequencyOrder(docs, ngram_size)
    )

    with releasing_shuffles(docs.sparkSession):
        with (
            staged(_compute_signatures(docs, order, percent)) as signatures,
            staged(_deduplicate_sets(signatures)) as prefixes,
        ):
            doc_digests, sets = (
                materialize_to_parquet(df.drop("prefix"))
                for df in (signatures, prefixes)
            )
            members = _assign_buckets(prefixes)
        with staged(_candidates(docs, members, order, block_sets)) as candidates:
            cliques = materialize_to_parquet(_find_cliques(candidates, percent))
            tiles = _assign_tiles(
                lookup_join(candidates, cliques, ["digest"]), block_sets
            )
            links = materialize_to_parquet(
                _join_tiles(tiles, percent).union(_compute_clique_links(sets, cliques))
            )

    roots = find_component_roots(links.select("node", "connected"))
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    clusters = lookup_join(
        lookup_join(sets, roots, ["node"]), link_counts, ["digest"]
    ).drop("size")
    return lookup_join(
        doc_digests, clusters, ["digest"], condition=isnotnull("doc_id")
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "node", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )


def remove_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Ties on id are broken by the smallest text. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, ngram_size, percent)
    roots = clusters.filter(col("doc_id") == col("component_id")).select("component_id")
    # This name is longer than every existing column name, so it cannot collide.
    rank_col = f"_{max(docs.columns, key=len)}"
    ranked = docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    unique_docs = ranked.filter(col(quoted(rank_col)) == 1).drop(rank_col)
    deduplicated = unique_docs.join(
        roots, col("doc_id") == roots["component_id"], "left_semi"
    )
    return deduplicated.union(docs.filter(isnull("doc_id")))


def _prefix_length(size: int, percent: int) -> int:
    """Return a prefix length at which two linked sets share more shingles than both may skip."""
    min_overlap = -(-percent * size // 100)
    max_match_size = 100 * size // percent
    slack = size // _SHINGLES_PER_SLACK + max_match_size // _SHINGLES_PER_SLACK
    return size - min_overlap + 1 + slack


def _compute_signatures(docs: DataFrame, order: Broadcast, percent: int) -> DataFrame:
    def build_signatures(texts: pa.Array) -> list[tuple]:
        return [
            (
                hash_shingle_set(shingles),
                len(shingles),
                shingles[: _prefix_length(len(shingles), percent)],
            )
            for shingles in order.value.ordered_sets(texts)
        ]

    return map_documents(
        docs, build_signatures, "digest binary, size long, prefix array<long>"
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its smallest ``doc_id`` as ``node``."""
    grouped = signatures.filter((col("size") > 0) & isnotnull("doc_id")).groupBy(
        "digest", "size"
    )
    return grouped.agg(
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        any_value("prefix").alias("prefix"),
    )


def _assign_buckets(sets: DataFrame) -> DataFrame:
    """Return one row per set and assigned bucket, with the bucket identified by its ``anchor``."""
    entries = sets.select("node", explode("prefix").alias("shingle"))
    anchors = entries.groupBy("shingle").agg(
        F.min("node").alias("anchor"), count("*").alias("n")
    )
    with staged(anchors.filter(col("n") > 1).drop("n")) as shared:
        overlaps = (
            lookup_join(entries, shared, ["shingle"], "inner")
            .groupBy("node", "anchor")
            .count()
        )
        window = Window.partitionBy("node").orderBy("count", desc("anchor"))
        overlaps = overlaps.withColumn("ignored", F.sum("count").over(window))
        members = overlaps.join(sets.drop("prefix"), "node")
        members = members.filter(col("ignored") * _SHINGLES_PER_SLACK > col("size"))
        return materialize_to_parquet(members.drop("count", "ignored"))


def _candidates(
    docs: DataFrame, members: DataFrame, order: Broadcast, block_sets: int
) -> DataFrame:
    """Return each set that shares a bucket with another, with its ``shingles`` and ``anchors``.

    ``crowd`` is the anchor of the set's largest bucket, if it has more than ``block_sets`` sets.
    """
    buckets = members.groupBy("anchor").count().filter(col("count") > 1)
    assignments = lookup_join(members, buckets, ["anchor"], "inner")
    large_bucket = when(col("count") > block_sets, struct("count", "anchor"))
    candidates = assignments.groupBy(
        col("node").alias("doc_id"), "digest", "copies", "size"
    ).agg(
        collect_list("anchor").alias("anchors"),
        F.max(large_bucket).anchor.alias("crowd"),
    )

    def compute_shingles(texts: pa.Array) -> list[tuple]:
        return [
            (hash_shingle_set(shingles), shingles)
            for shingles in order.value.ordered_sets(texts)
        ]

    shingle_udf = make_text_udf(
        docs.sparkSession, compute_shingles, "digest binary, shingles array<long>"
    )
    sets = lookup_join(docs, candidates, ["doc_id"], "inner").withColumn(
        "own", shingle_udf(whole_text())
    )
    # An id may appear in multiple rows, with the same or different text.
    digest_matches = col("own.digest") == col("digest")
    return sets.groupBy(
        col("doc_id").alias("node"), "digest", "copies", "size", "crowd"
    ).agg(
        any_value("anchors").alias("anchors"),
        any_value(when(digest_matches, col("own.shingles")), True).alias("shingles"),
    )


def _find_cliques(candidates: DataFrame, percent: int) -> DataFrame:
    """Return the ``digest`` and ``clique`` of sets close to the centroid of their ``crowd`` bucket.

    The centroid consists of the shingles found in most sets with that ``crowd``. Two sets share
    every centroid shingle that neither is missing. They must therefore link if each one, counting
    its missing shingles twice, would still meet the threshold against a set of its own size.
    """
    members = candidates.filter(isnotnull("crowd"))
    entries = members.select("crowd", explode("shingles").alias("shingle"))
    cutoffs = members.groupBy("crowd").agg((count("*") / 2).alias("half"))
    majority = lookup_join(
        entries.groupBy("crowd", "shingle").count(), cutoffs, ["crowd"], "inner"
    )
    majority = majority.filter(col("count") > col("half"))
    centroids = majority.groupBy("crowd").agg(collect_list("shingle").alias("centre"))

    min_overlap = F.size("centre") - 2 * F.size(
        array_except("centre", "shingles")
    ).cast("long")
    is_near_centroid = (100 + percent) * min_overlap >= percent * 2 * col("size")
    clique_members = lookup_join(members, centroids, ["crowd"], "inner").filter(
        is_near_centroid
    )
    return clique_members.select("digest", col("crowd").alias("clique"))


def _compute_clique_links(sets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return each clique member's count of intra-clique ``links`` and a ``connected`` node."""
    members = sets.join(cliques, "digest")
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("connected")
    )
    links = (col("total") - col("copies")).alias("links")
    return lookup_join(members, totals, ["clique"], "inner").select(
        "node", "digest", links, "connected"
    )


def _assign_tiles(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Return one row per set and assigned tile, with the set's ``marks`` for that tile.

    A mark identifies a clique or an earlier bucket, so pairs that share one are already covered.
    In a large bucket, sets with the most frequent mark go into inner blocks, which only need to be
    compared with the outer blocks.
    """
    earlier_anchors = F.filter("anchors", lambda anchor: anchor < col("anchor"))
    marks = transform(earlier_anchors, lambda anchor: concat(lit("bucket "), anchor))
    marks = array_compact(array_append(marks, concat(lit("clique "), "clique")))
    members = candidates.withColumn("anchor", explode("anchors")).withColumn(
        "marks", marks
    )
    members = lookup_join(members, _plan_blocks(members, block_sets), ["anchor"])

    n_outer = coalesce("outer", lit(1))
    n_inner = zeroifnull("inner")
    is_inner = array_contains("marks", col("mark"))
    set_hash = xxhash64("digest")
    block = when(is_inner, n_outer + pmod(set_hash, n_inner)).otherwise(
        pmod(set_hash, n_outer)
    )
    max_other_block = when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    other_block = explode(sequence(lit(0), max_other_block))
    members = (
        members.filter(n_outer > 0)
        .withColumn("block", block)
        .withColumn("other", other_block)
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    set_columns = "node", "digest", "copies", "shingles"
    return members.select("anchor", low, high, "block", "marks", *set_columns)


def _plan_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Return each large bucket's most frequent ``mark`` and ``inner``/``outer`` block counts."""
    load = greatest("size", lit(_BLOCK_SHINGLES // block_sets)).alias("load")
    # The null mark aggregates the load of the whole bucket.
    mark = explode(array_append("marks", lit(None).cast("string"))).alias("mark")
    loads = members.select("anchor", mark, load).groupBy("anchor", "mark")
    top_mark = F.max(when(isnotnull("mark"), struct("load", "mark")))
    buckets = loads.agg(F.sum("load").alias("load")).groupBy("anchor")
    plans = buckets.agg(
        top_mark.mark.alias("mark"),
        ceil(top_mark.load / _BLOCK_SHINGLES).alias("inner"),
        ceil((F.max("load") - zeroifnull(top_mark.load)) / _BLOCK_SHINGLES).alias(
            "outer"
        ),
        (F.max("load") > _BLOCK_SHINGLES).alias("is_large"),
    )
    return plans.filter("is_large")


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the count of ``links`` and a ``connected`` node for each linked set in each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        shingles, marks = (
            tile[name].combine_chunks() for name in ("shingles", "marks")
        )
        sets = Members(
            pc.list_parent_indices(shingles).to_numpy(), shingles.flatten().to_numpy()
        )
        set_indices = pc.list_parent_indices(marks).to_numpy()
        mark_ids = marks.flatten().dictionary_encode().indices.to_numpy()
        if tile["low"][0] != tile["high"][0]:
            # Same-block pairs are compared in that block's own tile, so mark them to be skipped.
            set_indices = np.append(set_indices, np.arange(len(tile)))
            mark_ids = np.append(mark_ids, -1 - tile["block"].to_numpy())
        copies = tile["copies"].to_numpy()
        links, connected = join_similar_sets(
            sets, Members(set_indices, mark_ids), copies, percent
        )
        result = tile.select(["node", "digest"]).append_column("links", [links])
        return result.append_column("connected", tile["node"].take(connected)).filter(
            links > 0
        )

    node_type = tiles.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, digest binary, links long, connected {node_type}"
    return tiles.groupBy("anchor", "low", "high").applyInArrow(join_tile, schema)
