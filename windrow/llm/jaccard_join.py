"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative (`original`).
2. Texts that match on a MinHash band share an LSH bucket. Large buckets are split into blocks, and
   each pair of blocks forms a tile, so no task holds more than two blocks of a bucket.
3. Within each tile, Bayesian pruning on the signatures selects the candidate pairs.
4. Only the candidates' texts are shuffled to the tile, where their exact similarity is computed.

Pairs are never materialized outside a tile. A tile outputs one link count and one edge per text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    sqrt,
    struct,
    zeroifnull,
)

from windrow.llm import jaccard_tasks as tasks
from windrow.llm.jaccard_tasks import TILE_KEYS
from windrow.llm.minhash import SimilarityConfig
from windrow.llm.workers import map_batches
from windrow.operators.components import connected_components
from windrow.runtime import (
    materialize_lookup,
    materialize,
    force_shuffle_join,
    shuffle_partitions,
)

# Block count and block size both grow with the square root of a bucket's text count, so even
# medium buckets are spread across tasks. Blocks are capped at roughly this many texts or bytes.
_BLOCK_TEXTS = 1024
_BLOCK_BYTES = 8 * 2**20
_IS_HOT_BUCKET = "blocks > 4"
_ALL_BLOCKS = "sequence(0, blocks - 1)"

_SIGNATURES_SCHEMA = "doc_id long, content binary, size long, signature binary"
_BANDED_SCHEMA = "original long, size long, buckets array<long>"
_CANDIDATES_SCHEMA = "bucket long, low_block long, high_block long, original long, copies long, partners binary"
_VERIFIED_SCHEMA = "original long, links long, root long"


def cluster_by_jaccard(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id` and `n_links`, its number of similar documents.

    `class_id` is the smallest `doc_id` in the cluster, a connected component of the similarity
    graph. Every reported link is exact, and links per document are not capped. Links among exact
    duplicates, and among very close duplicates in a hot bucket, are counted without pairwise
    comparison. Only looser duplicates, whose pairs may fall on either side of the threshold, need
    O(n^2) comparisons, which are spread across many tasks.

    Null and blank texts have no shingles, hence no links, and form singleton clusters. Rows with a
    null `doc_id` are dropped. Rows that share a `doc_id` are treated as one document, using the
    lexicographically smallest text.
    """
    join = _SimilarityJoin(docs, similarity)
    all_tiles = join.members.withColumn("others", expr(_ALL_BLOCKS))
    if join.crowded.isEmpty():
        edges = join.links(all_tiles, join.texts)
    else:
        cliques = join.cliques()
        reblocked = _reblock_outside_largest_class(join.crowded, cliques)
        tiles = _with_class_id(
            all_tiles.filter(f"NOT {_IS_HOT_BUCKET}"), cliques
        ).select(reblocked.columns)
        edges = join.links(tiles.union(reblocked), join.texts).union(
            join.links_within(cliques)
        )
    link_counts = edges.groupBy("original").agg(F.sum("links").alias("links"))
    clusters = join.classes(edges).join(link_counts, "original", "left")
    n_links = zeroifnull("links") + col("copies") - 1
    return join.per_document(
        clusters.select("content", "class_id", n_links.alias("n_links"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only rows with the smallest `doc_id` in their cluster or a null id, unchanged.

    Clusters are the same as in `cluster_by_jaccard`. Since link counts are not needed, a large
    group of near-duplicates takes only linear work: blocks in a hot bucket are first compared only
    with their neighbours, which connects such a group, and then only the texts outside the bucket's
    largest cluster are compared with all the others.
    """
    join = _SimilarityJoin(docs, similarity)
    adjacent_blocks = "sequence(greatest(block - 1, 0), least(block + 1, blocks - 1))"
    paired_blocks = expr(f"if({_IS_HOT_BUCKET}, {adjacent_blocks}, {_ALL_BLOCKS})")
    edges = join.links(join.members.withColumn("others", paired_blocks), join.texts)
    clusters = join.classes(edges)
    if not join.crowded.isEmpty():
        reblocked = _reblock_outside_largest_class(join.crowded, clusters)
        new_edges = join.links(reblocked, join.crowded_texts())
        if not new_edges.isEmpty():
            clusters = join.classes(edges.union(new_edges))
    duplicates = join.per_document(clusters.select("content", "class_id")).filter(
        "doc_id <> class_id"
    )
    return docs.join(
        materialize_lookup(duplicates.select("doc_id")), "doc_id", "anti"
    ).select(docs["*"])


class _SimilarityJoin:
    """A corpus with the MinHash signatures and LSH buckets needed for the self-join.

    `members` has one row per `original` text and non-singleton `bucket`, with the text's `block`
    and the bucket's block count, `blocks`. Texts with the same `class_id` are known to be linked
    and are not compared; initially, each text has its own `class_id`.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        texts = _deduplicate_by_doc_id(docs)
        self.texts = texts.toDF("original", "text")
        self._signed = materialize(self._run(tasks.sign, texts, _SIGNATURES_SCHEMA))
        self._originals = materialize(
            self._signed.filter("content IS NOT NULL")
            .groupBy("content")
            .agg(
                F.min("doc_id").alias("original"),
                count("*").alias("copies"),
                F.max("size").alias("size"),
                any_value("signature").alias("signature"),
            )
        )
        banded = self._run(
            tasks.band, self._originals.drop("content", "copies"), _BANDED_SCHEMA
        )
        members = banded.select("original", "size", explode("buckets").alias("bucket"))
        shared_buckets = _load(members, "bucket").filter("texts > 1")
        block_counts = shared_buckets.select(
            "bucket", _num_blocks(col("texts"), col("bytes")).alias("blocks")
        )
        members = materialize(members.join(materialize_lookup(block_counts), "bucket"))
        self.members = members.selectExpr(
            "*", "pmod(xxhash64(original), blocks) AS block", "original AS class_id"
        )
        self.crowded = self.members.filter(_IS_HOT_BUCKET)

    def crowded_texts(self) -> DataFrame:
        """Return the texts that belong to at least one hot bucket."""
        hot_ids = materialize_lookup(self.crowded.select("original").distinct())
        return materialize(self.texts.join(hot_ids, "original", "semi"))

    def cliques(self) -> DataFrame:
        """Assign each `original` in a hot bucket a `class_id` shared only by mutually linked texts.

        Every text is compared with one pivot, the most central text in its buckets. Jaccard
        distance obeys the triangle inequality, so all texts within half the maximum distance of a
        pivot are linked to each other.
        """
        weights = self.crowded.groupBy("original").agg(F.sum("blocks").alias("weight"))
        leader = F.max(struct("weight", "original")).alias("leader")
        leaders = self.crowded.join(weights, "original").groupBy("bucket").agg(leader)
        pivots = (
            self.crowded.join(materialize_lookup(leaders), "bucket")
            .groupBy("original")
            .agg(F.max("leader").original.alias("pivot"))
        )
        texts = force_shuffle_join(self.crowded_texts())
        pairs = pivots.join(texts, "original").join(
            texts.toDF("pivot", "pivot_text"), "pivot"
        )
        return materialize(
            self._run(tasks.follow_pivots, pairs, "original long, class_id long")
        )

    def links_within(self, cliques: DataFrame) -> DataFrame:
        """Derive the output of `links` within each clique from its size, without comparing pairs."""
        members = cliques.join(self._originals.select("original", "copies"), "original")
        sizes = members.groupBy("class_id").agg(F.sum("copies").alias("documents"))
        return members.join(materialize_lookup(sizes), "class_id").selectExpr(
            "original", "documents - copies AS links", "class_id AS root"
        )

    def links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Pair each member's `block` with the blocks in `others`, then prune and verify the tiles."""
        signatures = force_shuffle_join(
            self._originals.select("original", "copies", "signature")
        )
        tiled = members.join(signatures, "original").withColumn(
            "other", explode("others")
        )
        tiled = tiled.select(
            "bucket",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
            "original",
            "copies",
            "block",
            "class_id",
            "signature",
        )
        candidates = self._run(
            tasks.prune, _repartition_by_tile(tiled), _CANDIDATES_SCHEMA
        )
        with_texts = force_shuffle_join(candidates).join(texts, "original")
        return materialize(
            self._run(tasks.verify, _repartition_by_tile(with_texts), _VERIFIED_SCHEMA)
        )

    def classes(self, edges: DataFrame) -> DataFrame:
        """Return each `original` with its `content`, `copies` and connected component (`class_id`)."""
        components = connected_components(
            edges.selectExpr("original AS a", "root AS b")
        )
        min_ids = materialize_lookup(
            components.groupBy("component").agg(F.min("node").alias("least"))
        )
        labels = components.join(min_ids, "component").selectExpr(
            "node AS original", "least"
        )
        return self._originals.join(labels, "original", "left").selectExpr(
            "original", "content", "copies", "coalesce(least, original) AS class_id"
        )

    def per_document(self, per_content: DataFrame) -> DataFrame:
        """Join per-content results back to documents. Blank ones are singletons with zero counts."""
        non_blank = self._signed.select("doc_id", "content").join(
            materialize_lookup(per_content), "content"
        )
        blank = self._signed.filter("content IS NULL").selectExpr(
            "doc_id", "doc_id AS class_id"
        )
        return (
            non_blank.drop("content")
            .unionByName(blank, allowMissingColumns=True)
            .fillna(0)
        )

    def _run(self, task: Callable, rows: DataFrame, schema: str) -> DataFrame:
        return map_batches(rows, partial(task, self._similarity), schema)


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one text per non-null `doc_id`. Texts are shuffled only if there are duplicate ids."""
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


def _with_class_id(members: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = members.join(
        clusters.selectExpr("original", "class_id AS known"), "original", "left"
    )
    return joined.withColumn("class_id", coalesce("known", "original"))


def _reblock_outside_largest_class(
    members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Move texts outside each bucket's largest cluster to new blocks, paired with every block."""
    labelled = _with_class_id(members, clusters)
    largest = F.max(struct("texts", "bytes", "class_id"))
    num_outer_blocks = _num_blocks(
        F.sum("texts") - largest.texts, F.sum("bytes") - largest.bytes
    )
    multi_cluster_buckets = (
        _load(labelled, "bucket", "class_id")
        .groupBy("bucket")
        .agg(largest.class_id.alias("largest"), num_outer_blocks.alias("outer_blocks"))
        .filter("outer_blocks > 0")
    )
    outer_block = "blocks + pmod(xxhash64(original), outer_blocks)"
    return labelled.join(
        materialize_lookup(multi_cluster_buckets), "bucket"
    ).selectExpr(
        "original",
        "bucket",
        "class_id",
        f"if(class_id = largest, block, {outer_block}) AS block",
        "sequence(if(class_id = largest, blocks, 0), blocks + outer_blocks - 1) AS others",
    )


def _load(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        count("*").alias("texts"), F.sum("size").alias("bytes")
    )


def _num_blocks(num_texts: Column, size: Column) -> Column:
    min_blocks = floor(sqrt(num_texts) / 5)
    return least(
        num_texts,
        ceil(greatest(min_blocks, num_texts / _BLOCK_TEXTS, size / _BLOCK_BYTES)),
    )


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    num_partitions = shuffle_partitions(rows.sparkSession)
    return rows.repartition(num_partitions, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "original"
    )
