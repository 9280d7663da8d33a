"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

1. A single scan computes each document's signature and a fingerprint of its weighted shingles.
   Documents that match on both are exact duplicates and are collapsed into one *node*.
2. Nodes whose signatures match on an entire band share a *bucket*.
3. Each bucket member is verified against the bucket's most central member. This resolves a group of
   near-duplicates of any size in linear time.
4. If a bucket still contains multiple clusters, signatures from different clusters are compared in
   tiles of bounded size, and the candidate pairs are verified.
5. Buckets too large for step 4 contain texts that share a template. Their members are re-bucketed
   by their rarest shingles, which loses no edges, and steps 3 and 4 run on the new buckets.
6. Clusters are the connected components of the verified edges.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from clippulse.llm.components import connected_components
from clippulse.llm.frames import (
    Workspace,
    join_findings,
    apply_arrow_kernel,
    map_slices,
    row_key,
    temp_column_name,
    stored,
    sanitized_text,
)
from clippulse.llm.similarity import (
    TOLERANCE,
    SimilarityConfig,
    screen_tiles,
    shingle_shares,
    sketch,
    verify_tiles,
)
from clippulse.operators.bloom import BloomFilter
from clippulse.operators.joins import join_many_to_one, join_salted
from clippulse.support.literals import create_literal_df

BLOCK_SIZE = 128

# A bucket is oversized if the members outside its largest cluster fill more blocks than this.
_LARGE_BUCKET_BLOCKS = 8

# 64-bit fingerprints collide across billions of texts, so the key also includes the signature hash.
_CONTENT_KEY = ["fingerprint", "signature_hash"]

_BUCKET_KEY = ["band", "bucket"]
_LINKS_SCHEMA = "node bigint, root bigint"


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` per row. ``class_id`` is the cluster's minimum id.

    Two documents match if the probability Jaccard similarity of their weighted shingles is at least
    the threshold, and clusters are the connected components of those matches. ASCII case,
    punctuation and whitespace are ignored. Texts without words match only identical texts, and null
    is treated as empty. Duplicate rows share a cluster. Rows with a null or duplicate id are
    clustered by text as usual; ``class_id`` is null if no member has an id. Other columns are not
    read.

    ``block_size`` limits how many texts a task holds in memory. It does not affect the result.
    """
    members = _assign_clusters(docs, similarity, block_size)
    return members.select(
        "key.doc_id", col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the lowest-id row of each cluster from ``find_duplicate_clusters``, unchanged."""
    members = _assign_clusters(docs, similarity, block_size).filter("class_size > 1")
    key_counts = members.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    action_col = temp_column_name()
    key_col = temp_column_name()
    action = when(~col("leads"), "drop").when(col("count") > 1, "keep one")
    actions = stored(
        key_counts.select("key", action.alias(action_col)).dropna(subset=action_col)
    )

    labeled = join_findings(docs, actions, {action_col: lit("keep")})
    deduped = labeled.filter(col(action_col) == "keep")
    if not actions.filter(col(action_col) == "keep one").isEmpty():
        duplicates = labeled.filter(col(action_col) == "keep one").withColumn(
            key_col, row_key()
        )
        deduped = deduped.union(duplicates.dropDuplicates([key_col]).drop(key_col))
    return deduped.drop(action_col)


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``key, leader, class_size`` per row. ``leader`` is the cluster's minimum key."""
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    schema = "fingerprint bigint, signature binary"
    sketch_cols = inline(
        array(apply_arrow_kernel(partial(sketch, similarity), schema, col("text")))
    )
    sketches = stored(
        texts.select("key", sketch_cols).withColumn(
            "signature_hash", xxhash64("signature")
        )
    )
    distinct_sketches = sketches.groupBy(_CONTENT_KEY).agg(
        F.min("key").alias("key"),
        first("signature").alias("signature"),
        count("*").alias("copies"),
    )
    # Hashing a single 64-bit value is a bijection, so node ids are unique and evenly distributed.
    node_id = xxhash64(monotonically_increasing_id())
    with Workspace(docs.sparkSession) as workspace:
        nodes = workspace.store(distinct_sketches.withColumn("node", node_id))
        roots = _LinkFinder(texts, nodes, similarity, block_size, workspace).roots()
        members = _with_root(nodes.drop("signature"), roots)
        clusters = members.groupBy("root").agg(
            F.min("key").alias("leader"), F.sum("copies").alias("class_size")
        )
        assignments = join_many_to_one(members, clusters, ["root"]).select(
            *_CONTENT_KEY, "leader", "class_size"
        )
        return join_salted(
            sketches.select("key", *_CONTENT_KEY), stored(assignments), _CONTENT_KEY
        )


class _LinkFinder:
    """Finds similarity edges between ``nodes``, each representing one distinct shingle set."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
        workspace: Workspace,
    ) -> None:
        self._texts = texts
        self._nodes = nodes
        self._similarity = similarity
        self._block_size = block_size
        self._workspace = workspace
        self._roots = create_literal_df(nodes.sparkSession, [], _LINKS_SCHEMA)

    def roots(self) -> DataFrame:
        """Return ``node, root`` for each node connected to a node with a smaller id."""
        is_oversized = col("open_blocks") > _LARGE_BUCKET_BLOCKS
        unresolved = self._link_to_centres(self._band_members())
        self._link(self._cross_tiles(unresolved.filter(~is_oversized)))
        if not unresolved.filter(is_oversized).isEmpty():
            members = self._prefix_members(
                unresolved.filter(is_oversized).select("node").distinct()
            )
            self._link(self._cross_tiles(self._link_to_centres(members)))
        return self._roots

    def _band_members(self) -> DataFrame:
        """Return ``band, bucket, node, centrality`` for LSH buckets with more than one node."""
        width = self._similarity.band_width
        band_hashes = (
            xxhash64(substring("signature", band * width + 1, width))
            for band in range(self._similarity.bands)
        )
        banded = self._nodes.select(
            "node", posexplode(array(*band_hashes)).alias(*_BUCKET_KEY)
        )
        shared_buckets = banded.groupBy(_BUCKET_KEY).count().filter("count > 1")
        members = self._workspace.store(
            join_many_to_one(banded, shared_buckets, _BUCKET_KEY)
        )
        # Among edited copies of a document, the original is the one in the largest buckets.
        centrality = F.sum("count").over(Window.partitionBy("node"))
        return members.select(*_BUCKET_KEY, "node", centrality.alias("centrality"))

    def _prefix_members(self, nodes: DataFrame) -> DataFrame:
        """Like ``_band_members``, but bucket by each shingle that may be the rarest a pair shares.

        This is prefix and positional filtering (Xiao et al., 2008). Every shingle two texts share
        is at least as frequent as their rarest shared shingle. If shingles that frequent make up
        fractions ``a`` and ``b`` of the texts' weights, their similarity is at most
        ``1 / (1 / a + 1 / b - 1)``.
        """
        texts = self._with_texts(self._with_keys(nodes)).dropDuplicates(["node"])
        shares_fn = partial(shingle_shares, self._similarity)
        shingles = self._workspace.store(
            map_slices(
                texts["text", "node"],
                shares_fn,
                "node bigint, bucket bigint, share double",
            )
        )
        shared_shingles = shingles.groupBy("bucket").count().filter("count > 1")
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        cumulative_share = F.sum("share").over(frequency_window)
        min_similarity = self._similarity.threshold - 2 * TOLERANCE
        prefixes = self._workspace.store(
            join_salted(shingles, shared_shingles, ["bucket"])
            .select(
                lit(0).alias("band"),
                "bucket",
                "node",
                cumulative_share.alias("centrality"),
            )
            .filter(col("centrality") >= min_similarity)
        )
        bucket_max = prefixes.groupBy("bucket").agg(F.max("centrality").alias("best"))
        upper_bound = 1 / (1 / col("centrality") + 1 / col("best") - 1)
        candidates = join_salted(prefixes, bucket_max, ["bucket"]).filter(
            upper_bound >= min_similarity
        )
        return self._workspace.store(candidates.drop("best"))

    def _link_to_centres(self, members: DataFrame) -> DataFrame:
        """Verify members against their bucket's centre and return unresolved members in blocks."""
        centres = members.groupBy(_BUCKET_KEY).agg(
            F.min(struct(-col("centrality"), "node"))["node"].alias("centre"),
            count("*").alias("size"),
        )
        with_centres = join_many_to_one(
            members.drop("centrality"), centres, _BUCKET_KEY
        )
        non_centres = self._workspace.store(with_centres.filter("node != centre"))
        self._link(self._star_tiles(non_centres))
        with_roots = _with_root(non_centres.filter("size > 2"), self._roots)
        return self._workspace.store(self._in_blocks(with_roots))

    def _star_tiles(self, non_centres: DataFrame) -> DataFrame:
        """Build tiles that each pair a bucket centre with a block of the other members."""
        pairs = non_centres.groupBy("node", "centre").agg(F.max("size").alias("size"))
        tile_id = xxhash64("centre", pmod("node", self._blocks(col("size")))).alias(
            "tile"
        )
        member_rows = pairs.select(tile_id, "node", array("centre").alias("partners"))
        centre_rows = (
            pairs.select(tile_id, "centre").distinct().withColumn("partners", array())
        )
        return member_rows.union(centre_rows).withColumn("root", col("node"))

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign a ``block`` to each member of a bucket that contains multiple clusters.

        Each member must be compared with the blocks numbered below ``met``. In a large bucket, the
        largest cluster gets its own blocks, numbered from ``open_blocks``, which do not need to be
        compared with each other.
        """
        cluster_sizes = members.groupBy(*_BUCKET_KEY, "root").count()
        mixed_buckets = (
            cluster_sizes.groupBy(_BUCKET_KEY)
            .agg(
                F.sum("count").alias("total"),
                F.max(struct("count", "root")).alias("main"),
            )
            .filter("total > main.count")
        )
        is_large = col("total") > self._block_size
        main_size = when(is_large, col("main.count")).otherwise(0)
        open_blocks = self._blocks(col("total") - main_size)
        main_blocks = self._blocks(main_size)
        in_main_cluster = is_large & (col("root") == col("main.root"))
        block_id = when(in_main_cluster, open_blocks + pmod("node", main_blocks))
        blocks_to_compare = open_blocks + when(in_main_cluster, 0).otherwise(
            main_blocks
        )

        return join_many_to_one(members, mixed_buckets, _BUCKET_KEY).select(
            *_BUCKET_KEY,
            "node",
            "root",
            block_id.otherwise(pmod("node", open_blocks)).alias("block"),
            blocks_to_compare.alias("met"),
            open_blocks.alias("open_blocks"),
        )

    def _cross_tiles(self, members: DataFrame) -> DataFrame:
        """Build one tile per pair of blocks, containing its cross-cluster candidate pairs."""
        signatures = members.join(self._nodes.select("node", "signature"), "node")
        paired = signatures.withColumn(
            "other", explode(sequence(lit(0), col("met") - 1))
        )
        tile_id = xxhash64(
            *_BUCKET_KEY, least("block", "other"), greatest("block", "other")
        )
        side = signum(col("block") - col("other")).cast("int")
        tiles = paired.select(
            tile_id.alias("tile"),
            "band",
            side.alias("side"),
            "node",
            "root",
            "signature",
        )
        return _by_tile(tiles).mapInArrow(
            partial(screen_tiles, self._similarity),
            "tile bigint, node bigint, root bigint, partners array<bigint>",
        )

    def _link(self, tiles: DataFrame) -> None:
        """Join texts to their tiles, verify candidate pairs and merge the matching clusters."""
        candidates = self._with_keys(tiles)
        if candidates.isEmpty():
            return
        verify = partial(verify_tiles, self._similarity)
        edges = self._workspace.store(
            _by_tile(self._with_texts(candidates)).mapInArrow(verify, _LINKS_SCHEMA)
        )
        if not edges.isEmpty():
            self._roots = connected_components(
                self._roots.union(edges), self._workspace
            )

    def _with_keys(self, rows: DataFrame) -> DataFrame:
        return self._workspace.store(
            rows.join(self._nodes.select("node", "key"), "node")
        )

    def _with_texts(self, candidates: DataFrame) -> DataFrame:
        texts = BloomFilter.build(candidates, "key").prefilter(self._texts, "key")
        return candidates.join(texts, "key").drop("key")

    def _blocks(self, member_count: Column) -> Column:
        return ceil(member_count / self._block_size)


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")
