"""Near-duplicate detection: DartMinHash signatures, LSH banding, exact verification and connected components.

Any two texts that share a bucket and meet the similarity threshold end up in the same component, without
materialising all pairs in the bucket:

1. Identical texts collapse into one node, so a group of exact duplicates costs no more than one document.
2. Each bucket member is compared with the bucket's leader, its most central member. This links most of a
   near-duplicate group at a cost linear in its size.
3. If the other members (the followers) still span several components, those with too many unique shingles to
   match any other are pruned. This removes texts that only share a passage.
4. Remaining members outside the largest component are compared with all the others, block by block. Each block
   pair emits only enough edges to span its matches, and only edges between different components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from footfall.graph.contraction import relabel_nodes
from footfall.llm.classes import linked_classes, label_connected_components
from footfall.llm.copy_groups import build_duplicate_groups
from footfall.llm.corpus import CheckpointManager, document_key, sanitise_text
from footfall.llm.darts import dart_minhash
from footfall.llm.ragged import matrix_to_list_array
from footfall.llm.shingles import SHINGLE_WORDS, count_shingles, random_at_index
from footfall.llm.similarity import (
    hash_shingle_occurrences,
    compute_pair_similarities,
    find_similar_pairs,
)
from footfall.llm.workers import apply_batch_udf
from footfall.operators.hot_keys import join_skewed

# Unit of block capacity (``places``): a text uses one unit, plus one for every this many bytes.
_POSITION_BYTES = 4096

_FOLLOWER_COLUMNS = ("bucket", "node", "class", "places")


@dataclass(frozen=True)
class NearDuplicateFinder:
    """Finds texts whose count-weighted shingles have a Jaccard similarity of at least ``threshold``.

    With the default bands, LSH misses 1 in 17,000 pairs at similarity 0.8 and 1 in four million at 0.85.
    ``block_places`` and ``task_links`` limit the work per task and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 6
    block_places: int = 512
    task_links: int = 250_000

    def buckets(self, text: Column | str) -> Column:
        """Return an array with the text's LSH bucket for each band."""
        return apply_batch_udf(
            self._buckets, sanitise_text(text), "array<long>", rows=128
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return groups of transitively linked near duplicates, for ``label_duplicates`` or ``drop_duplicates``.

        Every edge is verified against the full texts. Identical texts always share a group, as do all null,
        empty and blank texts. Duplicate rows of a document count towards its group's size.
        """
        content_hash = unhex(left(sha2(sanitise_text(), 256), lit(32)))
        texts = docs.select(
            document_key().alias("document"),
            content_hash.alias("content"),
            sanitise_text().alias("text"),
        )
        with CheckpointManager(docs.sparkSession, "near-copies") as checkpoints:
            bucketed = checkpoints.save(
                texts.select(
                    "document", "content", self.buckets("text").alias("buckets")
                )
            )
            deduplicated = bucketed.select("content", "buckets").dropDuplicates(
                ["content"]
            )
            nodes = checkpoints.save(
                deduplicated.withColumn("node", monotonically_increasing_id())
            )
            members = checkpoints.save(
                _assign_bucket_leaders(checkpoints.save(_find_shared_buckets(nodes)))
            )
            candidates = checkpoints.save(
                _get_node_texts(nodes.join(members, "node", "left_semi"), texts)
            )

            leader_components = linked_classes(
                self._links_to_leaders(members, candidates),
                checkpoints,
                self.task_links,
            )
            unresolved = checkpoints.save(
                _find_unresolved_followers(
                    _get_followers(members, candidates, leader_components)
                )
            )
            shingle_counts = checkpoints.save(
                self._shareable(candidates.join(unresolved, "node", "left_semi"))
            )
            eligible = checkpoints.save(
                self._hopeful(unresolved.join(shingle_counts, "node"))
            )
            block_components = linked_classes(
                self._links_in_blocks(_find_unresolved_followers(eligible), candidates),
                checkpoints,
                self.task_links,
            )

            components = relabel_nodes(
                relabel_nodes(
                    nodes.select("content", "node"), "node", leader_components
                ),
                "node",
                block_components,
            )
            doc_counts = bucketed.groupBy("document", "content").agg(
                count("*").alias("rows")
            )
            labelled = join_skewed(doc_counts, components, "content")
            return checkpoints.result(
                checkpoints.save(
                    build_duplicate_groups(
                        checkpoints.save(labelled.drop("content")), "node"
                    )
                )
            )

    def _buckets(self, texts: pa.Array) -> pa.Array:
        num_hashes = self.bands * self.band_rows
        signatures = dart_minhash(
            *count_shingles(texts, self.shingle_words), num_hashes
        )
        banded = random_at_index(signatures, np.arange(num_hashes)).reshape(
            -1, self.bands, self.band_rows
        )
        return matrix_to_list_array(banded.sum(axis=2).view(np.int64))

    def _links_to_leaders(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        def score_pairs(pairs: pa.StructArray) -> pa.Array:
            return pa.array(
                compute_pair_similarities(*pairs.flatten(), self.shingle_words)
            )

        pairs = (
            members.filter(col("node") != col("leader"))
            .select("node", "leader")
            .distinct()
        )
        leaders = candidates.select(
            col("node").alias("leader"), col("text").alias("leader_text")
        )
        return (
            pairs.join(candidates, "node")
            .join(leaders, "leader")
            .withColumn(
                "similarity",
                apply_batch_udf(score_pairs, struct("text", "leader_text"), "double"),
            )
            .filter(col("similarity") >= self.threshold)
            .select("node", col("leader").alias("neighbour"))
        )

    def _shareable(self, texts: DataFrame) -> DataFrame:
        """Count the shingles of each ``node``: in total (``size``) and those also in another text (``shareable``)."""

        def hash_shingles(batch: pa.Array) -> pa.Array:
            return hash_shingle_occurrences(batch, self.shingle_words).to_lists()

        # Append a unique sentinel element so that every node has an output row.
        elements = explode(array_append("hashes", xxhash64("node"))).alias("element")
        return (
            texts.withColumn(
                "hashes", apply_batch_udf(hash_shingles, col("text"), "array<long>")
            )
            .withColumn("size", F.size("hashes"))
            .select("node", "size", elements)
            .groupBy("element")
            .agg(
                F.min("node").alias("node"),
                F.min("size").alias("size"),
                count("*").alias("holders"),
            )
            .filter(col("holders") == 1)
            .groupBy("node", "size")
            .agg((col("size") + 1 - count("*")).alias("shareable"))
        )

    def _hopeful(self, followers: DataFrame) -> DataFrame:
        """Keep the followers with enough shared shingles to have a near duplicate in their bucket.

        Sets of sizes a and b with similarity t overlap in t * (a + b) / (1 + t) elements. Here b is at least t * a,
        and at least the smallest size in the bucket.
        """
        size = col("size")
        min_overlap = (
            self.threshold
            * (size + greatest("smallest", self.threshold * size))
            / (1 + self.threshold)
        )
        with_min_size = join_skewed(
            followers,
            followers.groupBy("bucket").agg(F.min(size).alias("smallest")),
            "bucket",
        )
        return with_min_size.filter(col("shareable") >= floor(min_overlap)).select(
            *_FOLLOWER_COLUMNS
        )

    def _links_in_blocks(
        self, unresolved: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return edges between components that have near-duplicate members in the same bucket.

        Each bucket is hash-partitioned into blocks. The blocks of members outside the largest component
        (``is_loose``) are numbered first, and each of them is compared with every block.
        """
        num_loose_blocks, num_settled_blocks = (
            ceil(col(name) / self.block_places) for name in ("loose", "settled")
        )
        member_hash = xxhash64("bucket", "node")
        is_loose = col("is_loose")
        block = when(is_loose, pmod(member_hash, num_loose_blocks)).otherwise(
            num_loose_blocks + pmod(member_hash, num_settled_blocks)
        )
        num_partners = num_loose_blocks + when(is_loose, num_settled_blocks).otherwise(
            0
        )

        def find_spanning_edges(block_pair: pa.Table) -> pa.Table:
            components = block_pair["class"].to_numpy()
            pairs = find_similar_pairs(
                block_pair["text"].combine_chunks(), self.shingle_words, self.threshold
            )
            roots = components[label_connected_components(len(components), *pairs)]
            return pa.table(
                {
                    "node": components[roots != components],
                    "neighbour": roots[roots != components],
                }
            )

        return (
            unresolved.join(candidates, "node")
            .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
            .select(
                "bucket",
                sort_array(array(block, "partner")).alias("blocks"),
                "class",
                "text",
            )
            .groupBy("bucket", "blocks")
            .applyInArrow(find_spanning_edges, "node long, neighbour long")
            .distinct()
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node`` and the bucket size (``nodes``) for buckets with more than one node."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("nodes"))
    return join_skewed(members, bucket_sizes.filter(col("nodes") > 1), "bucket")


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return ``bucket, node, leader``. The leader has the largest total bucket size, so is likeliest to match the rest."""
    scored = members.withColumn(
        "company", F.sum("nodes").over(Window.partitionBy("node"))
    )
    leaders = scored.groupBy("bucket").agg(
        F.max(struct("company", "node")).node.alias("leader")
    )
    return join_skewed(members.drop("nodes"), leaders, "bucket")


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``node, text, places`` for the given nodes. Texts are deduplicated map-side before the shuffle."""
    deduplicated = texts.select("content", "text").dropDuplicates(["content"])
    size_units = floor(octet_length("text") / _POSITION_BYTES) + 1
    return deduplicated.join(nodes.select("content", "node"), "content").select(
        "node", "text", size_units.alias("places")
    )


def _get_followers(
    members: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each bucket's non-leader members with their current component (``class``) and size (``places``)."""
    labelled = relabel_nodes(
        candidates.select("node", "places", col("node").alias("class")),
        "class",
        components,
    )
    return (
        members.filter(col("node") != col("leader"))
        .join(labelled, "node")
        .select(*_FOLLOWER_COLUMNS)
    )


def _find_unresolved_followers(followers: DataFrame) -> DataFrame:
    """Return the followers of buckets whose followers span more than one component.

    ``is_loose`` marks followers outside the bucket's largest component. ``loose`` and ``settled`` are the bucket's
    total ``places`` outside and inside that component, respectively.
    """
    component_sizes = followers.groupBy("bucket", "class").agg(
        F.sum("places").alias("places")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("places", "class"))["class"].alias("largest"),
        F.max("places").alias("settled"),
        (F.sum("places") - F.max("places")).alias("loose"),
    )
    return join_skewed(
        followers, bucket_stats.filter(col("loose") > 0), "bucket"
    ).select(
        *_FOLLOWER_COLUMNS,
        (col("class") != col("largest")).alias("is_loose"),
        "loose",
        "settled",
    )
