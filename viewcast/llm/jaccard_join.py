"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set emits its segment subsets (``pigeonhole``). A set with enough unique segments has a
   zero-cost allocation and cannot match. This prunes most of a corpus without shuffling its text.
3. The remaining sets are indexed with their one-deletion neighbours and probe their cheapest
   posting lists.
4. Sets with the same leading candidate are grouped into blocks of bounded size. Two blocks are
   paired only if one probes a posting list containing the other. A task then verifies the
   candidates of each block pair.

Document pairs are never shuffled, and large near-duplicate clusters are spread over many tasks.
Counting a cluster's links takes work proportional to its candidate pairs. Finding only the
duplicates to drop skips pairs that are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from viewcast.functions.names import column_named
from viewcast.llm import verification
from viewcast.llm.arrays import to_struct_array
from viewcast.llm.blocks import (
    BLOCK_SHINGLES,
    find_candidate_block_pairs,
    apply_to_block_pairs,
    assign_blocks,
    find_cross_component_block_pairs,
    build_tree_block_pairs,
)
from viewcast.llm.frames import (
    beside,
    deduplicate_by_id,
    scratch_folder,
    materialize,
    materialize_with_metrics,
    clean_text_column,
)
from viewcast.llm.kernels import apply_kernel
from viewcast.llm.pigeonhole import Similarity
from viewcast.llm.shingles import Shingles
from viewcast.llm.signature_index import choose_probes, count_shared_segments
from viewcast.operators.identity import connected_components
from viewcast.operators.joins import join_lookup

_MAX_BLOCKS_SINGLE_PASS = 8
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_PROFILE_SCHEMA = (
    "size bigint, digest_a bigint, digest_b bigint, spare bigint, spare_below bigint"
)


def similarity_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components by similarity, with no false negatives.

    Returns the integer id, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``n_links`` (the number of other documents meeting the threshold, including exact duplicates).

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not
    truncated. The threshold is inclusive. Rows are deduplicated by id, keeping the text that sorts
    last. Rows with a null id match nothing and have a null component. Empty input gives empty
    output. Other columns are ignored.
    """
    deduplicated = deduplicate_by_id(documents, id_column, text_column)
    classes = JaccardJoin.of(deduplicated, similarity, id_column, text_column).classes()
    return classes.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each ``similarity_classes`` component, unchanged.

    Rows are first deduplicated by id. Texts with no words and rows with a null id are all kept.
    """
    deduplicated = deduplicate_by_id(documents, id_column, text_column)
    duplicate_ids = (
        JaccardJoin.of(deduplicated, similarity, id_column, text_column)
        .surplus()
        .toDF("key")
    )
    join_key = column_named(id_column).cast("bigint")
    return beside(deduplicated, join_key, duplicate_ids, "left_anti").select("row.*")


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join with materialized candidates, queryable as pairs or components."""

    similarity: Similarity
    profiles: DataFrame
    representatives: DataFrame
    blocks: DataFrame
    block_shingles: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        similarity: Similarity = Similarity(),
        id_column: str = "doc_id",
        text_column: str = "text",
        block_shingles: int = BLOCK_SHINGLES,
    ) -> JaccardJoin:
        """Generate and materialize the join candidates. Document ids must be unique."""
        spark = documents.sparkSession
        doc_id = column_named(id_column).cast("bigint")
        texts = documents.select(
            doc_id.alias("id"), clean_text_column(text_column).alias("text")
        )
        profile = apply_kernel(
            spark, partial(_compute_profiles, similarity), col("text"), _PROFILE_SCHEMA
        )
        profiles, metrics = materialize_with_metrics(
            texts.select("id", profile.alias("set")).select("id", "set.*"),
            total=F.sum("size"),
        )
        representatives = materialize(
            _filter_valid_profiles(profiles)
            .groupBy(*_DIGEST_COLUMNS, "size", "spare", "spare_below")
            .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
        )
        texts = texts.where(col("id").isNotNull())
        shared_counts = count_shared_segments(texts, similarity, metrics["total"])
        with scratch_folder(spark) as temp_folder:
            candidates = materialize(
                _filter_candidate_sets(representatives, shared_counts), temp_folder
            )
            sets, metrics = materialize_with_metrics(
                join_lookup(texts, candidates, ["id"], "inner"),
                temp_folder,
                total=F.sum("size"),
            )
            sets_with_probes = materialize(
                choose_probes(sets, similarity, metrics["total"])
            )
        blocks = assign_blocks(sets_with_probes, block_shingles)
        return cls(similarity, profiles, representatives, blocks, block_shingles)

    def members(self) -> DataFrame:
        """Map each ``id`` to its ``representative``, the lowest id with the same shingle set."""
        duplicated_sets = self.representatives.where(col("n_copies") > 1)
        min_ids = duplicated_sets.select(*_DIGEST_COLUMNS, col("id").alias("lowest"))
        joined = join_lookup(
            self.profiles.dropna(subset="id"), min_ids, _DIGEST_COLUMNS
        )
        return joined.select("id", coalesce("lowest", "id").alias("representative"))

    def pairs(self) -> DataFrame:
        """Return each matching representative pair once: ``low``, ``high`` and compared sizes."""
        kernel = partial(verification.list_links, self.similarity)
        block_pairs = find_candidate_block_pairs(self.blocks)
        return apply_to_block_pairs(
            self.blocks, block_pairs, kernel, verification.PAIRS_SCHEMA
        )

    def classes(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``id``."""
        summaries = self._summaries(
            self.blocks, find_candidate_block_pairs(self.blocks)
        )
        link_counts = summaries.groupBy("id").agg(F.sum("n_links").alias("n_partners"))
        n_links = col("n_copies") - 1 + coalesce("n_partners", lit(0))
        linked_sets = (
            self.representatives.join(link_counts, "id", "left")
            .join(_find_component_roots(summaries), "id", "left")
            .select(
                *_DIGEST_COLUMNS,
                coalesce("root", "id").alias("root"),
                n_links.alias("n_links"),
            )
            .where(col("n_links") > 0)
        )
        has_id = col("id").isNotNull()
        return join_lookup(self.profiles, linked_sets, _DIGEST_COLUMNS).select(
            "id",
            col("size").alias("n_shingles"),
            when(has_id, coalesce("root", "id")).alias("component_id"),
            coalesce(when(has_id, col("n_links")), lit(0)).alias("n_links"),
        )

    def surplus(self) -> DataFrame:
        """Return the duplicates to drop: every ``id`` except the lowest in each component.

        Link counts are not needed, so very large clusters can skip most block comparisons. Blocks
        are first compared along a tree, and sets connected in that pass are not compared again.
        """
        if self.blocks.where(col("n_blocks") > _MAX_BLOCKS_SINGLE_PASS).isEmpty():
            summaries = self._summaries(
                self.blocks, find_candidate_block_pairs(self.blocks)
            )
        else:
            multi_block_groups = self._by_last_leader().where(col("n_blocks") > 1)
            tree_summaries = self._summaries(
                multi_block_groups, build_tree_block_pairs(multi_block_groups)
            )
            blocks = self._by_component(_find_component_roots(tree_summaries))
            summaries = tree_summaries.union(
                self._summaries(blocks, find_cross_component_block_pairs(blocks))
            )
        exact_duplicates = self.members().where(col("id") != col("representative"))
        return exact_duplicates.select("id").union(
            _find_component_roots(summaries).select("id")
        )

    def _summaries(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        kernel = partial(verification.summarise_links, self.similarity)
        return materialize(
            apply_to_block_pairs(
                blocks, block_pairs, kernel, verification.SUMMARY_SCHEMA
            )
        )

    def _by_last_leader(self) -> DataFrame:
        """Reassign blocks to co-locate sets whose leaders are transitively connected."""
        roots = _find_component_roots(
            self.blocks.select("id", col("leader").alias("lowest"))
        )
        sets = self.blocks.drop("block", "n_blocks").join(roots, "id", "left")
        return assign_blocks(
            sets.withColumn("leader", coalesce("root", "id")), self.block_shingles
        )

    def _by_component(self, roots: DataFrame) -> DataFrame:
        """Reassign blocks so each holds either one known ``component`` or only unassigned sets."""
        components = roots.toDF("id", "component")
        sets = self.blocks.drop("block", "n_blocks").join(components, "id", "left")
        leader = struct("component", when(isnull("component"), col("leader")))
        return assign_blocks(sets.withColumn("leader", leader), self.block_shingles)


def _find_component_roots(summaries: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the lowest id in its connected component."""
    edges = summaries.where(col("id") != col("lowest")).select("id", "lowest")
    return connected_components(edges.toDF("high", "low")).toDF("id", "root")


def _compute_profiles(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    """Compute each set's size, 128-bit digest and per-band count of excess segments."""
    sets, secondary_sets = Shingles(texts, similarity.shingle_words).hashed(2)
    placements = similarity.place(sets.sizes)
    spare = np.zeros((2, len(texts)), np.int64)
    spare[placements.below.astype(int), placements.rows] = (
        placements.n_segments - placements.n_units
    )
    return to_struct_array(
        size=sets.sizes,
        digest_a=sets.digests,
        digest_b=secondary_sets.digests,
        spare=spare[0],
        spare_below=spare[1],
    )


def _filter_valid_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.where(col("id").isNotNull() & (col("size") > 0))


def _filter_candidate_sets(
    representatives: DataFrame, shared_counts: DataFrame
) -> DataFrame:
    """Keep sets whose shared segment count exceeds their spare count in at least one band."""
    digest = col("digest_a")
    placements = array(
        struct(digest.bitwiseAND(~1).alias("owner"), col("spare")),
        struct(digest.bitwiseOR(1).alias("owner"), col("spare_below").alias("spare")),
    )
    return (
        representatives.select("id", "size", "n_copies", inline(placements))
        .join(shared_counts, "owner")
        .where(col("n_shared") > col("spare"))
        .select("id", "size", "n_copies")
        .distinct()
    )
