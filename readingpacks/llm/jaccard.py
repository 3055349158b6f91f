"""Exact Jaccard self-join on documents' word shingles, using prefix filtering with the rarest tokens first.

Identical sets are deduplicated, and the rest are grouped by anchor into size-bounded blocks called *families*. Sets
are then joined to families, rather than to other sets, on prefix tokens, subject to length and positional filters.
Each set is shuffled once to every family it matches, where :mod:`readingpacks.llm.prefix_filter` filters and verifies
the candidate pairs. Each pair is therefore compared in only one task, and candidate pairs are never materialized as
rows. Anchors affect only where sets are compared, not which pairs are found.

The first token a pair shares must lie in a shorter *index prefix* of the smaller set. A token is therefore joined only
if it is in the index prefix of at least one side, so boilerplate that makes no two texts similar produces no matches.

Duplicates of a text share their digest, anchor, prefix tokens and component, so all joins on these keys are salted.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    octet_length,
    posexplode,
    struct,
    when,
)

from readingpacks.llm.linking import find_connected_components
from readingpacks.llm.prefix_filter import LINKS_SCHEMA, find_links_in_tile
from readingpacks.llm.rows import (
    SkewedKeys,
    explode_salts,
    deduplicate_by_key,
    assign_salt,
)
from readingpacks.llm.shingles import (
    may_have_min_doc_frequency,
    build_frequency_ordered_sets,
)
from readingpacks.scale import joins
from readingpacks.scale.joins import Salting, checkpoint_and_measure
from readingpacks.scale.lineage import ScratchSpace, empty_dataframe, stage_to_parquet

WORDS_PER_SHINGLE = 5
JACCARD_THRESHOLD = 0.75
BYTES_PER_FAMILY = 2 << 20

_BYTES_PER_TOKEN, _BYTES_PER_SET = 8, 1024
_MIN_SETS_FOR_SKEW_CHECK = 8
# Reserved roles for a skewed anchor: sets linked to its leader form one family, and the leader forms another.
_FOLLOWERS, _LEADER = 2**31 - 2, 2**31 - 1


class SimilarSets(NamedTuple):
    """Join result: ``members`` (``doc_id``, ``n_shingles``, ``set_id``) and ``links`` (``set_id`` < ``partner_id``)."""

    members: DataFrame
    links: DataFrame


class _SimilarityJoin:
    """Stages of a similarity join. ``sets`` has a row per document, ``distinct`` one per unique set that can match."""

    def __init__(
        self,
        docs: DataFrame,
        n_words: int,
        threshold: float,
        every_pair: bool,
        scratch: ScratchSpace,
    ) -> None:
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._every_pair = every_pair
        self._scratch = scratch
        texts = deduplicate_by_key(docs.select("doc_id", "text"))
        self.sets = scratch.stage(
            build_frequency_ordered_sets(texts, n_words, self._threshold)
        )
        shared_cols = (
            first(name).alias(name)
            for name in ("size", "anchor", "commonness", "prefix", "tokens")
        )
        by_digest = self.sets.dropna(subset=["doc_id", "digest"]).groupBy("digest")
        weight = octet_length("tokens").cast("long") + _BYTES_PER_SET
        self.distinct = scratch.stage(
            by_digest.agg(F.min("doc_id").alias("set_id"), *shared_cols).withColumn(
                "weight", weight
            )
        )

    def links(self) -> DataFrame:
        """Compute and stage the links between distinct sets."""
        assigned_sets, leader_links = self._families()
        candidates = self._scratch.stage(self._visits(assigned_sets))
        hot_families = SkewedKeys(
            candidates, ["family"], col("weight"), BYTES_PER_FAMILY
        )

        build_side = hot_families.with_n_parts(
            assigned_sets, "set_id", "n_slices"
        ).withColumn("slice", explode_salts("n_slices"))
        build_side = build_side.withColumn(
            "probe", (col("slice") == 0) & (col("family.role") < _FOLLOWERS)
        )
        probe_side = candidates.join(
            self.distinct.select("set_id", "size", "tokens"), "set_id"
        )
        probe_side = hot_families.with_n_parts(
            probe_side, "set_id", "n_slices"
        ).withColumn("slice", assign_salt("set_id", "n_slices"))
        probe_side = probe_side.withColumn("part", explode_salts("n_parts"))
        return self._meet(
            build_side, probe_side, ["family", "part", "slice"]
        ).unionByName(leader_links)

    def per_document(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Join ``labels`` to documents on ``digest``. Documents with a null digest or id use ``doc_id`` instead."""
        docs = self.sets.select("doc_id", col("size").alias("n_shingles"), "digest")
        is_singleton = col("digest").isNull() | col("doc_id").isNull()
        singletons = docs.filter(is_singleton).withColumn(label_col, col("doc_id"))
        members = docs.filter(~is_singleton)
        labelled = Salting(members, ["digest"]).join(
            members, labels.select("digest", label_col), spread_by="doc_id"
        )
        return singletons.unionByName(labelled).drop("digest")

    def _families(self) -> tuple[DataFrame, DataFrame]:
        """Assign each set a ``family``, ``part`` and ``n_parts``, and return the sets along with any leader links.

        Families are ordered by anchor weight, so sets from small groups are shuffled to large ones, not the reverse.
        """
        anchor_stats = self.distinct.groupBy("anchor").agg(
            count("*").alias("n_sets"),
            F.sum("weight").alias("anchor_weight"),
            max_by("set_id", struct("commonness", "set_id")).alias("leader_id"),
        )
        is_large = (col("n_sets") >= _MIN_SETS_FOR_SKEW_CHECK) | (
            col("anchor_weight") > BYTES_PER_FAMILY
        )
        large_anchors = checkpoint_and_measure(
            anchor_stats.filter(is_large), heaviest=F.max("anchor_weight")
        )
        anchor_salting = Salting(self.distinct, ["anchor"])
        sets = anchor_salting.look_up(
            self.distinct, large_anchors, spread_by="set_id", how="left"
        ).fillna({"anchor_weight": 1})
        sets = sets.withColumn(
            "n_parts", ceil(col("anchor_weight") / BYTES_PER_FAMILY).cast("int")
        )
        sets = sets.withColumn("part", assign_salt("set_id", "n_parts")).withColumn(
            "role", col("part")
        )

        links = empty_dataframe(sets.sparkSession, LINKS_SCHEMA)
        if (
            not self._every_pair
            and (large_anchors.figures["heaviest"] or 0) > BYTES_PER_FAMILY
        ):
            sets, links = self._follow_leaders(sets)
        is_follower = col("role") == _FOLLOWERS
        family_cols = {
            "family": struct("anchor_weight", "anchor", "role"),
            "part": when(is_follower, col("part")).otherwise(0),
            "n_parts": when(is_follower, col("n_parts")).otherwise(1),
        }
        return sets.withColumns(family_cols), links

    def _follow_leaders(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compare each skewed anchor's sets with its leader, and return the sets with updated roles and the links.

        Sets linked to the leader are already connected and need not be compared with each other. This avoids quadratic
        cost for very large groups of near duplicates.
        """
        is_skewed = col("n_parts") > 1
        is_leader = col("set_id") == col("leader_id")
        leaders = sets.filter(is_skewed & is_leader).withColumn(
            "part", explode_salts("n_parts")
        )
        non_leaders = sets.filter(is_skewed & ~is_leader)
        links = self._meet(
            leaders.withColumn("probe", lit(False)), non_leaders, ["anchor", "part"]
        )
        linked = links.select(
            explode(array(*links.columns)).alias("set_id"), lit(True).alias("linked")
        )
        role = (
            when(is_skewed & is_leader, _LEADER)
            .when(col("linked"), _FOLLOWERS)
            .otherwise(col("part"))
        )
        return (
            sets.join(
                checkpoint_and_measure(linked.distinct()).for_join(), "set_id", "left"
            ).withColumn("role", role),
            links,
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode each set's prefix into one posting per ``token``.

        ``room`` is the number of tokens from that position onward. The join ``key`` is the token if it is in the index
        prefix, and its bitwise complement otherwise.
        """
        postings = sets.select("*", posexplode("prefix").alias("place", "token"))
        n_remaining = expr(f"octet_length(tokens) DIV {_BYTES_PER_TOKEN} - place")
        token = col("token")
        is_indexed = self._reaches(n_remaining, 2 * col("size") - n_remaining)
        return postings.withColumns(
            {
                "room": n_remaining,
                "key": when(is_indexed, token).otherwise(bitwise_not(token)),
            }
        )

    def _probes(self, sets: DataFrame) -> DataFrame:
        """Return probe-side postings. All tokens probe index prefixes, and indexed tokens also probe the rest."""
        token = col("token")
        probe_keys = when(
            col("key") == token, array(token, bitwise_not(token))
        ).otherwise(array(token))
        return self._postings(sets).withColumn("key", explode(probe_keys))

    def _token_matches(self, assigned_sets: DataFrame) -> DataFrame:
        """Return a row per set, family and prefix token that could be the first the set shares with a family member."""
        by_family = self._postings(assigned_sets).groupBy("key", "family", "n_parts")
        inverted_index = by_family.agg(
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.max("room").alias("max_room"),
        )
        probes = self._probes(assigned_sets).select(
            "key", "set_id", "size", "room", "weight", col("family").alias("home")
        )
        frequent_probes = self._probes(self.distinct).filter(
            may_have_min_doc_frequency("token", joins.ROWS_PER_SALT)
        )
        return Salting(frequent_probes, ["key"]).join(
            probes, inverted_index, spread_by="set_id"
        )

    def _visits(self, assigned_sets: DataFrame) -> DataFrame:
        """Return each set's candidate families: those ordered after its own with a match that passes the filters."""
        size = col("size")
        max_overlap = least("room", "max_room")
        can_match = (
            self._reaches(col("max_size"), size)
            & self._reaches(size, col("min_size"))
            & self._reaches(max_overlap, size + col("min_size") - max_overlap)
        )
        already_compared = (col("family.role") == _LEADER) & (
            col("family.anchor") == col("home.anchor")
        )
        matches = self._token_matches(assigned_sets).filter(
            (col("home") < col("family")) & can_match & ~already_compared
        )
        return matches.select("set_id", "weight", "family", "n_parts").distinct()

    def _reaches(self, part: Column, total: Column) -> Column:
        return part * self._threshold.denominator >= total * self._threshold.numerator

    def _meet(
        self, build_side: DataFrame, probe_side: DataFrame, tile_keys: list[str]
    ) -> DataFrame:
        """Probe the build side within each tile and stage the links. Build-side rows flagged ``probe`` also probe."""
        columns = [*tile_keys, "set_id", "size", "tokens"]
        probe_side = probe_side.select(
            *columns, lit(False).alias("host"), lit(True).alias("probe")
        )
        tiles = (
            build_side.select(*columns, lit(True).alias("host"), "probe")
            .unionByName(probe_side)
            .groupBy(*tile_keys)
        )
        threshold = self._threshold
        every_pair = self._every_pair
        return self._scratch.stage(
            tiles.applyInArrow(
                lambda tile: find_links_in_tile(tile, threshold, every_pair),
                LINKS_SCHEMA,
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    n_words: int = WORDS_PER_SHINGLE,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Text is ASCII-lowercased and split on ASCII whitespace. A document's set contains its distinct shingles of
    ``n_words`` words, or a single shingle if it has fewer words. Two documents are linked if the Jaccard similarity of
    their sets is greater than or equal to ``threshold``. Pairs already known to be connected are not verified.

    Null texts and texts without words have no shingles and no links. Rows with a null id have no links and a null
    component. Rows are deduplicated by id; see :func:`readingpacks.llm.rows.deduplicate_by_key`. Empty input produces
    an empty result. A very long text is shingled in full by a single task, using 8 bytes per word.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, n_words, threshold, False, scratch)
        components = find_connected_components(join.links(), scratch).withColumnRenamed(
            "id", "set_id"
        )
        labels = join.distinct.join(components, "set_id", "left")
        labels = labels.withColumn("component_id", coalesce("component_id", "set_id"))
        return stage_to_parquet(join.per_document(labels, "component_id"))


def find_similar_sets(
    docs: DataFrame,
    n_words: int = WORDS_PER_SHINGLE,
    threshold: float = JACCARD_THRESHOLD,
) -> SimilarSets:
    """Return all pairs of linked sets, as defined in :func:`find_near_duplicate_groups`.

    Identical sets are deduplicated and identified by their smallest ``doc_id``. Near duplicates are listed pairwise,
    so a large group produces a large result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, n_words, threshold, True, scratch)
        return SimilarSets(
            stage_to_parquet(join.per_document(join.distinct, "set_id")),
            stage_to_parquet(join.links()),
        )
