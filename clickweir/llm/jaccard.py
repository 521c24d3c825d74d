"""Exact Jaccard similarity self-join of documents on word shingles, using grouped prefix filtering.

Follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). Shingles are sorted by ascending document
frequency, so two similar sets must share a shingle among their first few (the prefix). Sets are grouped by size
and prefix. Group pairs are pruned by size and positional filters, and only the remaining candidates are expanded
into set pairs and verified. A singleton shingle (one that occurs in only one document) can't match, so prefixes
record only their count, in `blanks`. This lets near-duplicates with different edits share a group.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by their 64-bit hashes.
A text with fewer words than the shingle length yields one shingle. Null text or text without words matches nothing.
Duplicate rows count as one document and get the same result; rows that share only a `doc_id` are different
documents. A null `doc_id` sorts last. Other columns are ignored.
"""

import hashlib
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.arrays import RaggedArray
from clickweir.llm.census import FrequencyLookup, map_with_frequencies
from clickweir.llm.components import label_connected_components
from clickweir.llm.documents import KEY_COLUMNS, as_doc_id, key_columns, keyed_rows
from clickweir.llm.link_counts import count_links
from clickweir.llm.tasks import materialize
from clickweir.llm.words import SHINGLE_WORDS, hash_shingles
from clickweir.operators.edges import relabel

PARITY_WORDS = 8

_PROFILE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "version": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "group_key": pa.binary(),
        "blanks": pa.int64(),
        "rarity": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


class JaccardJoin:
    """Link documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `threshold`."""

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = SHINGLE_WORDS,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._profiles = materialize(
            map_with_frequencies(
                documents,
                lambda block: hash_shingles(block["text"], shingle_words)
                .distinct()
                .values,
                partial(
                    _profiles, threshold=self._threshold, shingle_words=shingle_words
                ),
                _PROFILE_SCHEMA,
                bytes_per_fingerprint=6,
            )
        )
        self._sets = materialize(
            self._profiles.where(F.col("group_key").isNotNull())
            .drop(*KEY_COLUMNS)
            .dropDuplicates(["set_key"])
        )

    def components(self, with_link_counts: bool = False) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the connected component's smallest `doc_id`) per row.

        `with_link_counts` adds `n_links` as in `link_counts`, which requires comparing the members of each component.
        """
        labelled_df = self._documents.select("doc_id", *key_columns()).join(
            self._labelled, KEY_COLUMNS
        )
        columns = [
            "doc_id",
            F.col("size").alias("n_shingles"),
            as_doc_id("first.id").alias("component_id"),
        ]
        if with_link_counts:
            labelled_df = labelled_df.join(self._link_counts, KEY_COLUMNS)
            columns = [*columns, "n_links"]
        return labelled_df.join(self._firsts, "label").select(*columns)

    def representatives(self) -> DataFrame:
        """Deduplicate the input to one row per component, keeping the smallest `doc_id` and all input columns."""
        representatives_df = keyed_rows(self._documents).join(
            self._firsts.select("first.*"), KEY_COLUMNS, "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy(*KEY_COLUMNS).orderBy(
                F.xxhash64(F.col("row").cast("string"))
            )
        )
        return (
            representatives_df.withColumn("copy", row_number)
            .where("copy = 1")
            .select("row.*")
        )

    def membership(self) -> DataFrame:
        """Return `doc_id` and `class_id` (the smallest `doc_id` with an identical shingle set) per document."""
        members_df = self._profiles.join(self._classes, "set_key")
        return members_df.select(
            as_doc_id("id").alias("doc_id"), as_doc_id("class_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for every link between two `membership` classes.

        The number of links is quadratic in the size of a near-duplicate cluster. `components` avoids enumerating them.
        """
        links_df = self._all_links
        for endpoint in ("src", "dst"):
            links_df = links_df.join(
                self._classes.select("set_key", "class_id").toDF(
                    endpoint, f"{endpoint}_id"
                ),
                endpoint,
            )
        ordered_df = links_df.withColumns(
            {"low": F.least("src_id", "dst_id"), "high": F.greatest("src_id", "dst_id")}
        )
        return ordered_df.select(
            as_doc_id("low").alias("left_id"),
            as_doc_id("high").alias("right_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return `doc_id` and `n_links` (the number of other documents linked to it) per document."""
        return self._link_counts.select(as_doc_id("id").alias("doc_id"), "n_links")

    @cached_property
    def _link_counts(self) -> DataFrame:
        """Link counts per document, computed once per `kind` (same size and same non-singleton shingles)."""
        kind = F.xxhash64("size", "shared").alias("kind")
        n_shared = F.size("shared").alias("n_shared")
        kinds_df = self._profiles.where(F.col("group_key").isNotNull()).select(
            *KEY_COLUMNS, "set_key", kind, n_shared
        )
        documents_df = materialize(self._labelled.join(kinds_df, KEY_COLUMNS, "left"))
        by_kind = documents_df.where(F.col("kind").isNotNull()).groupBy(
            "label", "kind", "n_shared"
        )
        members_df = by_kind.agg(
            F.min("set_key").alias("set_key"), F.count("*").alias("weight")
        )
        counts_df = materialize(count_links(members_df, self._sets, self._threshold))
        return documents_df.join(counts_df, ["label", "kind"], "left").select(
            *KEY_COLUMNS, F.zeroifnull("n_links").alias("n_links")
        )

    @cached_property
    def _classes(self) -> DataFrame:
        return materialize(
            self._profiles.groupBy("set_key").agg(F.min("id").alias("class_id"))
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        members_df = self._sets.withColumn("label", F.col("group_key"))
        postings_df = _build_postings(members_df)
        candidates_df = self._expand(
            self._group_pairs(
                postings_df, postings_df, F.col("a.label") <= F.col("b.label")
            ),
            members_df,
        )
        return materialize(self._verify(candidates_df))

    @cached_property
    def _labelled(self) -> DataFrame:
        """The key, `size` and connected component `label` of each document.

        A linear number of likely pairs is verified first, which connects near-duplicate clusters of any size.
        The full join then skips exactly those pairs that are already connected.
        """
        seed_edges_df = materialize(
            self._verify(self._likely_pairs()).select("src", "dst")
        )
        clusters_df = label_connected_components(seed_edges_df)
        members_df = materialize(
            relabel(
                self._sets.drop("shared").withColumn("label", F.col("set_key")),
                clusters_df,
                "label",
            )
        )
        cross_edges_df = self._verify(
            self._expand(self._unconnected_groups(members_df), members_df)
        ).select("src", "dst")
        cross_edges_df = materialize(relabel(cross_edges_df, clusters_df, "src", "dst"))

        labelled_df = relabel(
            self._profiles.select(
                *KEY_COLUMNS, "size", F.col("set_key").alias("label")
            ),
            clusters_df,
            "label",
        )
        return materialize(
            labelled_df
            if cross_edges_df.isEmpty()
            else relabel(
                labelled_df, label_connected_components(cross_edges_df), "label"
            )
        )

    @cached_property
    def _firsts(self) -> DataFrame:
        return materialize(
            self._labelled.groupBy("label").agg(
                F.min(F.struct(*KEY_COLUMNS)).alias("first")
            )
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each set with the lowest-`rarity` set in its group and in each of its prefix shingles' posting lists.

        In a near-duplicate cluster this is the original document, whose shingles are the most frequent.
        """
        representative = F.min(F.struct("rarity", "set_key"))["set_key"].alias("label")
        representatives_df = materialize(
            _group_sets(
                self._sets,
                ["group_key"],
                representative,
                F.min("rarity").alias("rarity"),
            )
        )
        postings_df = _explode_prefixes(representatives_df)
        best_per_shingle_df = postings_df.groupBy("shingle").agg(
            F.min(F.struct("rarity", "label", "size", "position")).alias("b"),
            F.count("*").alias("groups"),
        )
        pairs_df = postings_df.select("shingle", F.struct("*").alias("a")).join(
            materialize(best_per_shingle_df.where("groups > 1")), "shingle"
        )
        filtered_df = pairs_df.where(self._may_reach_threshold()).select(
            "a.group_key", "b.label"
        )
        candidates_df = filtered_df.union(
            representatives_df.select("group_key", "label")
        ).distinct()
        return _deduplicate_pairs(
            self._sets.join(candidates_df, "group_key").select("set_key", "label")
        )

    def _unconnected_groups(self, members_df: DataFrame) -> DataFrame:
        """Return candidate group pairs with different labels, without self-joining a shingle's most common label."""
        postings_df = _build_postings(members_df)
        counts_by_shingle = (
            postings_df.groupBy("shingle", "label").count().groupBy("shingle")
        )
        label_stats_df = counts_by_shingle.agg(
            F.max(F.struct("count", "label"))["label"].alias("common"),
            F.count("*").alias("labels"),
        )
        postings_df = materialize(
            postings_df.join(
                materialize(label_stats_df.where("labels > 1").drop("labels")),
                "shingle",
            )
        )
        is_canonical_order = (F.col("b.label") == F.col("b.common")) | (
            F.col("a.label") < F.col("b.label")
        )
        return self._group_pairs(
            postings_df.where("label != common"), postings_df, is_canonical_order
        )

    def _group_pairs(
        self, left_df: DataFrame, right_df: DataFrame, condition: Column
    ) -> DataFrame:
        """Join postings into candidate group pairs, skipping pairs already matched on the previous prefix shingle."""
        a_df, b_df = (
            df.select("shingle", F.struct("*").alias(name))
            for df, name in ((left_df, "a"), (right_df, "b"))
        )
        previous_differs = F.coalesce(
            F.col("a.previous") != F.col("b.previous"), F.lit(True)
        )
        pairs_df = a_df.join(b_df, "shingle").where(
            condition & previous_differs & self._may_reach_threshold()
        )
        group_columns = [
            F.struct(f"{side}.group_key", f"{side}.label").alias(f"{side}_group")
            for side in "ab"
        ]
        return materialize(pairs_df.select(*group_columns).distinct())

    def _may_reach_threshold(self) -> Column:
        """Build the size and positional filters. Shingles before the first match can't add to the overlap."""
        return self._is_enough(
            F.least(F.expr("a.size - a.position"), F.expr("b.size - b.position"))
        )

    def _is_enough(self, overlap: Column) -> Column:
        union_size = F.col("a.size") + F.col("b.size") - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _expand(self, pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Expand group pairs into set pairs, pruning by an upper bound on their overlap.

        Each singleton and each differing parity bit implies a shingle that is in only one of the two sets.
        """
        for side in "ab":
            group = F.struct("group_key", "label").alias(f"{side}_group")
            member = F.struct("set_key", "size", "blanks", "parity").alias(side)
            pairs_df = pairs_df.join(members_df.select(group, member), f"{side}_group")
        hamming_distance = sum(
            F.expr(f"bit_count(a.parity[{word}] ^ b.parity[{word}])")
            for word in range(PARITY_WORDS)
        )
        max_overlap = F.floor(
            (F.expr("a.size - a.blanks + b.size - b.blanks") - hamming_distance) / 2
        )
        return _deduplicate_pairs(
            pairs_df.where(self._is_enough(max_overlap)).select(
                "a.set_key", "b.set_key"
            )
        )

    def _verify(self, pairs_df: DataFrame) -> DataFrame:
        for endpoint, side in (("src", "a"), ("dst", "b")):
            sets_df = self._sets.select(
                F.col("set_key").alias(endpoint), F.struct("size", "shared").alias(side)
            )
            pairs_df = pairs_df.join(sets_df, endpoint)
        overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("bigint")
        links_df = pairs_df.withColumn("overlap", overlap).where(
            self._is_enough(F.col("overlap"))
        )
        return links_df.select(
            "src",
            "dst",
            F.expr("overlap / (a.size + b.size - overlap)").alias("similarity"),
        )


def _deduplicate_pairs(pairs_df: DataFrame) -> DataFrame:
    pairs_df = pairs_df.toDF("one", "other").where("one != other")
    return pairs_df.select(
        F.least("one", "other").alias("src"), F.greatest("one", "other").alias("dst")
    ).distinct()


def _group_sets(
    sets_df: DataFrame, keys: list[str], *aggregations: Column
) -> DataFrame:
    return sets_df.groupBy(*keys).agg(
        *aggregations,
        *(F.first(name).alias(name) for name in ("size", "blanks", "prefix")),
    )


def _build_postings(members_df: DataFrame) -> DataFrame:
    return _explode_prefixes(_group_sets(members_df, ["group_key", "label"]))


def _explode_prefixes(groups_df: DataFrame) -> DataFrame:
    """Return one row per prefix `shingle`, with its `position` in the full set and the `previous` shingle."""
    previous_shingles = F.slice(
        F.array_prepend("prefix", F.lit(None).cast("bigint")), 1, F.size("prefix")
    )
    entries = F.posexplode(
        F.arrays_zip(
            F.col("prefix").alias("shingle"), previous_shingles.alias("previous")
        )
    )
    other_columns = [name for name in groups_df.columns if name != "prefix"]
    return groups_df.select(*other_columns, entries).select(
        *other_columns, "col.*", F.expr("blanks + pos").alias("position")
    )


def _profiles(
    block: pa.Table,
    frequencies: FrequencyLookup,
    threshold: Fraction,
    shingle_words: int,
) -> list:
    """Compute each document's size and set key, plus its group fields if its prefix has a non-singleton shingle."""
    shingle_sets = hash_shingles(block["text"], shingle_words).distinct()
    doc_frequencies = RaggedArray(
        frequencies(shingle_sets.values), shingle_sets.offsets
    )
    sizes = shingle_sets.sizes
    singleton_counts = doc_frequencies.where(doc_frequencies.values == 1).sizes
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.minimum(sizes - min_overlap + 1, sizes) - singleton_counts
    doc_keys = np.column_stack([block[name].to_numpy() for name in KEY_COLUMNS])

    set_keys, group_fields = [], []
    for row, (shingles, shingle_frequencies) in enumerate(
        zip(shingle_sets.rows(), doc_frequencies.rows())
    ):
        set_keys.append(_digest(shingles if len(shingles) else doc_keys[row]))
        if prefix_sizes[row] <= 0:
            group_fields.append((None,) * 6)
            continue
        shared = shingles[
            np.argsort(shingle_frequencies, kind="stable")[singleton_counts[row] :]
        ].view(np.int64)
        prefix = shared[: prefix_sizes[row]]
        parity = (
            np.bincount(shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) % 2
        )
        group_key = _digest(np.append(prefix, (sizes[row], singleton_counts[row])))
        rarity = (1 / shingle_frequencies).sum()
        group_fields.append(
            (
                group_key,
                singleton_counts[row],
                rarity,
                prefix,
                np.packbits(parity).view(np.int64),
                shared,
            )
        )
    return [
        block["id"],
        block["version"],
        sizes,
        set_keys,
        *map(list, zip(*group_fields)),
    ]


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
