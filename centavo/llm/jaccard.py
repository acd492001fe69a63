"""Near-duplicate clustering by an exact Jaccard self-join of shingle sets, without materialising all matching pairs.

1. Prefilter: compute signatures for every text. A text that shares too few of them cannot have a match, which rules
   out most of a corpus.
2. Prefix filter: keep the rarest signatures of each remaining text, just enough for any matching pair to share one.
3. Group: the most typical text with a signature is its representative. Each text is compared with its *hub*, the
   representative whose signatures give it the most collisions with other texts. Texts that match their hub form its
   verified group and are known to be connected; the rest form its unverified group. The ``team`` column is the group id.
4. Verify: compare each text with the members of any other group it shares a signature with, and with its own group if
   that is unverified. Comparisons run in tiles of bounded size, each of which emits only its connected components.

To count links as well, step 4 is repeated with pairwise comparisons inside every group.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from centavo.functions.sql import aliased_columns, temp_column_name
from centavo.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from centavo.llm.partenum import PartEnum, shingle_sets
from centavo.llm.text import (
    TEXT_KEY_COLUMNS,
    WORD_CHARACTER,
    join_on_text_key,
    text_key,
)
from centavo.llm.workers import Columns, map_batches, map_groups
from centavo.operators.graph import connected_components
from centavo.operators.skew import (
    HotKeys,
    first_per_key,
    get_hot_key_threshold,
    spread_join,
)
from centavo.session import shuffle_partitions
from centavo.sources.workspace import Materializer, materialize, scratch

_BANDS = {"here": False, "above": True}
_POSTINGS_SCHEMA = "signature long, owner long, text struct<key_high long, key_low long, size long, needed long, shared long>"
_MULTIPLE_OWNERS = 0
_TILE_KEYS = ["team", "block", "lane"]
# A tile with this many shingles per side is too small to be worth splitting, regardless of the number of tasks.
_SMALL_TILE_SIZE = 1 << 13
_SETS_SCHEMA = (
    "key_high long, key_low long, size long, shingles array<long>,"
    " here array<long>, needed_here long, above array<long>, needed_above long"
)


def components(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PartEnum = PartEnum(),
    tile_shingles: int = 1 << 20,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Two rows are linked when the Jaccard similarity of their ``shingle_sets`` is at least ``scheme.percent`` percent.
    There are no false negatives, and each link is verified exactly on 64-bit shingle hashes. Null texts and texts
    without words are never linked, even to exact duplicates. Rows with a null id are included, but ``component_id`` is
    null only if every id in the component is. ``docs`` is read more than once and must not change between reads.
    ``tile_shingles`` only affects how the work is partitioned.
    """
    return _join_text_results(
        docs, _cluster_texts(docs, shingle_words, scheme, tile_shingles)
    )


def self_join(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PartEnum = PartEnum(),
    tile_shingles: int = 1 << 20,
) -> DataFrame:
    """Add the ``components`` columns and ``n_links``, the number of directly linked rows, including exact duplicates.

    Pairs are never materialised and exact duplicates are compared only once. However, the distinct texts in a cluster
    are compared pairwise, so run time is quadratic in the largest cluster. Use ``components`` if counts are not needed.
    """
    return _join_text_results(
        docs,
        _cluster_texts(docs, shingle_words, scheme, tile_shingles, count_links=True),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PartEnum = PartEnum(),
    tile_shingles: int = 1 << 20,
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id, with its columns unchanged.

    Null ids sort last, and ties are broken by row values. Rows without words are always kept.
    """
    texts = _cluster_texts(docs, shingle_words, scheme, tile_shingles)
    has_words = col("text").rlike(WORD_CHARACTER).eqNullSafe(True)
    tie_breaker = to_json(struct("*").dropFields("text")).alias("others")
    keys = [part.alias(name) for name, part in text_key().items()]
    keyed_docs = docs.filter(has_words).select(
        struct("*").alias("row"), "doc_id", tie_breaker, *keys
    )
    deduplicated = first_per_key(
        keyed_docs, TEXT_KEY_COLUMNS, ["doc_id NULLS LAST", "others"]
    ).join(texts.filter("is_first"), TEXT_KEY_COLUMNS, "left_semi")
    return deduplicated.select("row.*").union(docs.filter(~has_words))


def _join_text_results(docs: DataFrame, texts: DataFrame, *more: str) -> DataFrame:
    result_col = temp_column_name("component")
    size = col(result_col)["size"]
    component = when(size > 0, col(result_col)["component_id"]).otherwise(col("doc_id"))
    results = {"n_shingles": size, "component_id": component} | {
        name: col(result_col)[name] for name in more
    }
    return (
        join_on_text_key(docs, texts, result_col).withColumns(results).drop(result_col)
    )


def _cluster_texts(
    docs: DataFrame,
    width: int,
    scheme: PartEnum,
    tile_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each distinct text's ``size``, ``component_id``, ``is_first`` (in its component) and optional ``n_links``."""
    if width < 1:
        raise ValueError(f"shingle_words must be at least 1, got {width}")
    texts = docs.select("doc_id", "text").withColumns(text_key())
    with scratch(docs.sparkSession, "jaccard") as checkpoint:
        singletons = checkpoint(
            _prefilter_texts(texts.drop("doc_id"), width, scheme)
            .filter("is_alone")
            .drop("is_alone")
        )
        candidates = first_per_key(
            texts.drop("doc_id"), TEXT_KEY_COLUMNS, TEXT_KEY_COLUMNS
        ).join(singletons, TEXT_KEY_COLUMNS, "left_anti")
        sets = map_batches(
            candidates,
            partial(_compute_shingles_and_signatures, width=width, scheme=scheme),
            _SETS_SCHEMA,
        )
        # Assign node ids on write so that they stay stable if an executor is lost.
        sets = checkpoint(sets.withColumn("node", monotonically_increasing_id()))
        # No join key below has more than two rows per set, so small inputs can skip hot key detection.
        hot = (
            HotKeys()
            if 2 * sets.count() <= get_hot_key_threshold(docs.sparkSession)
            else None
        )
        linker = _CandidateLinker(sets, scheme.percent, tile_shingles, checkpoint, hot)
        roots = linker.roots()

        with_roots = sets.join(roots, expr("node = child"), "left").selectExpr(
            *TEXT_KEY_COLUMNS, "size", "nvl(parent, node) AS root"
        )
        min_doc_ids = texts.groupBy(*TEXT_KEY_COLUMNS).agg(
            *aliased_columns(doc_id="min(doc_id)")
        )
        ranked = with_roots.unionByName(singletons, allowMissingColumns=True).join(
            min_doc_ids, TEXT_KEY_COLUMNS
        )
        ranked = checkpoint(ranked).selectExpr(
            "*",
            f"struct(isnull(doc_id) AS is_null, doc_id, {', '.join(TEXT_KEY_COLUMNS)}) AS rank",
        )
        linked = ranked.filter("root IS NOT NULL")
        clustered = spread_join(
            linked,
            checkpoint(linked.groupBy("root").agg(*aliased_columns(first="min(rank)"))),
            ["root"],
            hot=hot,
        )
        clustered = clustered.unionByName(
            ranked.filter("root IS NULL").withColumn("first", col("rank"))
        )
        output_exprs = [
            *TEXT_KEY_COLUMNS,
            "size",
            "first.doc_id AS component_id",
            "rank = first AS is_first",
        ]
        if count_links:
            copies = checkpoint(
                texts.groupBy(*TEXT_KEY_COLUMNS).agg(
                    *aliased_columns(copies="count(*)")
                )
            )
            clustered = clustered.join(copies, TEXT_KEY_COLUMNS).join(
                linker.partners(copies), TEXT_KEY_COLUMNS, "left"
            )
            output_exprs.append(
                "if(size > 0, copies - 1 + nvl(partners, 0), 0) AS n_links"
            )
        return materialize(clustered.selectExpr(*output_exprs), "components")


def _prefilter_texts(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return each distinct text's key, size and ``is_alone``, true if it shares too few signatures to have a match.

    Each signature is shuffled with only its ``owner``, a compact surrogate key for a text and band. Counts are summed
    across exact duplicates and surrogate key collisions, which at worst leaves a false positive for later steps.
    """
    # Sort so that a retried task produces the same batches.
    postings = map_batches(
        texts.sortWithinPartitions(*TEXT_KEY_COLUMNS),
        partial(_build_postings, width=width, scheme=scheme),
        _POSTINGS_SCHEMA,
    )
    is_shared = "min(owner) OVER (PARTITION BY signature) != max(owner) OVER (PARTITION BY signature)"
    return (
        postings.selectExpr(
            "owner", "text", f"nvl(text.shared, int({is_shared})) AS shared"
        )
        .filter(f"text IS NOT NULL OR shared > 0 AND owner != {_MULTIPLE_OWNERS}")
        .groupBy("owner", "text.key_high", "text.key_low", "text.size", "text.needed")
        .agg(*aliased_columns(shared="sum(shared)"))
        .selectExpr(
            *TEXT_KEY_COLUMNS,
            "size",
            "sum(shared) OVER (PARTITION BY owner) < needed AS is_alone",
        )
        .dropna()
        .groupBy(*TEXT_KEY_COLUMNS, "size")
        .agg(*aliased_columns(is_alone="every(is_alone)"))
    )


def _build_postings(texts: pa.RecordBatch, width: int, scheme: PartEnum) -> Columns:
    """Build one row per distinct signature in a batch, plus one row of ``text`` metadata per owner.

    Signatures that are blank or repeated within the batch are counted as shared immediately, so even a very frequent
    signature or text costs only one row per batch.
    """
    texts = (
        pa.table(texts)
        .group_by([*TEXT_KEY_COLUMNS, "text"], use_threads=False)
        .aggregate([])
    )
    shingles, sizes = shingle_sets(texts["text"].combine_chunks(), width)
    tables = []
    for is_upper_band in _BANDS.values():
        band_signatures = scheme.sign(shingles, sizes, is_upper_band)
        owners = texts["key_high"].to_numpy() + is_upper_band
        signatures, inverse, frequencies = np.unique(
            band_signatures.values, return_inverse=True, return_counts=True
        )
        is_shared = band_signatures.is_blank | (frequencies[inverse] > 1)
        signature_owners = np.empty_like(signatures)
        signature_owners[inverse] = np.where(
            is_shared, _MULTIPLE_OWNERS, np.repeat(owners, band_signatures.counts)
        )
        tables.append(pa.table({"signature": signatures, "owner": signature_owners}))

        counts = {
            "needed": scheme.shared_at_least(sizes, is_upper_band),
            "shared": segment_sums(is_shared, band_signatures.counts),
        }
        metadata = pa.table(
            {name: texts[name] for name in TEXT_KEY_COLUMNS} | {"size": sizes} | counts
        ).to_struct_array()
        in_band = scheme.reaches_up(sizes) | (not is_upper_band)
        tables.append(
            pa.table({"signature": owners, "owner": owners, "text": metadata}).filter(
                in_band
            )
        )
    return pa.concat_tables(tables, promote_options="default")


def _compute_shingles_and_signatures(
    texts: pa.RecordBatch, width: int, scheme: PartEnum
) -> Columns:
    """Compute each text's shingles, its signatures, and the minimum number of signatures a match must share."""
    shingles, sizes = shingle_sets(texts["text"], width)
    columns = {name: texts[name] for name in TEXT_KEY_COLUMNS} | {"size": sizes}
    for band, is_upper_band in _BANDS.items():
        band_signatures = scheme.sign(shingles, sizes, is_upper_band)
        columns |= {
            band: to_list_array(band_signatures.values, band_signatures.counts),
            f"needed_{band}": scheme.shared_at_least(sizes, is_upper_band),
        }
    return columns | {"shingles": to_list_array(shingles.view(np.int64), sizes)}


class _CandidateLinker:
    """Finds the links between candidate shingle sets."""

    def __init__(
        self,
        sets: DataFrame,
        percent: int,
        tile_shingles: int,
        checkpoint: Materializer,
        hot: HotKeys | None,
    ):
        self._sets = sets
        self._percent = percent
        self._tile_shingles = tile_shingles
        self._shingles = sets.select("node", "shingles").hint("merge")
        self._keep, self._hot = checkpoint, hot

    def roots(self) -> DataFrame:
        """Map each non-root node (``child``) to the smallest node in its component (``parent``)."""
        hub_edges = self._members.filter("team >= 0")
        hub_edges = hub_edges.selectExpr(
            "greatest(node, team) AS child", "least(node, team) AS parent"
        )
        tiles = self._tiles(self._shingles, visits_itself="team < 0")
        tile_edges = map_groups(
            tiles,
            _TILE_KEYS,
            partial(_find_tile_components, percent=self._percent),
            "child long, parent long",
        )
        return connected_components(
            hub_edges.filter("child > parent").union(tile_edges), self._keep, self._hot
        )

    def partners(self, copies: DataFrame) -> DataFrame:
        """For each linked text, sum the ``copies`` of all other matching texts into ``partners``."""
        memberships = self._members.selectExpr("node", "team AS home")
        payload = self._keep(
            self._sets.select("node", "shingles", *TEXT_KEY_COLUMNS)
            .join(memberships, "node")
            .join(copies, TEXT_KEY_COLUMNS)
        )
        tiles = self._tiles(payload.hint("merge"), visits_itself="true")
        count_tile = partial(_count_tile_links, percent=self._percent)
        tile_counts = map_groups(
            tiles, _TILE_KEYS, count_tile, "key_high long, key_low long, partners long"
        )
        return tile_counts.groupBy(*TEXT_KEY_COLUMNS).agg(
            *aliased_columns(partners="sum(partners)")
        )

    @cached_property
    def _members(self) -> DataFrame:
        return self._teams(self._rarest_signatures(self._with_excess()))

    def _with_excess(self) -> DataFrame:
        """Add ``oddness``, the fraction of shingles unique to a set, and ``excess``. Drop sets that cannot match.

        ``excess`` measures how far the unique shingles exceed the set's half of the difference allowed in a matching
        pair, so two matching sets have a total excess of at most 0. This prunes texts generated from the same template.
        """
        postings = self._sets.selectExpr("node", "explode(shingles) AS shingle")
        shingle_counts = postings.groupBy("shingle").agg(
            *aliased_columns(node="min(node)", holders="count(*)")
        )
        unique_counts = self._keep(
            shingle_counts.filter("holders = 1")
            .groupBy("node")
            .agg(*aliased_columns(private="count(*)"))
        )
        excess = f"{100 + self._percent} * private - {100 - self._percent} * size"
        return (
            self._sets.join(unique_counts, "node", "left")
            .fillna(0, "private")
            .filter(f"size > 0 AND 100 * private <= {100 - self._percent} * size")
            .selectExpr("*", "private / size AS oddness", f"{excess} AS excess")
        )

    def _rarest_signatures(self, sets: DataFrame) -> DataFrame:
        """Drop each set's unshared and most frequent ``signatures``, and choose its ``hub``.

        Matching sets share at least ``needed`` signatures, so both keep the rarest one after dropping ``needed - 1``.

        A set must probe every group it shares a signature with, so a large cluster needs to converge on few hubs. Each
        signature's vote for its representative is therefore weighted by the number of other sets that have it, which
        stops a chance collision or a close duplicate from splitting a set off from its cluster. The choice of hubs
        only affects how the work is partitioned, never which links are found.
        """
        bands = "stack(2, false, here, needed_here, true, above, needed_above) AS (up, signatures, needed)"
        postings = sets.selectExpr("node", "size", "oddness", "excess", bands)
        postings = postings.withColumn("signature", explode("signatures")).drop(
            "signatures"
        )
        buckets = postings.groupBy("signature").agg(
            *aliased_columns(holders="count(*)", hub="min(struct(oddness, node))")
        )
        frequency_rank = (
            "row_number() OVER (PARTITION BY node, up ORDER BY holders DESC, signature)"
        )
        collision_count = "sum(holders - 1) OVER (PARTITION BY node, up, hub.node)"
        return self._keep(
            spread_join(
                postings,
                buckets.filter("holders > 1").hint("merge"),
                ["signature"],
                hot=self._hot,
            )
            .selectExpr("*", f"{frequency_rank} AS commonness")
            .filter("commonness >= needed")
            .selectExpr("*", f"{collision_count} AS meetings")
            .groupBy("node", "size", "excess")
            .agg(
                *aliased_columns(
                    signatures="collect_list(signature)",
                    hub="min(struct(-meetings, hub)).hub.node",
                )
            )
        )

    def _teams(self, members: DataFrame) -> DataFrame:
        """Add ``team`` (``hub`` if the set matches its hub, else ``~hub``) and ``load``, the group's total shingles."""
        member_shingles = members.select("node", "hub").join(self._shingles, "node")
        hub_shingles = self._shingles.toDF("hub", "theirs")
        intersection_size = "bigint(size(array_intersect(shingles, theirs)))"
        total_size = "bigint(size(shingles)) + size(theirs)"
        is_similar = f"node = hub OR {100 + self._percent} * {intersection_size} >= {self._percent} * ({total_size})"
        hub_pairs = spread_join(
            member_shingles, hub_shingles, ["hub"], hot=self._hot, salt="hash(node)"
        )
        group_expr = f"if({is_similar}, hub, ~hub) AS team"
        memberships = self._keep(
            hub_pairs.selectExpr("node", "size(shingles) AS size", group_expr)
        )
        group_loads = memberships.groupBy("team").agg(
            *aliased_columns(load="sum(size)")
        )
        return self._keep(
            members.join(
                spread_join(
                    memberships.drop("size"), group_loads, ["team"], hot=self._hot
                ),
                "node",
            )
        )

    def _tiles(self, payload: DataFrame, visits_itself: str) -> DataFrame:
        """Assign the ``payload`` rows to tiles, each pairing a ``block`` of a group with a ``lane`` of its probing sets.

        ``is_host`` marks the block, which is the build side. When two groups share a signature, the one with the smaller
        load is the probe side. Each side is limited to roughly ``tile_shingles`` shingles, or to one task's share of all
        probe shingles if that is smaller.
        """
        members = self._members
        postings = members.selectExpr(
            "node", "size", "excess", "team", "load", "explode(signatures) AS signature"
        )
        signature_groups = postings.groupBy(
            "signature", *aliased_columns(host="team", host_load="load")
        ).agg(*aliased_columns(least="min(excess)"))
        should_probe = f"load < host_load OR load = host_load AND (team < host OR team = host AND {visits_itself})"
        probes = self._keep(
            spread_join(
                postings, signature_groups.hint("merge"), ["signature"], hot=self._hot
            )
            .filter(f"({should_probe}) AND excess + least <= 0")
            .selectExpr("node", "size", "host AS team", "host_load AS load")
            .distinct()
        )
        shingles_per_task = (
            probes.agg(F.sum("size")).first()[0] or 0
        ) // shuffle_partitions(probes.sparkSession)
        shingles_per_side = min(
            self._tile_shingles, max(_SMALL_TILE_SIZE, shingles_per_task)
        )
        lane_counts = probes.groupBy("team").agg(
            *aliased_columns(lanes=f"ceil(sum(size) / {shingles_per_side})")
        )

        def assign_tiles(
            sets: DataFrame, is_build_side: bool, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            with_tile_counts = spread_join(
                sets.select("node", "team", "load"),
                lane_counts,
                ["team"],
                hot=self._hot,
            )
            with_tile_counts = with_tile_counts.selectExpr(
                "*", f"ceil(load / {shingles_per_side}) AS blocks"
            )
            return with_tile_counts.join(payload, "node").selectExpr(
                *payload.columns,
                "team",
                f"{is_build_side} AS is_host",
                f"pmod(xxhash64(node), {hashed_axis}s) AS {hashed_axis}",
                f"explode(sequence(0, {replicated_axis}s - 1)) AS {replicated_axis}",
            )

        return assign_tiles(members, True, "block", "lane").unionByName(
            assign_tiles(probes, False, "lane", "block")
        )


def _iter_similarity_masks(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each probe row in a tile, with a mask of the build-side rows it matches."""
    is_build_side = tile["is_host"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _IntersectionCounter(sets.flatten(), sizes)
    for probe_index in np.flatnonzero(~is_build_side):
        yield probe_index, is_build_side & (
            (100 + percent) * overlaps.of(probe_index)
            >= percent * (sizes + sizes[probe_index])
        )


def _find_tile_components(tile: pa.Table, percent: int) -> Columns:
    """Map each non-root node to the smallest node it is connected to within a tile."""
    nodes = tile["node"].to_numpy()
    labels = nodes.copy()
    for probe_index, is_similar in _iter_similarity_masks(tile, percent):
        labels_to_merge = np.unique(np.append(labels[is_similar], labels[probe_index]))
        if len(labels_to_merge) > 1:
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]
    return {"child": nodes[labels < nodes], "parent": labels[labels < nodes]}


def _count_tile_links(tile: pa.Table, percent: int) -> Columns:
    """For each set in a tile, sum the ``copies`` of its matches within that tile."""
    nodes, copies, source_groups, tile_groups = (
        tile[name].to_numpy() for name in ("node", "copies", "home", "team")
    )
    link_counts = np.zeros(len(tile), np.int64)
    for probe_index, is_similar in _iter_similarity_masks(tile, percent):
        is_match = is_similar & (nodes != nodes[probe_index])
        link_counts[probe_index] += copies[is_match].sum()
        # Pairs within a group are probed in both directions, so update only the probe side to avoid double counting.
        if source_groups[probe_index] != tile_groups[probe_index]:
            link_counts[is_match] += copies[probe_index]
    return (
        tile.select(TEXT_KEY_COLUMNS)
        .append_column("partners", pa.array(link_counts))
        .filter(link_counts > 0)
    )


class _IntersectionCounter:
    """Computes set intersection sizes, using bitmasks for frequent elements and an inverted index for the rest."""

    def __init__(self, elements: pa.Array, sizes: np.ndarray):
        ids = elements.dictionary_encode().indices.to_numpy()
        set_indices = parent_indices(sizes)
        frequencies = np.bincount(ids)
        is_frequent = (frequencies > 1) & (8 * frequencies > len(sizes))
        in_mask = is_frequent[ids]
        in_index = ((frequencies > 1) & ~is_frequent)[ids]

        bits = np.zeros((len(sizes), 64 * (is_frequent.sum() // 64 + 1)), bool)
        bits[set_indices[in_mask], (np.cumsum(is_frequent) - 1)[ids[in_mask]]] = True
        self._masks = np.packbits(bits, axis=1).view(np.uint64)

        self._ids = ids[in_index]
        self._id_bounds = counts_to_offsets(segment_sums(in_index, sizes))
        self._holders = set_indices[in_index][np.argsort(self._ids)]
        self._holder_counts = np.bincount(self._ids)
        self._holder_starts = counts_to_offsets(self._holder_counts)

    def of(self, number: int) -> np.ndarray:
        """Return the intersection size of the set at index ``number`` with every other set."""
        ids = self._ids[self._id_bounds[number] : self._id_bounds[number + 1]]
        postings = self._holders[
            concat_ranges(self._holder_starts[ids], self._holder_counts[ids])
        ]
        frequent_overlaps = np.bitwise_count(self._masks & self._masks[number]).sum(
            axis=1, dtype=np.int64
        )
        return frequent_overlaps + np.bincount(postings, minlength=len(self._masks))
