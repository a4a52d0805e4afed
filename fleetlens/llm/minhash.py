"""Near-duplicate detection using MinHash signatures, LSH banding and connected components.

Texts whose signatures match on an entire band share a bucket. A candidate pair from a bucket is
verified on the full signatures and then confirmed on the full shingle sets. The pairs in a bucket
are never materialized:

1. Texts with identical shingle sets are deduplicated.
2. A bucket's pivot is the member with the most band collisions, which makes it central to its
   cluster. Each text is compared with the pivot it collides with most often. This connects a
   cluster of near duplicates of any size with one comparison per member.
3. If a bucket is still oversized, as when many texts share a template, the shingles exclusive to
   one component are counted. The resulting similarity bound prunes most texts; the remaining
   ones are compared with the most representative member.
4. Buckets that still contain several components are split into tiles of bounded size. Each tile
   compares only unconnected texts and emits only the links that merge components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    every,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    slice_batches,
    to_matrix,
    mix64,
    row_sums,
)
from fleetlens.llm.components import connected_components, with_component
from fleetlens.llm.frames import (
    nest_rows,
    id_and_text_columns,
    join_groups,
    lookup,
    apply_per_tile,
    salted_join,
    stored,
    unnest_rows,
)
from fleetlens.llm.signatures import MinHash
from fleetlens.session import materialize
from fleetlens.sources.tables import repartition_small_scan

# Target weight of a block within a bucket. A text's weight is its shingle count plus a fixed
# overhead, so a block holds at most about a million shingles or a thousand texts.
BLOCK_WEIGHT, _TEXT_WEIGHT = 1 << 20, 1 << 10
# A bucket is oversized if it has more than this many blocks outside its largest component. The
# members of that component are replicated to one tile for each such block.
MAX_OPEN_BLOCKS = 1

_MEMBER_COLUMNS = ["bucket", "id", "n_shingles"]
_SET_COLUMNS = ("set_digest", "n_shingles")
_TILE_KEY = ["bucket", "first_block", "second_block"]


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for every row.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle
    size forms a single shingle; a null or blank text has no shingles and no links. Texts are never
    truncated. The component id is the smallest id in the connected component, and that id is kept.

    Rows with the same id share their links and their component. A row with a null id has no links;
    its component is null and it is kept. Other input columns are ignored.
    """
    texts = docs.select(*id_and_text_columns(id_column, text_column))
    signed = materialize(
        _compute_signatures(repartition_small_scan(texts), scheme, "id")
    )
    valid = signed.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    members = stored(_members_of_shared_buckets(valid))
    member_texts = texts.join(
        lookup(members.select("id").distinct()), "id", "left_semi"
    ).distinct()
    candidates = materialize(
        _compute_signatures(member_texts, scheme, "id", "text").drop(*_SET_COLUMNS)
    )

    initial_links = _exact_duplicate_links(valid).union(
        _links_to_pivots(members, candidates, scheme)
    )
    components = connected_components(initial_links)
    unresolved = _unresolved_bucket_members(members, components)
    is_oversized = col("minor_blocks") > MAX_OPEN_BLOCKS
    if unresolved.filter(is_oversized).count():
        linkable = _filter_linkable_members(
            unresolved.filter(is_oversized), candidates, scheme
        )
        pivot_links = _links_to_pivots(linkable, candidates, scheme)
        components = connected_components(components.union(pivot_links))
        remaining = (
            unresolved.filter(~is_oversized)
            .select(_MEMBER_COLUMNS)
            .union(linkable.select(_MEMBER_COLUMNS))
        )
        unresolved = _unresolved_bucket_members(remaining, components)
    tile_links = stored(_links_in_tiles(_tiles(unresolved), candidates, scheme))
    if tile_links.count():
        components = connected_components(components.union(tile_links))
    return with_component(signed.select("id", "n_shingles"), components).select(
        col("id").alias(id_column),
        "n_shingles",
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`.

    If several rows share the kept id, one with the maximum text value is retained. Rows with a null
    id are always retained. ``versions`` supplies additional texts for ids in ``docs``, such as
    earlier revisions, which also contribute links.
    """
    doc_id, text = id_and_text_columns(id_column, text_column)
    texts = docs.select(doc_id, text)
    all_texts = (
        texts if versions is None else texts.union(versions.select(doc_id, text))
    )
    components = find_near_duplicates(all_texts, scheme, id_column="id")
    keep_flags = components.filter("id IS NOT NULL").select(
        "id", "kept", lit(0).alias("rows")
    )
    id_stats = keep_flags.union(texts.select("id", lit(True), lit(1)).dropna()).groupBy(
        "id"
    )
    id_stats = id_stats.agg(every("kept").alias("kept"), F.sum("rows").alias("rows"))
    duplicate_ids = lookup(id_stats.filter("NOT kept OR rows > 1").drop("rows"))
    rows = nest_rows(docs, id=doc_id, text=text)
    retained = rows.join(duplicate_ids, "id", "left_anti").select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        rows_by_id = rows.join(duplicate_ids.filter("kept"), "id", "left_semi").groupBy(
            "id"
        )
        deduplicated = rows_by_id.agg(max_by("row", struct("text")).alias("row"))
        retained = retained.union(deduplicated.select("row"))
    return unnest_rows(retained)


def _compute_signatures(
    texts: DataFrame, scheme: MinHash, *passthrough: str
) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 1 << 19):
            sets, row_offsets = scheme.shingle_sets(batch["text"]), np.arange(
                len(batch) + 1
            )
            digests = [
                row_sums(values, sets.bounds)
                for values in (sets.values, mix64(sets.values))
            ]
            new_columns = {
                "n_shingles": np.diff(sets.bounds),
                "set_digest": to_binary_array(
                    np.stack(digests, axis=1).ravel(), 2 * row_offsets
                ),
                "signature": to_list_array(
                    scheme.signatures(sets).ravel(), scheme.bands * row_offsets
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough} | new_columns
            )

    signature_ddl = "n_shingles long, set_digest binary, signature array<long>"
    return texts.mapInArrow(
        hash_batches, f"{texts.select(*passthrough).schema.toDDL()}, {signature_ddl}"
    )


def _exact_duplicate_links(signed: DataFrame) -> DataFrame:
    """Link texts with identical shingle sets to the smallest id in their group."""
    groups = signed.groupBy("set_digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicate_groups = groups.filter("first < last").drop("last")
    return join_groups(signed, duplicate_groups, "set_digest").select("id", "first")


def _members_of_shared_buckets(signed: DataFrame) -> DataFrame:
    """Return the members of buckets where distinct sets collide, with each bucket's ``pivot``."""
    distinct = signed.groupBy(*_SET_COLUMNS, "signature").agg(F.min("id").alias("id"))
    entries = distinct.select(explode("signature").alias("bucket"), "id", *_SET_COLUMNS)
    shared = join_groups(
        entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    aggregates = collect_list("bucket").alias("buckets"), F.sum(col("count") - 1).alias(
        "meetings"
    )
    texts = stored(shared.groupBy("id", *_SET_COLUMNS).agg(*aggregates))
    members = texts.select(
        explode("buckets").alias("bucket"), "id", "n_shingles", "meetings"
    )
    pivot = F.min(struct(-col("meetings"), "id"))["id"].alias("pivot")
    return join_groups(
        members.drop("meetings"), members.groupBy("bucket").agg(pivot), "bucket"
    )


def _links_to_pivots(
    members: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    def confirm_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            signatures = to_matrix(batch["signature"]), to_matrix(
                batch["pivot_signature"]
            )
            pairs = batch.filter(scheme.verified(*signatures))
            encoded = pairs["pivot_text"].dictionary_encode()
            sets, pivot_sets = map(
                scheme.shingle_sets, (pairs["text"], encoded.dictionary)
            )
            is_match = [
                scheme.confirmed(sets.of(row), pivot_sets, pivot)[0]
                for row, pivot in enumerate(encoded.indices.to_numpy()[:, None])
            ]
            yield pairs.select(["id", "pivot"]).filter(np.array(is_match, bool))

    collision_counts = members.filter("id != pivot").groupBy("id", "pivot").count()
    closest_pivot = F.min(struct(-col("count"), "pivot"))["pivot"].alias("pivot")
    pairs = lookup(collision_counts.groupBy("id").agg(closest_pivot))
    pivots = candidates.toDF("pivot", "pivot_text", "pivot_signature")
    pivots = pivots.join(lookup(pairs.select("pivot").distinct()), "pivot", "left_semi")
    joined = salted_join(candidates.join(pairs, "id"), pivots, "pivot")
    return joined.mapInArrow(confirm_pairs, "id long, pivot long")


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets with several components, with each bucket's block counts.

    ``major`` is the largest component in a bucket and is assigned its own blocks.
    """
    members = with_component(members.select(_MEMBER_COLUMNS), components)
    weight = F.sum(col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    component_weights = members.groupBy("bucket", "component").agg(weight)
    buckets = component_weights.groupBy("bucket").agg(
        max_by("component", "weight").alias("major"),
        ceil(F.max("weight") / BLOCK_WEIGHT).alias("major_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("minor_blocks"),
    )
    return stored(join_groups(members, buckets.filter("minor_blocks > 0"), "bucket"))


def _filter_linkable_members(
    members: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return members that could still link to another component, with a new ``pivot`` per bucket.

    A shingle is ``private`` if it occurs in only one component. For two texts from different
    components, private shingles count toward the union but never the intersection, which gives an
    upper bound on their Jaccard similarity.
    """

    def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            values, bounds = scheme.shingle_sets(batch["text"])
            shingles = to_list_array(values.view(np.int64), bounds)
            yield batch.drop_columns("text").append_column("shingles", shingles)

    texts = candidates.join(lookup(members.select("id", "component").distinct()), "id")
    texts = texts.select("id", "component", xxhash64("text").alias("variant"), "text")
    sets = texts.mapInArrow(
        compute_shingles, "id long, component long, variant long, shingles array<long>"
    )
    occurrences = sets.select(
        "id", "component", "variant", explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_shingles = occurrences.groupBy("shingle").agg(is_shared).filter("is_shared")
    private_counts = (
        join_groups(occurrences, shared_shingles, "shingle", how="left")
        .groupBy("id", "variant")
        .agg(count_if(col("is_shared").isNull()).alias("private"))
        .groupBy("id")
        .agg(F.min("private").alias("private"))
    )
    member_stats = members.join(lookup(private_counts), "id")
    representatives = member_stats.groupBy("bucket").agg(
        F.min(struct("private", "id")).alias("typical")
    )
    size = col("n_shingles")
    is_linkable = scheme.suffices(size - col("private"), size + col("typical.private"))
    linkable = join_groups(member_stats, representatives, "bucket").filter(is_linkable)
    return stored(linkable.select(*_MEMBER_COLUMNS, col("typical.id").alias("pivot")))


def _tiles(members: DataFrame) -> DataFrame:
    """Split unresolved buckets into block pairs, skipping pairs within the major component."""
    is_major = col("component") == col("major")
    id_hash = xxhash64("id")
    n_major = col("major_blocks")
    n_minor = col("minor_blocks")
    block = when(is_major, n_minor + pmod(id_hash, n_major)).otherwise(
        pmod(id_hash, n_minor)
    )
    partners = sequence(
        lit(0), when(is_major, n_minor).otherwise(n_minor + n_major) - 1
    )
    replicated = members.select(
        "bucket",
        "id",
        "component",
        block.alias("block"),
        explode(partners).alias("partner"),
    )
    pair = "block", "partner"
    tiles = replicated.withColumns(
        {"first_block": least(*pair), "second_block": greatest(*pair)}
    )
    return tiles.drop("partner")


def _links_in_tiles(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Find links within tiles, verifying signatures first to shuffle text only for likely matches."""
    columns = tiles.columns

    def verify_signatures(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        has_partner = np.zeros(len(tile), bool)
        for row, partners in _verified_partners(
            tile, tile["component"].to_numpy(), scheme
        ):
            has_partner[row] = has_partner[partners] = True
        if has_partner.any():
            yield tile.select(columns).filter(has_partner)

    def confirm_links(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = scheme.shingle_sets(tile["text"])
        before = tile["component"].to_numpy()
        after = before.copy()
        for row, partners in _verified_partners(tile, after, scheme):
            matches = partners[scheme.confirmed(sets.of(row), sets, partners)]
            after[np.isin(after, after[matches])] = after[row]
        yield pa.record_batch({"before": before, "after": after}).filter(
            before != after
        )

    signed = tiles.join(candidates.drop("text"), "id")
    verified = apply_per_tile(
        signed,
        _TILE_KEY,
        verify_signatures,
        ", ".join(f"{name} long" for name in columns),
    )
    return apply_per_tile(
        verified.join(candidates, "id"),
        _TILE_KEY,
        confirm_links,
        "before long, after long",
    )


def _verified_partners(
    tile: pa.RecordBatch, components: np.ndarray, scheme: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with its signature-verified matches in other components.

    The caller may merge ``components`` in place during iteration. A pair that shares several
    buckets is handled only in the first of them.
    """
    signatures = to_matrix(tile["signature"])
    blocks = tile["block"].to_numpy()
    band = tile["bucket"].to_numpy()[:1].view(np.uint8)[7]
    first_block = tile["first_block"][0].as_py()
    second_block = tile["second_block"][0].as_py()
    second_rows = np.flatnonzero(blocks == second_block)
    for row in np.flatnonzero(blocks == first_block):
        partners = (
            second_rows[second_rows > row]
            if first_block == second_block
            else second_rows
        )
        partners = partners[components[partners] != components[row]]
        partners = partners[
            (signatures[partners, :band] != signatures[row, :band]).all(axis=1)
        ]
        partners = partners[scheme.verified(signatures[partners], signatures[row])]
        if len(partners):
            yield row, partners
