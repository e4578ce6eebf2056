"""Group near-duplicate documents by SimHash, using Golay-code keys to generate candidates.

Documents with identical fingerprints are collapsed before any join, so a group of duplicates costs only one row.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.corpus import (
    select_id_and_text,
    drop_null_ids,
    deduplicate_by_id,
    passthrough_columns,
)
from wedgework.llm.golay import MAX_DISTANCE, GolayDecoder
from wedgework.llm.words import lengths_to_offsets, make_text_udf
from wedgework.operators.components import connected_components
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import HotKeys, join_by_size, skew_join, task_count

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
# Buckets up to this size are self-joined. With 30 billion unrelated texts, the densest bucket type holds about 150.
BUCKET_LIMIT = 256
LOCAL_EDGE_THRESHOLD = 10_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a ``bigint``.

    ASCII letters are lowercased, the text is split on ASCII whitespace, and each shingle of ``shingle_words`` words is
    hashed with XXH64. A bit is set if it is set in more than half of the hashes, so a tie gives 0. A shorter text is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return make_text_udf(
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, n_rows``, with one row per document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each component is labeled with
    its smallest ``doc_id``. Null and empty texts are grouped like any others. The ``n_rows`` rows sharing a ``doc_id``
    count as one document, using their minimum fingerprint. Long texts are not truncated. Rows with a null ``doc_id``
    are dropped, other columns are ignored, and empty input produces no rows.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance, bucket_limit)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group ``doc_id, fingerprint`` rows as in ``group_near_duplicates``. ``bucket_limit`` affects only performance."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys are sure to find a link only up to {MAX_DISTANCE} differing bits"
        )
    unique_docs = store(
        deduplicate_by_id(fingerprints.select("doc_id", "fingerprint"))
    ).frame
    vertices = store(
        aggregate(
            unique_docs, ["fingerprint"], vertex_id="min(doc_id)", n_docs="count(1)"
        )
    )
    edges = store(_build_similarity_edges(vertices, max_distance, bucket_limit))
    components = connected_components(edges.frame, LOCAL_EDGE_THRESHOLD)

    with_components = join_by_size(vertices.frame, components, ["vertex_id"], "left")
    labels = vertices.with_frame(
        with_components.selectExpr(
            "fingerprint", "nvl(component_id, vertex_id) AS component_id"
        )
    )
    hot_keys = HotKeys(vertices.frame, ["fingerprint"], weight="n_docs")
    return skew_join(unique_docs, labels, ["fingerprint"], hot=hot_keys).select(
        "doc_id", "fingerprint", "component_id", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, breaking ties by ascending text."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicates = groups.selectExpr(
        "doc_id", "doc_id = component_id AS stays", "n_rows"
    ).where("NOT stays OR n_rows > 1")
    flagged = store(duplicates, n_repeated="count_if(stays)")
    canonical_docs = join_by_size(
        drop_null_ids(docs),
        flagged.where("NOT stays").select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    if not flagged.metrics["n_repeated"]:
        return canonical_docs.select(*passthrough_columns(docs))
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    numbered = canonical_docs.select(
        F.struct(*passthrough_columns(docs)).alias("payload"),
        row_num.alias("repeat_no"),
    )
    return numbered.where("repeat_no = 1").select("payload.*")


def _build_similarity_edges(
    vertices: Sized, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Build edges ``u, v`` between distinct fingerprints that give the same components as an all-pairs comparison."""
    repartitioned = vertices.frame.repartition(
        task_count(vertices.frame.sparkSession, vertices.n_rows * 16), "fingerprint"
    )
    keyed = repartitioned.select(
        "fingerprint", "vertex_id", F.explode(_golay_keys("fingerprint")).alias("key")
    )
    buckets = store(
        aggregate(keyed, ["key"], n_members="count(1)").where("n_members > 1")
    )
    members = store(
        skew_join(
            keyed,
            buckets,
            ["key"],
            hot=HotKeys(buckets.frame, ["key"], weight="n_members"),
        )
    ).frame

    small_bucket_members = members.where(f"n_members <= {bucket_limit}")
    left = small_bucket_members.selectExpr(
        "key", "fingerprint AS u_bits", "vertex_id AS u"
    )
    right = small_bucket_members.selectExpr(
        "key", "fingerprint AS v_bits", "vertex_id AS v"
    )
    verified_pairs = left.join(right, "key").where(
        f"u < v AND bit_count(u_bits ^ v_bits) <= {max_distance}"
    )
    large_bucket_members = (
        members.where(f"n_members > {bucket_limit}")
        .select("fingerprint", "vertex_id")
        .distinct()
    )
    return (
        verified_pairs.select("u", "v")
        .union(_link_oversized_buckets(large_bucket_members, max_distance))
        .distinct()
    )


def _link_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Connect the members of oversized buckets exactly, without a pairwise self-join.

    Two fingerprints within Hamming distance 2 are both within distance 1 of some midpoint. At most 65 fingerprints
    share a midpoint, and all are within distance 2 of each other, so connecting each to the one closest to the
    midpoint is sufficient.
    """
    bit_flips_expr = "explode(array_prepend(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)) AS flip"
    midpoints = members.selectExpr("*", bit_flips_expr).selectExpr(
        "*", "fingerprint ^ flip AS midpoint", "bit_count(flip) AS steps"
    )
    groups = aggregate(
        midpoints,
        ["midpoint"],
        members="sort_array(collect_list(struct(steps, vertex_id)))",
    )
    star_edges = groups.where("size(members) > 1").selectExpr(
        "members[0] AS hub", "inline(slice(members, 2, 64))"
    )
    return star_edges.where(f"hub.steps + steps <= {max_distance}").selectExpr(
        "hub.vertex_id AS u", "vertex_id AS v"
    )


def _golay_keys(fingerprint_col: str) -> Column:
    decoder = GolayDecoder()

    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = decoder.keys(fingerprints.to_numpy())
        return pa.ListArray.from_arrays(
            lengths_to_offsets((keys >= 0).sum(axis=1)).astype(np.int32),
            keys[keys >= 0],
        )

    return F.arrow_udf(compute_keys, "array<bigint>")(fingerprint_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row_idx, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_votes = np.zeros(64, np.int64)
        while (
            hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")
        ).size:
            bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
        majority_bits[row_idx] = bit_votes > 0
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
