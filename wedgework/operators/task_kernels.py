"""NumPy kernels that run inside tasks, on subgraphs whose size Spark has already bounded."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def refine_band_levels(groups: pa.Table) -> pa.Table:
    """Lower the levels of one band's items until each is the weighted h-index of its groups' levels.

    Each row represents ``weight`` groups with initial level ``cap``. The remaining columns, except ``band``, hold
    the members inside the band. A group's level is the minimum level of its members. In the result, ``was`` is the
    highest initial level among an item's groups, and ``fell`` is true if the item's level dropped below it.
    """
    members = groups.drop_columns(["band", "cap", "weight"]).columns
    ids = pa.concat_arrays(
        [chunk for column in members for chunk in column.chunks]
    ).dictionary_encode()
    n_items = len(ids.dictionary)
    # Members outside the band share a sentinel index, whose level never decreases.
    item_idx = ids.indices.fill_null(n_items).to_numpy().reshape(len(members), -1)
    group_level = groups["cap"].to_numpy().copy()
    weight = groups["weight"].to_numpy()

    in_band = item_idx < n_items
    n_rows = np.bincount(item_idx[in_band])
    row_offsets = np.cumsum(n_rows) - n_rows
    rows_by_item = (
        np.sort(item_idx[in_band].astype(np.int64) << 32 | np.nonzero(in_band)[1])
        & 0xFFFFFFFF
    )
    caps_by_item = group_level[rows_by_item]
    weights_by_item = weight[rows_by_item]
    max_cap = np.maximum.reduceat(caps_by_item, row_offsets)
    level = np.append(max_cap, np.iinfo(np.int64).max)
    support = np.add.reduceat(
        weights_by_item * (caps_by_item == np.repeat(max_cap, n_rows)), row_offsets
    )

    active = np.flatnonzero(support < max_cap)
    while active.size:
        sizes = n_rows[active]
        starts = np.cumsum(sizes) - sizes
        row_items = np.repeat(active, sizes)
        rows = rows_by_item[
            np.repeat(row_offsets[active] - starts, sizes) + np.arange(row_items.size)
        ]
        rows = rows[
            np.argsort(
                row_items * (level[active].max() + 1) - group_level[rows], kind="stable"
            )
        ]
        row_levels = group_level[rows]
        row_weights = weight[rows]
        cum_weight = np.cumsum(row_weights)
        item_cum_weight = cum_weight - np.repeat(
            (cum_weight - row_weights)[starts], sizes
        )
        level[active] = np.maximum.reduceat(
            np.minimum(row_levels, item_cum_weight), starts
        )
        support[active] = np.add.reduceat(
            row_weights * (row_levels >= level[row_items]), starts
        )

        changed_rows = _distinct(rows[row_levels > level[row_items]])
        member_idx = item_idx[:, changed_rows]
        member_levels = level[member_idx]
        new_group_level = member_levels.min(axis=0)
        loses_support = (new_group_level < member_levels) & (
            member_levels <= group_level[changed_rows]
        )
        group_level[changed_rows] = new_group_level
        affected = member_idx[loses_support]
        np.subtract.at(
            support,
            affected,
            np.broadcast_to(weight[changed_rows], loses_support.shape)[loses_support],
        )
        active = _distinct(affected[support[affected] < level[affected]])

    n_groups = np.add.reduceat(weights_by_item, row_offsets)
    level = level[:-1]
    decreased = level < max_cap
    return pa.table(
        {
            "item": ids.dictionary,
            "level": level,
            "n_groups": n_groups,
            "fell": decreased,
            "was": max_cap,
        }
    )


def _distinct(indices: np.ndarray) -> np.ndarray:
    sorted_indices = np.sort(indices).astype(np.int64)
    return sorted_indices[np.diff(sorted_indices, prepend=-1) > 0]


def link_roots(links: pa.Table) -> pa.Table:
    """Label each endpoint of the edges ``u, v`` with the smallest vertex id in its connected component."""
    ids, codes = np.unique(
        np.stack([links["u"].to_numpy(), links["v"].to_numpy()]), return_inverse=True
    )
    return pa.table(
        {
            "vertex_id": ids,
            "root": ids[_min_component_labels(codes.reshape(2, -1), len(ids))],
        }
    )


def _min_component_labels(endpoints: np.ndarray, n_items: int) -> np.ndarray:
    parent = np.arange(n_items)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def chain_triangles(fans: pa.Table) -> pa.Table:
    """Group the triangles ``u, v, closers`` of one ``block`` into components connected by shared edges.

    Returns one row per component (``chain``) and vertex, with the vertex's triangle count (``triangles``), smallest
    neighbour (``partner``) and out-neighbours (``later``) within that component.
    """
    closing = fans["closers"].combine_chunks()
    rows = closing.value_parent_indices().to_numpy()
    raw_ids = np.concatenate(
        [
            fans["u"].to_numpy()[rows],
            fans["v"].to_numpy()[rows],
            closing.flatten().to_numpy(),
        ]
    )
    ids, vertex_idx = _dictionary_encode(raw_ids)
    n = len(ids)
    vertex_idx = vertex_idx.reshape(3, -1)
    edges, edge_idx = _dictionary_encode(
        (vertex_idx[[0, 0, 1]] * n + vertex_idx[[1, 2, 2]]).ravel()
    )
    component = _min_component_labels(
        edge_idx.reshape(3, -1)[[0, 0, 1, 2]].reshape(2, -1), len(edges)
    )

    src, dst = np.divmod(edges, n)
    members, member_idx = _dictionary_encode(
        np.concatenate([component * n + src, component * n + dst])
    )
    min_neighbour = np.full(len(members), np.iinfo(np.int64).max)
    np.minimum.at(min_neighbour, member_idx, ids[np.concatenate([dst, src])])
    src_member_idx = member_idx[: len(edges)]
    offsets = np.append(
        0, np.cumsum(np.bincount(src_member_idx, minlength=len(members)))
    )
    return pa.table(
        {
            "chain": (fans["block"][0].as_py() << 32) + members // n,
            "vertex_id": ids[members % n],
            # Each triangle at a vertex is counted twice, once per incident edge.
            "triangles": np.bincount(
                member_idx, np.tile(np.bincount(edge_idx), 2)
            ).astype(np.int64)
            // 2,
            "partner": min_neighbour,
            "later": pa.ListArray.from_arrays(
                offsets, ids[dst[np.argsort(src_member_idx)]]
            ),
        }
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def count_in_tiles(kinds: pa.Table, cells: pa.Table) -> pa.Table:
    """Compute one task's partial counts of edge endpoints and closed 3-walks that use an edge between vertex classes.

    ``kinds`` holds the vertex classes; see ``baskets``. Walks go from tile ``i`` to ``j`` and back through ``k``.
    Terms without a third class are assigned to the task with ``k = i``. The input covers only ``i <= j`` and
    ``kind <= other``, so off-diagonal entries count twice.
    """
    tile_i, tile_j, tile_k = (
        kinds.filter(pc.field("role") == role).sort_by("kind") for role in "ijk"
    )
    i, j, k = (kinds[axis][0].as_py() for axis in "ijk")
    sizes_i, sizes_j, sizes_k = (
        tile["size"].to_numpy() for tile in (tile_i, tile_j, tile_k)
    )
    adjacency = _class_adjacency(tile_i, tile_j)
    n_common = (
        (_class_adjacency(tile_i, tile_k) * sizes_k.astype(float))
        @ _class_adjacency(tile_k, tile_j).astype(float)
    ).astype(np.int64)
    if k == i:
        # An endpoint whose class is self-adjacent has been counted as a common neighbour of its own pair.
        n_common -= adjacency * np.add.outer(
            _class_self_adjacency(tile_i), _class_self_adjacency(tile_j)
        )
    n_neighbours = adjacency * (
        sizes_j - np.equal.outer(tile_i["kind"].to_numpy(), tile_j["kind"].to_numpy())
    )

    cell_idx = np.searchsorted(tile_i["kind"], cells["kind"]), np.searchsorted(
        tile_j["kind"], cells["other"]
    )
    # Use Python integers from here on, since six times the triangle count may overflow 64 bits.
    weights = sizes_i.astype(object) * (1 if i == j else 2)
    steps, paths = (
        cells[name].to_numpy().astype(object) for name in ("steps", "paths")
    )
    corrections = steps * n_common[cell_idx] + paths * adjacency[cell_idx] * (k == i)
    symmetry_factor = 2 - (cells["kind"].to_numpy() == cells["other"].to_numpy())
    n_walks = (weights * (n_neighbours * n_common).sum(axis=1)).sum() + 3 * (
        corrections * symmetry_factor
    ).sum()
    n_endpoints = (weights * n_neighbours.sum(axis=1)).sum() * (k == i)
    totals = {
        name: pa.array([total], pa.decimal128(28))
        for name, total in (("ends", n_endpoints), ("walks", n_walks))
    }
    return pa.table({"part": kinds["part"][:1], **totals})


def _class_adjacency(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Build the class adjacency matrix: two classes are adjacent if they share more ``giants`` than ``full_lines``."""
    return _count_shared(left["giants"], right["giants"]) > _count_shared(
        left["full_lines"], right["full_lines"]
    )


def _class_self_adjacency(kinds: pa.Table) -> np.ndarray:
    n_giants, n_full_lines = (
        pc.list_value_length(kinds[column]).to_numpy()
        for column in ("giants", "full_lines")
    )
    return (n_giants > n_full_lines).astype(np.int64)


def _count_shared(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    lists = pa.chunked_array(left.chunks + right.chunks, left.type).combine_chunks()
    values = lists.flatten().dictionary_encode()
    incidence = np.zeros((len(lists), len(values.dictionary)), np.float32)
    incidence[lists.value_parent_indices().to_numpy(), values.indices.to_numpy()] = 1
    return incidence[: len(left)] @ incidence[len(left) :].T
