"""In-memory graph algorithms that `operators.graph` runs on each bounded-size partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)


def local_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress `(node, end, hops)` paths by pointer jumping until no `end` is a `node` in this partition."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    next_idx = np.array(pc.index_in(edges["end"], edges["node"]).fill_null(-1))
    last_idx = np.arange(len(edges))
    hops = np.array(edges["hops"])
    while len(active := np.flatnonzero(next_idx >= 0)):
        successors = next_idx[active]
        last_idx[active], hops[active], next_idx[active] = (
            last_idx[successors],
            hops[active] + hops[successors],
            next_idx[successors],
        )
    yield pa.record_batch(
        {"node": edges["node"], "end": edges["end"].take(last_idx), "hops": hops}
    )


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the connected components of edges `(a, b, a_lot, b_lot)` and map each node to its component's leader.

    `a_lot` and `b_lot` are the endpoints' sort keys. The leader is the node with the lowest sort key.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    sort_keys = pa.concat_arrays([edges["a_lot"], edges["b_lot"]])
    nodes = pc.unique(endpoints.take(pc.sort_indices(sort_keys)))
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    leader = np.arange(len(nodes))
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader != leader[leader]).any():
            leader = leader[leader]
    yield pa.record_batch({"node": nodes, "leader": nodes.take(leader)})
