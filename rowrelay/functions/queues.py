"""The sequential step of `operators.linked_queues`: replay document moves (hops) between per-key priority queues."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)

_RESULT_BATCH_ROWS = 10_000


def serve_queues(
    result: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replay sorted hops `(leader, partition_no, offset_no, source, target, doc)`, grouped by `leader`.

    Yield `(doc, partition_no, offset_no, target)` for the last hop that dequeued or enqueued each document.
    """
    hops = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    last_hops = chain.from_iterable(
        _replay_queue_group(group) for _, group in groupby(hops, itemgetter(0))
    )
    while rows := list(islice(last_hops, _RESULT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), schema=result)


def _replay_queue_group(hops: Iterable[tuple]) -> Iterable[tuple]:
    queues, last_hops = defaultdict(list), {}
    for _, partition_no, offset_no, source, target, doc in hops:
        if source is not None:
            if not queues[source]:
                continue
            doc = heappop(queues[source])
        if target is not None:
            heappush(queues[target], doc)
        last_hops[doc] = doc, partition_no, offset_no, target
    return last_hops.values()
