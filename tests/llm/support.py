"""Small corpora for testing the text operators. All texts are synthetic."""

import re
from random import Random

from rowrelay.llm.corpus import BROADCAST_ROWS_CONF
from rowrelay.llm.linking import BLOCK_ROWS_CONF
from rowrelay.llm.repeated_passages import HOT_ANCHOR_THRESHOLD_CONF
from rowrelay.llm.simhash import BUCKET_ROWS_CONF
from tests.conftest import LARGE_INPUT_SETTINGS

# Exercise large-corpus code paths with a few hundred rows: oversized groups, many batches, no broadcasts.
LARGE_CORPUS_SETTINGS = LARGE_INPUT_SETTINGS | {
    BROADCAST_ROWS_CONF: "0",
    BLOCK_ROWS_CONF: "6",
    HOT_ANCHOR_THRESHOLD_CONF: "3",
    BUCKET_ROWS_CONF: "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a\N{NO-BREAK SPACE}b\x1cc d",
    "é e\N{COMBINING ACUTE ACCENT} É \N{GRINNING FACE}",
    "\0",
    "<|endoftext|> x",
]

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "group",
    "node",
    "key",
    "size",
    "spans",
    "score",
    "count",
    "row",
    "hash",
    "start",
    "ids",
    "kept",
    "a.b",
]


def documents(spark, texts, doc_ids=None):
    """Create a documents DataFrame with the `CONFLICTING_COLUMNS`. IDs start at 0 unless `doc_ids` is given."""
    rows = [
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in zip(
            range(len(texts)) if doc_ids is None else doc_ids, texts
        )
    ]
    return spark.createDataFrame(
        rows,
        ", ".join(
            [
                "doc_id long, text string",
                *(f"`{n}` string" for n in CONFLICTING_COLUMNS),
            ]
        ),
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(Random):
    def prose(self, num_words, vocab_size=5000):
        return " ".join(f"w{self.randrange(vocab_size)}" for _ in range(num_words))

    def edited(self, text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[self.randrange(len(words))] = self.prose(1)
        return " ".join(words)


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((components[src], components[dst]))
        components = {
            node: min_root if root == max_root else root
            for node, root in components.items()
        }
    return components
