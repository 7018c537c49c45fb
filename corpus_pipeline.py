"""From raw documents to packed training sequences: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from rowrelay.llm import stages
from rowrelay.llm.corpus import read_documents
from rowrelay.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir` and return the packed segments."""
    return stages.run_stages(
        spark, read_documents(spark, sf_dir), sf_dir, STAGES, output
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
