"""From raw documents to packed training sequences, in stages that are each written as Parquet.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import jobs
from cinerank.llm.storage import written

STAGES = [
    ("toxicity", jobs.without_toxic_texts),
    ("near_duplicates", jobs.without_near_duplicates),
    ("benchmark_decontamination", jobs.without_benchmark_texts),
    ("secrets", jobs.with_secrets_removed),
    ("packing", jobs.packed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces.

    Each stage's result is written to the shared checkpoint folder and read
    back, so a failure costs one stage at most.
    """
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
