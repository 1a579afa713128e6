"""Pipeline that turns raw documents into packed training sequences.

Run ``python corpus_pipeline.py DATA_DIR OUTPUT``, or submit the file with ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lexitally import build_session
from lexitally.llm import stages
from lexitally.llm.tables import read_table
from lexitally.sources.tables import spread
from lexitally.storage.paths import SharedPath
from lexitally.storage.scratch import scratch_scope

STAGES = [
    ("quality_rules", stages.drop_repetitive),
    ("simhash_near_dedup", stages.keep_one_copy),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii", stages.mask_private),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate, mask and pack the ``documents`` table in ``sf_dir``."""
    docs = spread(read_table(spark, sf_dir, "documents"), "doc_id")
    return stages.run_stages(spark, docs, sf_dir, STAGES)


def main() -> None:
    """Run the pipeline and write Parquet output to a directory that must not already exist."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    output_path = SharedPath(spark, args.output).require_unused()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(str(output_path))


if __name__ == "__main__":
    main()
