"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last filters the documents and preserves their schema.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import queries
from tickloom.llm.stages import run_stages, stage_report
from tickloom.session import build_spark_session
from tickloom.sources.scratch import materialize

STAGES = [
    ("toxicity", queries.remove_toxic),
    ("exact_dedup", queries.remove_exact_duplicates),
    ("simhash_near_dedup", queries.remove_near_duplicates),
    ("benchmark_decontamination", queries.remove_contaminated),
    ("packing", queries.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in shared scratch space."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's result under ``output_dir`` and return a per-stage report.

    The final stage writes padded token IDs. An interrupted run resumes after its last completed
    stage.
    """
    stages = [*STAGES[:-1], ("sequences", queries.padded_sequences)]
    docs = queries.read(spark, data_dir, "documents")
    return stage_report(spark, run_stages(docs, stages, data_dir, output_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args()
    run_pipeline(build_spark_session(), args.data, args.output).show(truncate=False)
