"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

``<tables>`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. With
``--work-folder``, an interrupted run resumes after its last completed stage.
"""

from __future__ import annotations

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.decontamination import BenchmarkJoin
from tabwright.llm.jaccard_join import drop_near_duplicates
from tabwright.llm.mixing import WeightedSourceMix, cyclic_weights
from tabwright.llm.quality_classifier import QualityClassifier
from tabwright.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from tabwright.llm.sharding import with_shards, write_shards
from tabwright.session import build_session
from tabwright.sources.storage import HadoopFiles, new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels. Keep all of them if there are no labels."""
    return QualityClassifier.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return BenchmarkJoin(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match source weights that cycle through 1, 2 and 3."""
    return WeightedSourceMix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``shard`` and its position within that shard (``slot``)."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run the pipeline stages in order. Each stage's output is written as Parquet and read by the next stage.

    Args:
        work_folder: Directory for stage outputs; defaults to a new directory in shared storage. Stages
            completed there by an earlier run are skipped, so the input tables must not have changed since.
            A directory previously used with a different input path is rejected.
    """
    work_dir = work_folder or new_work_folder(spark, "corpus")
    fs = HadoopFiles(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{work_dir}/{name}.json"
        if not fs.exists(marker_path):
            # Use a new directory so that partial output from a failed attempt is neither read nor overwritten.
            attempt_dirs = (
                f"{name}-{attempt}" if attempt else name for attempt in count()
            )
            output_dir = next(
                candidate
                for candidate in attempt_dirs
                if not fs.exists(f"{work_dir}/{candidate}")
            )
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{output_dir}")
            fs.write_json(marker_path, {"tables": sf_dir, "result": output_dir})
        marker = fs.read_json(marker_path)
        if marker["tables"] != sf_dir:
            raise ValueError(
                f"{work_dir} holds a run over {marker['tables']}, not over {sf_dir}."
            )
        docs = spark.read.parquet(f"{work_dir}/{marker['result']}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work-folder",
        help="shared folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args()
    spark = build_session()
    HadoopFiles(spark).require_absent(args.output)
    write_shards(run(spark, args.tables, args.work_folder), args.output)


if __name__ == "__main__":
    main()
