"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and pack raw documents.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an
executor recomputes at most part of one stage. Run it as `spark-submit corpus_pipeline.py DATA OUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.corpus import read_corpus
from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.jaccard_join import drop_near_duplicates
from demandcast.llm.mixing import mix_documents
from demandcast.llm.packing import pack_documents
from demandcast.llm.quality_rules import filter_by_quality
from demandcast.llm.queries import source_weights
from demandcast.llm.tokenizer import Vocabulary
from demandcast.session import build_session, resolve_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the weighted vote of the quality rules."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id."""
    return mix_documents(docs, source_weights(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token ids into sequences."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("packed_sequences", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each to a new directory under `output_dir`.

    If `output_dir` is not set, the directories are created under `spark.checkpoint.dir`.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.data_dir, arguments.output_dir).count()} sequences"
    )
