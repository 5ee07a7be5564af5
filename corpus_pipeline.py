"""Build packed training sequences from raw documents: quality filtering, line and near-duplicate removal, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve their input columns, so they can be run independently or skipped. Handling of nulls, duplicate rows
and empty tables is documented on each stage's underlying operator.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import line_dedup, quality, similarity
from flightmart.llm.queries import DOCUMENT_SITE, read_corpus_table, sequence_layout
from flightmart.llm.tables import store
from flightmart.session import build_session
from flightmart.sources.scratch import release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a high-quality probability above 0.5, using a classifier trained on the ``labels`` table."""
    return quality.filter_quality_documents(
        docs, read_corpus_table(spark, sf_dir, "labels"), DOCUMENT_SITE
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, drop blank documents and update ``n_chars`` if present."""
    deduped = line_dedup.deduplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return similarity.deduplicate_by_similarity(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return sequence_layout(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
