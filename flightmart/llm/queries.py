"""Corpus queries over a directory of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

When an operator returns texts or token ids, its query reports their digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import (
    bpe,
    licences,
    line_dedup,
    neighbours,
    packing,
    quality,
    sharding,
    similarity,
    urls,
)
from flightmart.llm.licence_templates import COMMON_NAMES
from flightmart.llm.tables import text_or_empty
from flightmart.llm.vocabulary import Vocabulary, tokenizer_path
from flightmart.sources.tables import table_path

# Documents have no URL, so use the source as the host and the language as the path.
DOCUMENT_SITE = ("source", "lang")

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARDS = 24


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.quality_scores(documents, labels, DOCUMENT_SITE)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, best score, and positions of explicit MIT, Apache or GPL mentions."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    mentions = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.name for template in COMMON_NAMES]
        ),
    )
    return licences.scan_licences(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["word"]).alias("first_word"),
        F.array_max(mentions["word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["score"])).alias("score"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, after quantizing in steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", neighbours.quantize("embedding", 64))
    return neighbours.nearest_neighbours(
        vectors, is_query=F.col("vec_id") % 20 == 0, k=20
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.85 on four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return similarity.cluster_near_duplicates(
        documents, shingle_words=4, threshold=0.85
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    deduped = line_dedup.drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", bpe.encode_and_decode("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        (F.octet_length("trip.id_bytes") / bpe.BYTES_PER_ID)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("trip.id_bytes", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 4096-token sequences, replacing its token ids with a checksum."""
    vocabulary = Vocabulary(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    pieces = packing.tokenize_into_pieces(
        documents, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shuffled shards, balanced by bytes even with duplicate rows.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every boundary.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    sort_key = sharding.random_sort_key()
    size = sharding.document_bytes()
    return sharding.assign_shards(
        documents, SHARDS, sort_key, size, split_ties=True
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
