"""Run the corpus operators with their production settings on a directory of ``<table>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.core.frames import create_small_df, repartition_if_small
from shelfrank.core.scratch import scratch_path
from shelfrank.llm import (
    exact_dedup,
    jaccard_join,
    lm_scoring,
    mixing,
    packing,
    resharding,
    toxicity,
    url_rules,
    vector_dedup,
    warc,
)
from shelfrank.llm.columns import is_held_out, null_to_empty

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SOURCE_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
N_SHARDS = 24
MIN_COSINE = 0.93
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def chunk_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with an ``ids_crc32`` checksum."""
    pieces = packing.chunk_documents(
        repartition_if_small(docs),
        packing.resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 20% holdout."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on all documents except the 10% holdout."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    return lm_scoring.score_documents(
        docs.withColumn("held_out", is_held_out(LANGUAGE_MODEL_FOLDS))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_rules.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near duplicates within its label by cosine similarity, and identify which one is kept."""
    return vector_dedup.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by Jaccard similarity of five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and describe the records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, output_dir or scratch_path(spark, "warc"))
    return warc.describe_records(warc.read_chunks(archives))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = chunk_for_training(read_corpus_table(spark, data_dir, "documents"))
    return packing.place_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the documents with identical text and identify which one is kept."""
    return exact_dedup.mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the document files into shards of roughly equal byte size, and return each document's new location."""
    old_layout = resharding.ShardLayout.of_table(
        spark, f"{data_dir}/documents.parquet", N_SHARDS
    )
    new_layout = resharding.reshard(
        spark, old_layout, [1] * N_SHARDS, output_dir or scratch_path(spark, "shards")
    )
    return new_layout.read(spark).select(
        "doc_id",
        resharding.document_size().alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_MIX)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


QUERIES = (
    language_model_scores,
    url_verdicts,
    near_duplicate_embeddings,
    near_copies,
    archived_pages,
    packed_pieces,
    exact_copies,
    balanced_shards,
    source_mix,
    toxicity_scores,
)
