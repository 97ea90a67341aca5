"""Predefined `(spark, data_dir)` jobs over the `documents`, `labels`, `pages` and `embeddings` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.documents import document_id, text_or_empty
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.extraction.pages import bootstrap_extractor, extract_main_text
from tillstream.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    compute_mix_decisions,
)
from tillstream.llm.near_dedup.classes import find_near_duplicates
from tillstream.llm.neighbours.descent import build_graph
from tillstream.llm.neighbours.search import SearchConfig, find_nearest_neighbours
from tillstream.llm.pieces.codec import encode_documents
from tillstream.llm.pieces.vocabulary import Vocabulary
from tillstream.llm.sharding import ShardingConfig, assign_shards
from tillstream.llm.tokens.store import read_token_store, write_token_store
from tillstream.llm.toxicity.scoring import ToxicityModel, toxicity_score
from tillstream.llm.toxicity.training import fit_toxicity_model
from tillstream.sources.files import join_path
from tillstream.sources.workspace import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_copies=2)
SHARDING_CONFIG = ShardingConfig(shards=24)
QUERY_STRIDE = 20
SEARCH = SearchConfig(neighbours=20)
TOXICITY_THRESHOLD = 0.3
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    documents_df = read_table(spark, data_dir, "documents")
    return compute_mix_decisions(
        documents_df,
        assign_round_robin_weights(documents_df, SOURCE_WEIGHTS),
        MIX_SETTINGS,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep, and a SHA-256 digest for auditing."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_table(spark, data_dir, "documents"), digest)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, with a checksum for auditing."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(
        read_table(spark, data_dir, "documents"), SHARDING_CONFIG, checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, bootstrap_extractor(pages_df))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        SEARCH,
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    score = toxicity_score(toxicity_model(spark, data_dir)).alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        document_id(), is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the document to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    store_path = create_scratch_folder(spark, "token-store")
    documents_df = read_table(spark, data_dir, "documents")
    write_token_store(
        documents_df, store_path, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and their decoded text."""
    vocabulary = Vocabulary.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, verify=True
    )
