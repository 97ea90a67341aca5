"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `labels`
tables. All stages but the last preserve the input schema, including extra columns. Null text is treated as empty,
a null source is treated as a separate source, both deduplication stages collapse fully duplicated rows to one, and
empty input produces empty output.

The first and last stages run their Python code lazily, when the caller triggers an action, so they set a small Arrow
batch size on the session if none is configured.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import queries
from tillstream.llm.documents import set_default_arrow_batch_size
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.mixing import assign_round_robin_weights, mix_documents
from tillstream.llm.near_dedup.classes import drop_near_duplicates
from tillstream.llm.pieces.codec import encode_documents
from tillstream.llm.pieces.vocabulary import Vocabulary
from tillstream.llm.toxicity.scoring import drop_toxic
from tillstream.sources.workspace import MaterializationChain


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the `labels` table. Null and empty texts are kept."""
    set_default_arrow_batch_size(spark)
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the source weights. Texts with no words are dropped."""
    return mix_documents(
        docs,
        assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIX_SETTINGS,
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece token IDs and decoded text for every row, including duplicates."""
    set_default_arrow_batch_size(spark)
    return encode_documents(
        docs, Vocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL)), verify=True
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Intermediate results are materialized as Parquet in the shared directory, which holds at most two at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    chain = MaterializationChain()
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = chain.advance(partial(stage, spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
