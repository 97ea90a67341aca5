import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import sorted_rows
from tests.llm.corpora import documents_df, generate_text
from tillstream.llm import arrays, queries
from tillstream.llm.toxicity import scoring
from tillstream.llm.toxicity.kernel import SubsequenceKernel
from tillstream.session import session_settings

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Prints the growth in anonymous RSS, in kilobytes, after encoding 12 MB of synthetic text.
ENCODING_SCRIPT = r"""
import re
from pathlib import Path

import pyarrow as pa

from tillstream.llm import queries
from tillstream.llm.pieces.codec import _encode
from tillstream.llm.pieces.vocabulary import Vocabulary

def resident_after(batches):
    assert sum(map(len, _encode(batches, vocabulary, True))) == sum(map(len, batches))
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])

vocabulary = Vocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL))
texts = [" ".join(f"w{row % 100}x{word}" for word in range(500)) for row in range(500)]
batch = pa.record_batch({"doc_id": range(500), "text": texts})
before = resident_after([batch[:1]])
print(resident_after([batch] * 6) - before)
"""


@pytest.fixture
def plain_session(spark, monkeypatch):
    """Yield a session with the Arrow batch size unset and the toxicity model stubbed to flag nothing."""
    stub_model = scoring.ToxicityModel(SubsequenceKernel(), (), (), (-20.0, 0.0, 0.0))
    monkeypatch.setattr(queries, "toxicity_model", lambda spark, data_dir: stub_model)
    with session_settings(spark, {ARROW_BATCH_BYTES_CONF: "1"}):
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
        yield spark


@pytest.mark.parametrize("stage", ["toxicity", "near_dedup", "sentencepiece"])
def test_stage_limits_arrow_batch_size(plain_session, monkeypatch, stage):
    original_text_runs = arrays.text_runs

    def checked_text_runs(texts: pa.Array, *args, **kwargs):
        if texts.nbytes > 2 << 20:
            raise ValueError(f"a batch of {texts.nbytes} bytes")
        return original_text_runs(texts, *args, **kwargs)

    for module in (arrays, scoring):
        monkeypatch.setattr(module, "text_runs", checked_text_runs)
    text_col = F.repeat(
        F.concat(F.lit(generate_text(1, 2)), F.col("id").cast("string"), F.lit(" ")),
        600,
    )
    docs = plain_session.range(500, numPartitions=1).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](plain_session, docs, "unused")
    assert sorted_rows(result_df, "doc_id") == [(doc_id,) for doc_id in range(500)]


def test_configured_batch_size_is_not_overridden(plain_session):
    plain_session.conf.set(ARROW_BATCH_BYTES_CONF, "12345")
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.encoded):
        stage(plain_session, documents_df((1, "a")), "unused")
    assert plain_session.conf.get(ARROW_BATCH_BYTES_CONF) == "12345"


def test_encoding_task_releases_memory_on_completion():
    repo_root = Path(corpus_pipeline.__file__).parent
    rss_growth_kb = subprocess.check_output(
        [sys.executable, "-c", ENCODING_SCRIPT], cwd=repo_root, timeout=300
    )
    assert int(rss_growth_kb) < 30 << 10
