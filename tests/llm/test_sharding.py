import zlib
from collections import Counter, defaultdict

from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import documents_df, generate_text, read_sample_table
from tillstream.llm import queries
from tillstream.llm.sharding import ShardingConfig, assign_shards, write_shards


def assert_balanced_and_contiguous(assignments, config):
    sizes, slots = Counter(), defaultdict(list)
    for shard, slot, size in sorted_rows(assignments, "shard", "slot", "size"):
        sizes[shard] += size
        slots[shard].append(slot)
    target_size = sizes.total() / config.shards
    margin = max(config.tolerance * target_size, *assignments["size"].to_pylist())
    assert set(sizes) <= set(range(config.shards))
    assert all(
        abs(sizes[shard] - target_size) <= margin for shard in range(config.shards)
    )
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )


def test_sample_shards_are_balanced_and_deterministic(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assignments = queries.balanced_shards(spark, data_dir).toArrow()
    assert_balanced_and_contiguous(assignments, queries.SHARDING_CONFIG)
    texts = sorted_rows(read_sample_table(data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert sorted_rows(assignments, "doc_id", "size", "text_crc32") == expected
    assert_results_equal(queries.balanced_shards(spark, data_dir), assignments)


def test_splits_large_duplicate_group_and_colocates_small_groups():
    texts = ["the same text " * 9] * 2000 + [
        generate_text(i // 4, 20) for i in range(4000)
    ]
    config = ShardingConfig(shards=7, range_rows=150)
    assignments = assign_shards(documents_df(*enumerate(texts)), config).toArrow()
    assert_balanced_and_contiguous(assignments, config)
    text_shard_pairs = {
        (texts[doc_id], shard)
        for doc_id, shard in sorted_rows(assignments, "doc_id", "shard")
    }
    shards_per_text = Counter(text for text, _ in text_shard_pairs)
    assert shards_per_text.pop(texts[0]) >= 3 and set(shards_per_text.values()) == {1}


def test_heavily_duplicated_row_gets_its_own_shard():
    sharded_df = assign_shards(
        documents_df((1, "again"), *[(2, "again")] * 50_000, (3, "again")),
        ShardingConfig(shards=3),
    )
    assert sorted_rows(sharded_df.groupBy("doc_id", "shard").count()) == [
        (1, 0, 1),
        (2, 1, 50_000),
        (3, 2, 1),
    ]


def test_edge_case_rows_are_all_assigned_and_written(spark, tmp_path):
    docs_df = documents_df(
        (1, None),
        (2, ""),
        *[(None, "é")] * 2,
        *[(3, "again")] * 30,
        (4, "x" * 1_000_000),
    )
    config = ShardingConfig(shards=5, range_rows=10)
    assignments = assign_shards(docs_df, config).toArrow()
    assert_balanced_and_contiguous(assignments, config)
    assert sorted(set(assignments["size"].to_pylist())) == [8, 10, 13, 1_000_008]

    write_shards(docs_df, config, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_results_equal(written_df.select("row.*"), docs_df)
    assert sorted_rows(written_df.select("row.doc_id", "shard", "slot")) == sorted_rows(
        assignments, "doc_id", "shard", "slot"
    )
