import random
import zlib
from collections import Counter

from gridtally.llm.queries import document_shards
from gridtally.llm.sharding import (
    SlotLoads,
    SlotMap,
    SlotMapStore,
    assign_shards,
    record_size,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import read_rows


def random_loads(seed):
    rng = random.Random(seed)
    return SlotLoads(
        "doc_id", [1] * 2048, [int(rng.paretovariate(3) * 1000) for _ in range(2048)]
    )


def spread(slot_map, loads):
    shard_sizes = [0] * slot_map.shards
    for shard, size in zip(slot_map.shard_of, loads.sizes):
        shard_sizes[shard] += size
    return (max(shard_sizes) - min(shard_sizes)) / (sum(shard_sizes) / len(shard_sizes))


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_splits_sample_documents_into_24_balanced_shards(spark, medium_dir):
    result = document_shards(spark, medium_dir)
    rows, shard_sizes = result.collect(), Counter()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    assert sorted(row[:3] for row in rows) == [
        (i, len(t) + 8, zlib.crc32(t)) for i, t in texts.items()
    ]
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_adding_shard_limits_data_movement():
    loads = random_loads(1)
    initial_map = SlotMap.balanced(loads, 24)
    expanded_map = initial_map.rebalanced(loads, 25)
    moved_bytes = sum(
        size
        for a, b, size in zip(initial_map.shard_of, expanded_map.shard_of, loads.sizes)
        if a != b
    )
    assert expanded_map.version == 2 and spread(expanded_map, loads) < 0.02
    assert moved_bytes < 2 * sum(loads.sizes) / 25


def test_rebalances_after_shard_removal_or_load_change():
    initial_map = SlotMap.balanced(random_loads(1), 24)
    assert initial_map.rebalanced(random_loads(1), 24) is initial_map
    for num_shards in (24, 7):
        assert (
            spread(initial_map.rebalanced(random_loads(2), num_shards), random_loads(2))
            < 0.02
        )


def test_store_retains_all_slot_map_versions(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    loads = random_loads(3)
    assert store.read() is None
    initial_map, unchanged_map, expanded_map = (
        store.balance(loads, num_shards) for num_shards in (4, 4, 5)
    )
    assert (unchanged_map, expanded_map.version) == (initial_map, 2)
    assert (store.read(1), store.read()) == (initial_map, expanded_map)


def test_writes_all_edge_case_rows(spark, tmp_path):
    doc_ids = [None, None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) - 2)]
    docs_df = documents(spark, EDGE_CASE_TEXTS, ids=doc_ids).withColumnRenamed(
        "score", "shard"
    )
    loads = SlotLoads.measure(docs_df, "doc_id", record_size("text"))
    assert sum(loads.sizes) == sum(
        len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS
    )
    write_shards(
        assign_shards(docs_df, loads, SlotMap.balanced(loads, 3)), f"{tmp_path}/shards"
    )
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(doc_ids, EDGE_CASE_TEXTS)
    )
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_distributes_slots_evenly_for_empty_input(spark):
    empty_df = documents(spark, [])
    loads = SlotLoads.measure(empty_df, "doc_id", record_size("text"), slots=12)
    slot_map = SlotMap.balanced(loads, 3)
    assert Counter(slot_map.shard_of) == {0: 4, 1: 4, 2: 4}
    assert assign_shards(empty_df, loads, slot_map).isEmpty()
