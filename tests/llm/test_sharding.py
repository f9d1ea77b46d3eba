"""Test jump consistent hashing against the published algorithm, and check shard and slot invariants."""

import os
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, lit, when

from cellweave.llm import sharding


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(2_000)),
    ]
    shard_counts = [1, 2, 4, 5, 24, 1_000, sharding.MAX_SHARDS]

    df = spark.createDataFrame([(key,) for key in keys], "key long")
    result = df.select(
        "key", *(sharding.jump_hash(col("key"), count) for count in shard_counts)
    ).collect()

    assert result == [
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    ]
    with pytest.raises(ValueError):
        sharding.jump_hash(col("key"), 0)


def test_appending_shards_moves_only_necessary_rows(spark):
    docs = spark.range(60_000).toDF("doc_id")

    moves = sharding.find_shard_moves(docs, 24, 30).toPandas()
    shard_sizes = (
        docs.groupBy(sharding.jump_hash(col("doc_id"), 24)).count().toPandas()["count"]
    )

    assert set(moves["new_shard"]) == set(range(24, 30))
    assert len(moves) == pytest.approx(60_000 * 6 / 30, rel=0.03)
    assert len(shard_sizes) == 24 and shard_sizes.between(2_300, 2_700).all()


def test_manifest_matches_reference_on_edge_cases(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id % 7}") for doc_id in range(-50, 400)]
    rows += [
        (500, None),
        (501, ""),
        (502, "é😀" * 500_000),
        (3, "text 3"),
        (3, "other"),
        (None, "no id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "shard", lit("x")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    result = sharding.document_shards(spark, str(tmp_path)).collect()

    expected = [
        (
            doc_id,
            len(payload) + 8,
            zlib.crc32(payload),
            "key",
            *(reference_jump_hash(doc_id or 0, n) for n in (24, 25)),
        )
        for doc_id, payload in (
            (doc_id, (text or "").encode()) for doc_id, text in rows
        )
    ]
    assert Counter((*row[:5], row.grown_shard) for row in result) == Counter(expected)
    assert_contiguous_slots(result)


def test_slots_are_independent_of_partitioning_and_hot_key_maps_to_one_shard(
    spark, monkeypatch
):
    text = when(col("id") % 3 > 0, (col("id") % 40).cast("string"))
    docs = spark.range(900).select(col("id").alias("doc_id"), text.alias("text"))

    baseline = sharding.assign_shards(docs, 5, key="text").collect()
    monkeypatch.setattr(sharding, "STRETCHES_PER_PARTITION", 1)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_STRETCHES", 0)
    repartitioned = sharding.assign_shards(docs.repartition(7), 5, key="text").collect()

    assert Counter(baseline) == Counter(repartitioned)
    assert len({(row.text, row.shard) for row in baseline}) == 41
    assert_contiguous_slots(baseline)


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    extra_columns = {
        name: lit(name)
        for name in ("slot", "doc", "draw", "stretch", "count", "offset", "a.b")
    }
    docs = spark.range(100).toDF("doc_id").withColumns(extra_columns)

    sharding.write_shards(docs, f"{tmp_path}/shards", 3)

    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(stored.drop("shard", "slot").collect()) == docs.drop("slot").collect()
    assert_contiguous_slots(stored.collect())
    assert sharding.assign_shards(docs.limit(0), 3).collect() == []


def test_manifest_plan_has_no_python_udfs_or_text_shuffle(spark):
    manifest = sharding.document_shards(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")

    plan = manifest._jdf.queryExecution().executedPlan().toString()

    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "SinglePartition")
    )
    assert plan.count("ReadSchema: struct<doc_id:bigint>") == 1


def test_manifest_matches_reference_sql(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")

    result = sharding.document_shards(spark, data_dir).drop("text_crc32")

    assert sorted(result.collect()) == sorted(
        conn.sql(sharding.SHARD_MANIFEST_SQL).fetchall()
    )


def test_append_shards_writes_only_reassigned_rows(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(-100, 500)] + [
        (7, "text 7"),
        (None, None),
        (900, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    paths = [f"{tmp_path}/{name}" for name in ("first", "second", "third")]

    sharding.write_shards(docs, paths[0], 3)
    original_files = {
        file: file.read_bytes()
        for file in (tmp_path / "first").rglob("*")
        if file.is_file()
    }
    sharding.append_shards(spark, paths[:1], paths[1], 4)
    sharding.append_shards(spark, paths[:2], paths[2], 6)

    before, after = (
        sharding.read_shards(spark, paths[:count]).collect() for count in (1, 3)
    )
    expected = sharding.assign_shards(docs, 6).collect()
    expected_moved = Counter(row for row in expected if row.shard >= 4)
    assert Counter(row[:2] for row in before) == Counter(rows) and {
        row.shard for row in before
    } == {0, 1, 2}
    assert Counter(row[:3] for row in after) == Counter(row[:3] for row in expected)
    assert Counter(row for row in after if row.shard >= 4) == expected_moved
    assert (
        spark.read.parquet(paths[2]).count()
        == expected_moved.total()
        == pytest.approx(len(rows) / 3, rel=0.2)
    )
    assert {
        file: file.read_bytes()
        for file in (tmp_path / "first").rglob("*")
        if file.is_file()
    } == original_files


def test_appends_shards_to_empty_table_and_rejects_invalid_paths(spark, tmp_path):
    paths = [f"{tmp_path}/first", f"{tmp_path}/second"]
    sharding.write_shards(
        spark.createDataFrame([], "doc_id long, source string"),
        paths[0],
        2,
        key="source",
    )
    sharding.append_shards(spark, paths[:1], paths[1], 3)

    result = sharding.read_shards(spark, paths)

    assert (
        sorted(result.columns) == ["doc_id", "shard", "slot", "source"]
        and result.collect() == []
    )
    for invalid_paths in (paths[1:], paths[::-1], paths[:1] * 2, paths[0], []):
        with pytest.raises(ValueError):
            sharding.read_shards(spark, invalid_paths)
    with pytest.raises(FileNotFoundError):
        sharding.read_shards(spark, [paths[0], f"{tmp_path}/unfinished"])
    with pytest.raises(ValueError, match="already has 3"):
        sharding.append_shards(spark, paths, f"{tmp_path}/third", 3)
