"""Streaming jobs that incrementally update tables as sample files, counts and reads arrive.

Each job processes all available data and stops, so it can be scheduled as often as needed on the same
``output_dir``. Late data is never dropped: a second sequencing run may arrive months after the first.

Output tables use merge-on-read upserts. A micro-batch writes its changed rows to the partition for its batch
id, and readers take each key's row from the latest batch. A batch replayed after a restart overwrites its own
partition, so writes are idempotent. Periodically a batch writes a full snapshot instead, and readers start from
there. A batch reads only its own rows, the data they affect, and the partitions from the last snapshot onward.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
)

from cellweave.functions.counts import (
    IMMUNOGLOBULIN_PREFIX,
    MITOCHONDRIAL_PREFIX,
    broadcast_if_small,
)
from cellweave.functions.storage import resolve_output_dir, glob_paths
from cellweave.operators.quality import QualityThresholds
from cellweave.operators.velocity import READ_SCHEMA, assign_reads
from cellweave.sources.sample_folders import (
    COUNT_SCHEMA,
    DELIVERY_KEY,
    SAMPLE_PATH_PATTERN,
    audit_deliveries,
    parse_deliveries,
)
from cellweave.sources.text_files import LINE_SCHEMA

UMI_SCHEMA = "cell_id long, sample_id string, gene string, umis long"
QUALITY_SCHEMA = "cell_id long, n_count long, n_feature long, percent_mt double, percent_ig double, passes boolean"
TOTAL_SCHEMA = "sample_id string, gene string, spliced long, unspliced long, ambiguous long, n_barcodes long"
DELIVERY_SCHEMA = "sample_id string, delivered_at timestamp_ntz, batches array<long>, n_cells long, n_entries long, umis long"

FILES_PER_BATCH = 1000
BATCHES_PER_SNAPSHOT = 16
# Staged lines are partitioned by a hash of the delivery key, so a batch reads only the buckets it affects.
N_STORAGE_BUCKETS = 256


def read_latest_rows(
    spark: SparkSession,
    table: str,
    schema: str,
    key: list[str],
    last_batch: int | None = None,
) -> DataFrame:
    """Return the latest row for each key as of ``last_batch``, which defaults to the last completed batch."""
    if last_batch is None:
        success_markers = glob_paths(spark, f"{table}/batch=*/_SUCCESS")
        last_batch = max(
            (
                int(path.rpartition("=")[2].removesuffix("/_SUCCESS"))
                for path in success_markers
            ),
            default=-1,
        )
    if last_batch < 0:
        return spark.createDataFrame([], schema)

    batches_since_snapshot = range(
        last_batch - last_batch % BATCHES_PER_SNAPSHOT, last_batch + 1
    )
    reader = spark.read.schema(f"{schema}, batch long").option("basePath", table)
    batches = reader.parquet(
        *(f"{table}/batch={batch_id}" for batch_id in batches_since_snapshot)
    )
    value_columns = [name for name in batches.columns if name not in (*key, "batch")]
    return (
        batches.groupBy(*key)
        .agg(max_by(struct(*value_columns), "batch").alias("row"))
        .select(*key, "row.*")
    )


def upsert_batch(changed: DataFrame, batch_id: int, table: str, key: list[str]) -> None:
    """Write a micro-batch's changed rows or, when a snapshot is due, the full table with those changes merged in."""
    if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
        existing_rows = read_latest_rows(
            changed.sparkSession,
            table,
            changed.schema.toNullable().toDDL(),
            key,
            batch_id - 1,
        )
        changed = (
            changed.withColumn("is_new", lit(True))
            .unionByName(existing_rows.withColumn("is_new", lit(False)))
            .groupBy(*key)
            .agg(max_by(struct(*changed.columns), "is_new").alias("row"))
            .select("row.*")
        )
    changed.write.parquet(f"{table}/batch={batch_id}", mode="overwrite")


def stream_cell_qc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: QualityThresholds = QualityThresholds(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return ``cell_quality``: cumulative QC metrics and a pass/fail flag for each non-empty cell.

    The state per cell is three sums and a set of genes, bounded by the size of the gene catalogue. Droplets that
    are not listed as cells never enter the state store.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_cell_qc")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select("cell_id")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet").select("gene")
    # Use a glob so the path can be either a landing directory or a single file.
    umi_counts = (
        spark.readStream.schema(UMI_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{umi_counts.parquet}}")
    )

    gene, umis = col("gene"), col("umis")
    mitochondrial_umis = F.sum(
        when(gene.startswith(MITOCHONDRIAL_PREFIX), umis).otherwise(0)
    )
    immunoglobulin_umis = F.sum(
        when(gene.startswith(IMMUNOGLOBULIN_PREFIX), umis).otherwise(0)
    )
    metrics = (
        umi_counts.filter(umis > 0)
        .join(genes, "gene")
        .join(cells, "cell_id")
        .groupBy("cell_id")
        .agg(
            F.sum(umis).alias("n_count"),
            size(collect_set(gene)).cast("long").alias("n_feature"),
            (100.0 * mitochondrial_umis / F.sum(umis)).alias("percent_mt"),
            (100.0 * immunoglobulin_umis / F.sum(umis)).alias("percent_ig"),
        )
        .withColumn("passes", limits.passes())
    )

    table = f"{output_dir}/cell_quality"
    key = ["cell_id"]
    (
        metrics.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: upsert_batch(batch_df, batch_id, table, key)
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_latest_rows(spark, table, QUALITY_SCHEMA, key)


def stream_splice_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return ``totals``: cumulative molecule counts by splice status for each sample and gene.

    A late read can still make a molecule ambiguous, but no retraction is needed. Each read emits three facts: its
    barcode has the gene, its molecule exists, and that molecule has an exonic or an intronic read. The stream
    deduplicates and counts these facts, then derives spliced, unspliced and ambiguous counts by inclusion-exclusion.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_splice_counts")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    reads = (
        spark.readStream.schema(READ_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{aligned_reads.parquet}}")
    )

    fact = col("fact")
    read_type = when(col("is_exonic"), "exonic").otherwise("intronic")
    n_molecules, n_exonic, n_intronic = (
        count_if(fact == name) for name in ("molecule", "exonic", "intronic")
    )
    totals = (
        assign_reads(reads, genes)
        .filter(isnull("drop_reason"))
        .withColumn("fact", explode(array(lit("barcode"), lit("molecule"), read_type)))
        .select(
            "sample_id",
            "gene",
            "barcode",
            "fact",
            when(fact != "barcode", col("umi")).alias("umi"),
        )
        .dropDuplicates()
        .groupBy("sample_id", "gene")
        .agg(
            (n_molecules - n_intronic).alias("spliced"),
            (n_molecules - n_exonic).alias("unspliced"),
            (n_exonic + n_intronic - n_molecules).alias("ambiguous"),
            count_if(fact == "barcode").alias("n_barcodes"),
        )
    )

    table = f"{output_dir}/totals"
    key = ["sample_id", "gene"]
    (
        totals.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: upsert_batch(batch_df, batch_id, table, key)
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_latest_rows(spark, table, TOTAL_SCHEMA, key)


def _read_published_deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each sample's latest delivery that is currently complete and valid."""
    valid_deliveries = read_latest_rows(
        spark, f"{output_dir}/deliveries", DELIVERY_SCHEMA, DELIVERY_KEY
    ).filter(isnotnull("n_cells"))
    latest_row = max_by(struct(*valid_deliveries.columns), "delivered_at")
    return (
        valid_deliveries.groupBy("sample_id")
        .agg(latest_row.alias("row"))
        .select("row.*")
    )


def read_published_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts for the samples currently published by ``stream_sample_arrivals``."""
    if not glob_paths(spark, f"{output_dir}/counts"):
        return spark.createDataFrame([], COUNT_SCHEMA)
    published_keys = _read_published_deliveries(spark, output_dir).select(
        *DELIVERY_KEY, array_max("batches").alias("batch")
    )
    schema = f"{COUNT_SCHEMA}, delivered_at timestamp_ntz, batch long"
    counts = spark.read.schema(schema).parquet(f"{output_dir}/counts")
    return counts.join(published_keys, [*DELIVERY_KEY, "batch"], "left_semi").drop(
        "delivered_at", "batch"
    )


def stream_sample_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new lines and return each sample's latest complete and valid delivery; see ``read_published_counts``.

    A delivery is too large for the state store, so lines are staged in ``lines``, and ``deliveries`` tracks which
    batches contain each delivery's lines. A late line can complete or invalidate a delivery, so every affected
    delivery is re-audited from just those batches. Its row is written last and publishes or retracts its counts.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_sample_arrivals")
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{sample_files.parquet}}")
        .filter(col("file_path").rlike(SAMPLE_PATH_PATTERN))
        .withColumn("sample_id", regexp_extract("file_path", SAMPLE_PATH_PATTERN, 1))
        .withColumn("shelf", pmod(F.hash(*DELIVERY_KEY), lit(N_STORAGE_BUCKETS)))
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(
            f"{output_dir}/lines/batch={batch_id}",
            mode="overwrite",
            partitionBy="shelf",
        )

        staging_reader = spark.read.schema(
            f"{LINE_SCHEMA}, sample_id string, batch long, shelf int"
        )
        staging_reader = staging_reader.option("basePath", f"{output_dir}/lines")
        existing_deliveries = read_latest_rows(
            spark,
            f"{output_dir}/deliveries",
            DELIVERY_SCHEMA,
            DELIVERY_KEY,
            batch_id - 1,
        )
        current_batch = array(lit(batch_id).cast("long"))
        affected_deliveries = (
            staging_reader.parquet(f"{output_dir}/lines/batch={batch_id}")
            .select(*DELIVERY_KEY, "shelf")
            .distinct()
            .join(existing_deliveries, DELIVERY_KEY, "left")
            .select(
                *DELIVERY_KEY,
                "shelf",
                coalesce(concat("batches", current_batch), current_batch).alias(
                    "batches"
                ),
            )
            .checkpoint()
        )
        partitions = affected_deliveries.select(
            "shelf", explode("batches").alias("batch")
        )
        bucket_ids, batch_ids = partitions.agg(
            collect_set("shelf"), collect_set("batch")
        ).first()
        audit = audit_deliveries(
            staging_reader.parquet(
                *(
                    f"{output_dir}/lines/batch={staged_id}"
                    for staged_id in {batch_id, *batch_ids}
                )
            )
            .filter(col("shelf").isin(bucket_ids))
            .join(broadcast_if_small(affected_deliveries), DELIVERY_KEY, "left_semi")
        )
        samples = parse_deliveries(
            audit, audit.deliveries.filter(col("status") == "ok")
        )

        samples.counts.write.parquet(
            f"{output_dir}/counts/batch={batch_id}", mode="overwrite"
        )
        delivery_stats = samples.cells.groupBy(*DELIVERY_KEY).agg(
            count("*").alias("n_cells"),
            F.sum("n_feature").alias("n_entries"),
            F.sum("n_count").alias("umis"),
        )
        upsert_batch(
            affected_deliveries.drop("shelf").join(
                delivery_stats, DELIVERY_KEY, "left"
            ),
            batch_id,
            f"{output_dir}/deliveries",
            DELIVERY_KEY,
        )

    (
        lines.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return _read_published_deliveries(spark, output_dir).drop("batches")
