"""Audit, ingest, merge and upsert sample folders of sparse matrix, gene and barcode files.

A delivery is a snapshot of one sample's folder. All deliveries are processed together as a DataFrame of lines,
with no loop over samples, and no step collects a whole file into a single task.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from cellweave.functions.counts import broadcast_if_small
from cellweave.functions.ranks import with_running_total
from cellweave.functions.storage import resolve_output_dir, glob_paths
from cellweave.sources.text_files import read_delivered_lines

SAMPLE_FILE_GLOB = "*/{matrix.mtx,features.tsv,genes.tsv,barcodes.tsv}{,.gz}"
SAMPLE_PATH_PATTERN = r"^data/([^/]+)/([^/]+)\z"
SIZE_LINE_PATTERN = r"^[0-9]+[ \t]+[0-9]+[ \t]+[0-9]+\z"
ENTRY_LINE_PATTERN = r"^[0-9]{1,9}[ \t]+[0-9]{1,9}[ \t]+[0-9]{1,9}\z"
DELIVERY_KEY = ["sample_id", "delivered_at"]
LINES_PER_SORT = 65_536

COUNT_SCHEMA = "sample_id string, barcode string, gene string, umis long"
CELL_SCHEMA = (
    "sample_id string, barcode string, barcode_no long, n_count long, n_feature long"
)
GENE_SCHEMA = "sample_id string, gene string, gene_no long"
CHANGE_LOG_SCHEMA = (
    "sample_id string, delivered_at timestamp_ntz, "
    "n_inserted long, n_updated long, n_unchanged long, n_deleted long, stored_umis long"
)


class DeliveryAudit(NamedTuple):
    """Validation results for a set of deliveries."""

    deliveries: DataFrame  # line counts and status per delivery
    lines: DataFrame  # gene, barcode and matrix entry lines, with their role and is_bad flag


class ParsedSamples(NamedTuple):
    """Parsed deliveries, including cells and genes that have no counts."""

    counts: DataFrame
    cells: DataFrame
    genes: DataFrame


def audit_deliveries(rows: DataFrame) -> DeliveryAudit:
    """Validate each delivery's files against each other and against the size line of its matrix."""
    text, file = col("text"), col("file")
    is_content = (text != "") & ~((file == "matrix.mtx") & text.startswith("%"))
    lines = (
        rows.filter(col("file_path").rlike(SAMPLE_PATH_PATTERN))
        .select(
            "file_path",
            "delivered_at",
            "line_no",
            btrim("line_text", lit(" \t\r")).alias("text"),
        )
        .distinct()
        .withColumns(
            {
                "sample_id": split("file_path", "/")[1],
                "file": split("file_path", "/")[2],
            }
        )
        .withColumn("file", when(is_content, file))
        .checkpoint()
    )

    n_features = count_if(file == "features.tsv")
    shapes = lines.groupBy(*DELIVERY_KEY).agg(
        when(n_features > 0, "features.tsv").otherwise("genes.tsv").alias("gene_file"),
        when(n_features > 0, n_features)
        .otherwise(count_if(file == "genes.tsv"))
        .alias("n_genes"),
        count_if(file == "barcodes.tsv").alias("n_barcodes"),
        greatest(count_if(file == "matrix.mtx") - 1, lit(0)).alias("n_entries"),
        F.min(when(file == "matrix.mtx", struct("line_no", "text"))).alias("size_line"),
    )
    shapes = shapes.checkpoint()

    numbers = split(text, "[ \t]+").try_cast("array<long>")
    role = (
        when(file == col("gene_file"), "gene")
        .when(file == "barcodes.tsv", "barcode")
        .when(
            (file == "matrix.mtx") & (col("line_no") > col("size_line.line_no")),
            "entry",
        )
    )
    in_range = get("entry", 0).between(1, col("n_genes")) & get("entry", 1).between(
        1, col("n_barcodes")
    )
    is_bad = when(col("role") == "entry", ~coalesce(in_range, lit(False))).otherwise(
        (col("role") == "gene") & ~text.contains("\t")
    )
    audited_lines = (
        lines.join(broadcast_if_small(shapes), DELIVERY_KEY)
        .withColumns(
            {"role": role, "entry": when(text.rlike(ENTRY_LINE_PATTERN), numbers)}
        )
        .filter(isnotnull("role"))
        .select(
            *DELIVERY_KEY,
            "file_path",
            "line_no",
            "text",
            "role",
            "entry",
            is_bad.alias("is_bad"),
        )
        .checkpoint()
    )

    declared_sizes = when(text.rlike(SIZE_LINE_PATTERN), numbers)
    status = (
        when(
            (least("n_genes", "n_barcodes") == 0) | isnull("size_line"), "missing_file"
        )
        .when(
            ~declared_sizes.eqNullSafe(array("n_genes", "n_barcodes", "n_entries")),
            "size_mismatch",
        )
        .when(col("n_flawed") > 0, "bad_line")
        .otherwise("ok")
    )
    bad_line_counts = (
        audited_lines.filter(col("is_bad"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("n_flawed"),
            count_if(col("role") == "entry").alias("n_bad"),
        )
    )
    deliveries = (
        shapes.join(bad_line_counts, DELIVERY_KEY, "left")
        .fillna(0, ["n_bad"])
        .withColumn("text", col("size_line.text"))
        .select(
            *DELIVERY_KEY,
            "n_genes",
            "n_barcodes",
            "n_entries",
            "n_bad",
            status.alias("status"),
        )
    )
    return DeliveryAudit(deliveries.checkpoint(), audited_lines)


def get_latest_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each sample's latest delivery that passed the audit."""
    valid = deliveries.filter(col("status") == "ok")
    return valid.groupBy("sample_id").agg(F.max("delivered_at").alias("delivered_at"))


def _make_gene_names_unique(symbols: DataFrame) -> DataFrame:
    """Rename duplicates of a ``symbol`` in a gene list to symbol.1, symbol.2, ..., skipping names already in use."""
    suffix_pattern = r"(?s)^(.*)\.([1-9][0-9]{0,8})\z"
    used_suffixes = (
        symbols.filter(col("symbol").rlike(suffix_pattern))
        .withColumn(
            "suffix", regexp_extract("symbol", suffix_pattern, 2).try_cast("int")
        )
        .groupBy(
            *DELIVERY_KEY, regexp_extract("symbol", suffix_pattern, 1).alias("symbol")
        )
        .agg(sort_array(collect_set("suffix")).alias("taken"))
    )
    dup_idx = col("repeat")
    symbol_window = Window.partitionBy(*DELIVERY_KEY, "symbol").orderBy("gene_no")
    free_suffix = coalesce(
        aggregate("taken", dup_idx, lambda acc, used: acc + (used <= acc).cast("int")),
        dup_idx,
    )
    return (
        symbols.withColumn("repeat", row_number().over(symbol_window) - 1)
        .join(used_suffixes, [*DELIVERY_KEY, "symbol"], "left")
        .select(
            *DELIVERY_KEY,
            concat_ws(".", "symbol", when(dup_idx > 0, free_suffix)).alias("gene"),
            "gene_no",
        )
    )


def parse_deliveries(audit: DeliveryAudit, selected: DataFrame) -> ParsedSamples:
    """Resolve the matrix entries of the ``selected`` valid deliveries to barcodes and genes."""
    lines = audit.lines.join(
        broadcast_if_small(selected.select(*DELIVERY_KEY).checkpoint()),
        DELIVERY_KEY,
        "left_semi",
    )
    role = col("role")
    position = col("before") + 1
    label_lines = lines.filter(role != "entry").select(
        *DELIVERY_KEY, "role", "line_no", "text"
    )
    sort_bucket = floor(col("line_no") / LINES_PER_SORT)
    label_lines = with_running_total(
        label_lines, [*DELIVERY_KEY, "role"], sort_bucket, ["line_no"]
    ).checkpoint()

    symbols = label_lines.filter(role == "gene").select(
        *DELIVERY_KEY,
        position.alias("gene_no"),
        get(split("text", "\t"), 1).alias("symbol"),
    )
    genes = _make_gene_names_unique(symbols).checkpoint()
    barcodes = label_lines.filter(role == "barcode").select(
        *DELIVERY_KEY, position.alias("barcode_no"), col("text").alias("barcode")
    )
    counts = (
        lines.filter(role == "entry")
        .withColumns(
            {
                "gene_no": get("entry", 0),
                "barcode_no": get("entry", 1),
                "umis": get("entry", 2),
            }
        )
        .filter(col("umis") > 0)
        .join(genes, [*DELIVERY_KEY, "gene_no"])
        .join(barcodes, [*DELIVERY_KEY, "barcode_no"])
        .groupBy(*DELIVERY_KEY, "barcode", "gene")
        .agg(F.sum("umis").alias("umis"))
        .checkpoint()
    )
    cells = (
        barcodes.unionByName(counts, allowMissingColumns=True)
        .groupBy(*DELIVERY_KEY, "barcode")
        .agg(
            F.min("barcode_no").alias("barcode_no"),
            coalesce(F.sum("umis"), lit(0)).alias("n_count"),
            count("umis").alias("n_feature"),
        )
    )
    return ParsedSamples(counts, cells, genes)


def read_stored_samples(spark: SparkSession, folder: str) -> ParsedSamples:
    """Read all samples that ``ingest_sample_folders`` has written to ``folder``."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{folder}/counts")
    cells = spark.read.schema(CELL_SCHEMA).parquet(f"{folder}/cells")
    genes = spark.read.schema(GENE_SCHEMA).parquet(f"{folder}/genes")
    # A sample redelivered with no counts does not overwrite its old partition, so filter out the stale rows.
    non_empty_samples = cells.filter(col("n_count") > 0).select("sample_id").distinct()
    return ParsedSamples(
        counts.join(non_empty_samples, "sample_id", "left_semi"), cells, genes
    )


def sample_folder_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each delivery's dimensions and validation status. Writes ``bad_lines`` with path and line number."""
    output_dir = resolve_output_dir(spark, output_dir, "sample_folder_audit")
    audit = audit_deliveries(
        read_delivered_lines(spark, data_dir, "data", SAMPLE_FILE_GLOB)
    )

    bad_lines = audit.lines.filter(col("is_bad")).select(
        "file_path", "delivered_at", "line_no", "text"
    )
    bad_lines.write.parquet(f"{output_dir}/bad_lines", mode="overwrite")
    return audit.deliveries


def ingest_sample_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each sample's latest valid delivery, and return the stored counts with per-cell totals.

    ``data_dir`` contains either one subfolder per sample or the table of delivered lines. ``counts``, ``cells``
    and ``genes`` are partitioned by sample, and a rerun overwrites only the samples in its input. Invalid
    deliveries are listed in ``quarantine`` with the reason.
    """
    output_dir = resolve_output_dir(spark, output_dir, "ingest_sample_folders")
    audit = audit_deliveries(
        read_delivered_lines(spark, data_dir, "data", SAMPLE_FILE_GLOB)
    )
    samples = parse_deliveries(audit, get_latest_valid_deliveries(audit.deliveries))

    audit.deliveries.filter(col("status") != "ok").write.parquet(
        f"{output_dir}/quarantine", mode="overwrite"
    )
    for name, table in samples._asdict().items():
        (
            table.drop("delivered_at")
            .hint("rebalance", "sample_id")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(f"{output_dir}/{name}", mode="overwrite", partitionBy="sample_id")
        )

    stored = read_stored_samples(spark, output_dir)
    return stored.counts.join(
        broadcast_if_small(stored.cells.drop("barcode_no")), ["sample_id", "barcode"]
    )


def merge_sample_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_dir: str | None = None,
) -> DataFrame:
    """Merge all stored samples, whose gene lists may differ, and report each gene's coverage.

    Samples are read from ``samples_dir``, or are first ingested from ``data_dir``. Writes ``merged_counts`` and
    ``merged_cells`` with cell names of the form sample/barcode, which are unique across samples.
    """
    output_dir = resolve_output_dir(spark, output_dir, "merge_sample_matrices")
    if samples_dir is None:
        samples_dir = f"{output_dir}/samples"
        ingest_sample_folders(spark, data_dir, samples_dir)
    counts, cells, genes = read_stored_samples(spark, samples_dir)

    cell_name = concat_ws("/", "sample_id", "barcode").alias("cell_name")
    counts.select(cell_name, "gene", "umis").write.parquet(
        f"{output_dir}/merged_counts", mode="overwrite"
    )
    cells.select(cell_name, "*").write.parquet(
        f"{output_dir}/merged_cells", mode="overwrite"
    )

    n_samples, n_merged_cells = cells.agg(
        count_distinct("sample_id"), count("*")
    ).first()
    return (
        genes.groupBy("gene")
        .agg(count("*").alias("n_samples"), (count("*") == n_samples).alias("in_all"))
        .join(
            counts.groupBy("gene").agg(
                count("*").alias("n_cells"), F.sum("umis").alias("umis")
            ),
            "gene",
            "left",
        )
        .fillna(0, ["n_cells", "umis"])
        .withColumn("mean_umis", col("umis") / n_merged_cells)
    )


def _read_change_log(spark: SparkSession, store: str) -> DataFrame:
    """Read the log of deliveries applied to a store, or return an empty DataFrame if the store is new."""
    if not glob_paths(spark, f"{store}/change_log"):
        return spark.createDataFrame([], CHANGE_LOG_SCHEMA)
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(f"{store}/change_log")


def read_current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Read the counts of each sample's latest committed delivery from an ``upsert_sample_deliveries`` store."""
    latest = (
        _read_change_log(spark, store)
        .groupBy("sample_id")
        .agg(F.max("delivered_at").alias("delivered_at"))
    )
    versions = spark.read.schema(f"{COUNT_SCHEMA}, version string").parquet(
        f"{store}/counts"
    )
    latest = latest.withColumn("version", col("delivered_at").cast("string"))
    return versions.join(broadcast_if_small(latest), ["sample_id", "version"]).drop(
        "version"
    )


def upsert_sample_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid deliveries that are newer than each sample's stored version, and return the full change log.

    Each delivery's counts are written to their own partition and become current only once the delivery is
    committed to ``change_log``, which is written last. Updates are therefore atomic per sample, even if the job is
    interrupted. All deliveries are compared with their predecessors in one join instead of being replayed in order.
    """
    store = resolve_output_dir(spark, output_dir, "upsert_sample_deliveries")
    audit = audit_deliveries(
        read_delivered_lines(spark, data_dir, "data", SAMPLE_FILE_GLOB)
    )

    latest = (
        _read_change_log(spark, store)
        .groupBy("sample_id")
        .agg(F.max("delivered_at").alias("head"))
    )
    previous = coalesce(
        lag("delivered_at").over(
            Window.partitionBy("sample_id").orderBy("delivered_at")
        ),
        "head",
    )
    pending = (
        audit.deliveries.filter(col("status") == "ok")
        .join(latest, "sample_id", "left")
        .filter(isnull("head") | (col("delivered_at") > col("head")))
        .select(*DELIVERY_KEY, previous.cast("string").alias("version"))
        .checkpoint()
    )
    new = parse_deliveries(audit, pending).counts
    (
        new.withColumn("version", col("delivered_at").cast("string"))
        .drop("delivered_at")
        .hint("rebalance", "sample_id", "version")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(
            f"{store}/counts", mode="overwrite", partitionBy=["sample_id", "version"]
        )
    )

    versions = spark.read.schema(f"{COUNT_SCHEMA}, version string").parquet(
        f"{store}/counts"
    )
    old = versions.join(
        broadcast_if_small(pending), ["sample_id", "version"]
    ).withColumnRenamed("umis", "old_umis")
    changes = (
        new.join(old, [*DELIVERY_KEY, "barcode", "gene"], "full")
        .groupBy(*DELIVERY_KEY)
        .agg(
            count_if(isnull("old_umis")).alias("n_inserted"),
            count_if(col("umis") != col("old_umis")).alias("n_updated"),
            count_if(col("umis") == col("old_umis")).alias("n_unchanged"),
            count_if(isnull("umis")).alias("n_deleted"),
            F.sum("umis").alias("stored_umis"),
        )
    )
    # Repartition so that each sample's log rows are written to one file and committed atomically.
    log_rows = (
        pending.select(*DELIVERY_KEY)
        .join(changes, DELIVERY_KEY, "left")
        .fillna(0)
        .repartition("sample_id")
    )
    log_rows.write.parquet(f"{store}/change_log", mode="append")
    return _read_change_log(spark, store)
