"""Generate a small test atlas with known structure and edge-case rows. All names, barcodes and counts are synthetic."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
SPAN_LIST = pa.list_(pa.struct({"from_pos": INT, "to_pos": INT}))
TEXT_LIST = pa.list_(TEXT)
SCHEMAS = {
    "umi_counts": {"cell_id": LONG, "sample_id": TEXT, "gene": TEXT, "umis": LONG},
    "cells": {
        "cell_id": LONG,
        **dict.fromkeys(
            ["sample_id", "barcode", "dataset", "tissue", "cell_type"], TEXT
        ),
        "embedding": pa.list_(pa.float32()),
    },
    "aligned_reads": {
        **dict.fromkeys(["sample_id", "barcode", "umi", "chrom", "strand"], TEXT),
        "read_start": INT,
        "read_len": INT,
    },
    "sample_files": {
        "file_path": TEXT,
        "delivered_at": pa.timestamp("us"),
        "line_no": LONG,
        "line_text": TEXT,
    },
    "genes": {
        **dict.fromkeys(["gene", "chrom", "strand"], TEXT),
        "start_pos": INT,
        "end_pos": INT,
        "exons": SPAN_LIST,
        "repeats": SPAN_LIST,
    },
    "curated_lists": {"list_name": TEXT, "entry_no": INT, "entry": TEXT},
    "ref_labels": {"profile_id": LONG, "label_main": TEXT, "label_fine": TEXT},
    "ref_profiles": {"profile_id": LONG, "gene": TEXT, "logexpr": pa.float64()},
    "lr_pairs": {
        "interaction": TEXT,
        "pathway": TEXT,
        **dict.fromkeys(
            ["ligands", "receptors", "agonists", "antagonists", "co_stim", "co_inhib"],
            TEXT_LIST,
        ),
    },
    "protein_links": {"gene_a": TEXT, "gene_b": TEXT},
    "motif_ranks": {"motif": TEXT, "species": TEXT, "gene": TEXT, "gene_rank": INT},
    "motif_tfs": {"motif": TEXT, "species": TEXT, "tf": TEXT},
}

TYPE_CENTERS = {
    "VS0:Origin": (-6, 0),
    "VS1:Transit": (-2, 1),
    "VS2:Drain": (1, -4),
    "VS3:Sprout": (2, 5),
    "Guard_cell": (7, 8),
    "Wall_cell": (-9, -7),
}
GENERIC_GENES = [f"G{i:03d}" for i in range(280)]
MARKERS = ["PTPRC", "EPCAM", "HBB", "HBA2", "JCHAIN", "CD79A", "CD79B"]
GENES = [
    *GENERIC_GENES,
    "MT-A",
    "MT-B",
    "mt-c",
    "MTX",
    "IGA",
    "IGB",
    "Igc",
    "RPL1",
    "RPS1",
    "VWF",
    "ACTA2",
    *MARKERS,
    "SILENT",
]
# Each cell type upregulates a distinct set of 20 genes, the first of which is a transcription factor.
GENE_PROGRAMS = {
    cell_type: GENERIC_GENES[20 * i : 20 * i + 20]
    for i, cell_type in enumerate(TYPE_CENTERS)
}
SAMPLES = {
    "A_N": ("DS01", 45),
    "007": ("DS01", 30),
    "B T": ("DS02", 50),
    "C_T": ("DS05", 20),
    "D_T": ("DS08", 34),
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write rows as Parquet tables using the atlas schemas and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = SCHEMAS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        ),
        path,
    )


def make_file_rows(path: str, day: int, lines: list[str]) -> list[tuple]:
    return [
        (path, datetime(2031, 5, day), line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def make_sample_rows(
    sample: str, day: int, genes: list[str], barcodes: list[str], entries: list[str]
) -> list[tuple]:
    """Build the sample_files rows for a well-formed delivery of one sample folder."""
    matrix_lines = [
        "%%MatrixMarket",
        f"{len(genes)} {len(barcodes)} {len(entries)}",
        *entries,
    ]
    return [
        *make_file_rows(
            f"data/{sample}/features.tsv",
            day,
            [f"ID\t{gene}\tGene Expression" for gene in genes],
        ),
        *make_file_rows(f"data/{sample}/barcodes.tsv", day, barcodes),
        *make_file_rows(f"data/{sample}/matrix.mtx", day, matrix_lines),
    ]


def _generate_expression(rng: np.random.Generator, cell_types: list[str]) -> np.ndarray:
    means = np.tile(
        np.random.default_rng(1).lognormal(0.4, 0.8, len(GENES)), (len(cell_types), 1)
    )
    means[:, :120] *= 0.3
    means[:, -len(MARKERS) - 1 :] = [*[0.03] * len(MARKERS), 0]
    means *= np.where(
        [np.isin(GENES, GENE_PROGRAMS[cell_type]) for cell_type in cell_types], 20, 1
    )
    return rng.poisson(
        means
        * rng.lognormal(0.9, 0.4, (len(cell_types), 1))
        * rng.gamma(8, 1 / 8, means.shape)
    )


def _generate_atlas(rng: np.random.Generator) -> tuple[list, list]:
    cell_sources = [
        (sample, dataset)
        for sample, (dataset, size) in SAMPLES.items()
        for _ in range(size)
    ]
    cell_sources.append(("LONE", "DS03"))
    cell_types = [list(TYPE_CENTERS)[i % 6] for i in range(len(cell_sources))]
    counts = _generate_expression(rng, cell_types)
    cells = []
    for i, ((sample, dataset), cell_type) in enumerate(zip(cell_sources, cell_types)):
        tissue = (
            "Normal"
            if cell_type in ("VS0:Origin", "Wall_cell")
            else ["Tumor", "Tumor", "Margin", "Tumor", None][i % 5]
        )
        embedding = (
            np.pad(TYPE_CENTERS[cell_type], (0, 28)) + rng.normal(0, 0.8, 30)
        ).tolist()
        label = None if dataset == "DS08" else cell_type
        cells.append(
            [3 * i - 10, sample, f"BC{i % 50}-1", dataset, tissue, label, embedding]
        )

    cells[1][6], cells[2][6], cells[3][6] = None, [1.0] * 29, [0.0] * 30
    cells[4][6][7], cells[5][6][0], cells[6][6][29] = float("nan"), None, float("-inf")
    for duplicate_index in (8, 9, 150):
        cells[duplicate_index][6] = cells[7][6]
    cells[10][5] = cells[11][5] = "Rare_β"
    cells[12][5] = None
    counts[[13, 14, 151]] = 0
    counts[15] *= 100
    counts[16] = 2 * counts[17]
    counts[18, GENES.index("MT-A")] = 900

    umi_rows = [
        (cells[row][0], cells[row][1], GENES[column], counts[row, column])
        for row, column in np.argwhere(counts)
    ]
    umi_rows += umi_rows[::97]
    umi_rows += [
        (cells[13][0], "A_N", "HBB", 0),
        (9999, "A_N", "G001", 4),
        (cells[20][0], "WRONG", "SPIKE-1", 50),
    ]
    return cells, [umi_rows[index] for index in rng.permutation(len(umi_rows))]


def _generate_genes() -> list:
    genes = []
    for i, gene in enumerate(GENES):
        start = 16_000 + 3_000 * i
        exons = [
            {"from_pos": start, "to_pos": start + 499},
            {"from_pos": start + 1500, "to_pos": start + 1999},
        ]
        repeats = [{"from_pos": start + 900, "to_pos": start + 1100}]
        genes.append(
            [
                gene,
                f"chr{1 + i // 140}",
                "+-"[i % 2],
                start,
                start + 1999,
                exons,
                repeats,
            ]
        )
    genes[0][4] = genes[2][3] + 700
    genes[3][5], genes[4][6], genes[5][5] = (
        None,
        None,
        [None, {"from_pos": None, "to_pos": 10**6}, genes[5][5][1]],
    )
    genes[6][1:], genes[50][3], genes[61][3] = [None] * 6, None, genes[60][3]
    return genes


def _generate_reads(rng: np.random.Generator) -> list:
    reads = []
    for _ in range(5000):
        gene_index = int(rng.integers(14))
        molecule = (
            str(rng.choice(["A_N", "007"])),
            f"BC{rng.integers(48)}-1",
            f"U{rng.integers(5)}",
            "chr1",
        )
        strand = "+-"[(gene_index + (rng.random() < 0.05)) % 2]
        reads.append(
            (
                *molecule,
                strand,
                15_950 + 3_000 * gene_index + 50 * int(rng.integers(42)),
                100,
            )
        )
    reads_with_nulls = [
        tuple(None if i == null_index else value for i, value in enumerate(reads[0]))
        for null_index in range(1, 6)
    ]
    return [
        *reads,
        *reads[:200],
        *reads_with_nulls,
        ("A_N", "BC1-1", "U1", "chr1", "+", 2**31 - 5, 100),
    ]


def _generate_sample_folders(rng: np.random.Generator) -> list:
    def make_delivery(
        sample: str, day: int, genes: list[str], n_cells: int
    ) -> list[tuple]:
        counts = _generate_expression(
            rng, [list(TYPE_CENTERS)[i % 3] for i in range(n_cells)]
        )[:, : len(genes)]
        entries = [
            f"{gene + 1} {cell + 1} {counts[cell, gene]}"
            for cell, gene in np.argwhere(counts)
        ]
        barcodes = [*(f"BC{i}-1" for i in range(n_cells - 1)), "BC0-1", "EMPTY-1"]
        return make_sample_rows(
            sample, day, genes, barcodes, [*entries, entries[0], "2\t2  0\r"]
        )

    minimal_axes = ["G000"], ["BC0-1"]
    return [
        *make_delivery("S1", 3, GENERIC_GENES[:70], 40),
        *make_delivery(
            "S1",
            9,
            [*GENERIC_GENES[:66], "G000", "G000.1", "G000", "G000.3", "G000.1", "g000"],
            42,
        ),
        *make_delivery("042", 4, GENERIC_GENES[:75], 33),
        *make_delivery("042", 8, GENERIC_GENES[:75], 33)[:-5],
        *make_sample_rows("one cell", 2, GENERIC_GENES[:60], ["BC0-1"], ["1 1 3"]),
        *make_sample_rows("EMPTIED", 2, GENERIC_GENES[:60], ["BC0-1"], ["1 1 3"]),
        *make_sample_rows("EMPTIED", 6, GENERIC_GENES[:60], ["BC0-1"], []),
        *make_sample_rows(
            "BAD",
            2,
            *minimal_axes,
            [
                "1 1 -3",
                "2 1 1",
                "1 0 1",
                "1 1 1234567890",
                "1 x 1",
                "1 1",
                "1 1 ３",
                "1 1 1",
            ],
        ),
        *make_sample_rows("PART", 2, minimal_axes[0], [], []),
        *make_file_rows(
            "data/OLD/genes.tsv",
            2,
            [*(f"ID\t{gene}\r" for gene in GENERIC_GENES[:60]), ""],
        ),
        *make_file_rows("data/OLD/barcodes.tsv", 2, ["", " BC0-1\r", "BC1-1"]),
        *make_file_rows(
            "data/OLD/matrix.mtx", 2, ["%", "", "60 2 2", "60 1 5", "% note", "001 2 7"]
        ),
        *make_file_rows("data/NOTAB/genes.tsv", 2, ["G000"]),
        *make_file_rows("data/NOTAB/barcodes.tsv", 2, ["BC0-1"]),
        *make_file_rows("data/NOTAB/matrix.mtx", 2, ["1 1 0"]),
        *make_file_rows("data/S1/genes.tsv", 9, ["ignored"]),
        *make_file_rows("data/S1/old/matrix.mtx", 20, ["1 1 1"]),
        *make_file_rows("data/STRAY/notes.txt", 2, ["nothing here"]),
        *make_file_rows("data/manifest.txt", 2, ["S1"]),
    ]


def _generate_dense_files(rng: np.random.Generator) -> list:
    cell_types = [list(TYPE_CENTERS)[i % 6] for i in range(60)]
    rows = []
    for subset in ("first", "02"):
        header = ",".join(
            ['""', *(f'"C{i}-1"' for i in range(57)), '"C0-1"', '"a,""b"""', "plain"]
        )
        lines = [
            ",".join([f'"{gene}"', *map(str, values)])
            for gene, values in zip(GENES, _generate_expression(rng, cell_types).T)
        ]
        edge_case_values = [
            "NA",
            "",
            "1e+01",
            "2.0",
            "2.5",
            "-1",
            '"3"',
            "1e10",
            "1d",
            "Infinity",
            *["0"] * 49,
            "4",
        ]
        lines += [
            ",".join(["G001", *edge_case_values]) + "\r",
            "",
            '"SHORT",1,2',
            lines[5],
            '"OPEN' + ",1" * 60,
        ]
        path = f"filtered_counts/downsampled_atlas_{subset}_filtered_counts.csv"
        rows += make_file_rows(path, 9, ["", header, *lines]) + make_file_rows(
            path, 2, [header, lines[0]]
        )
        rows += make_file_rows(f"{path}.bak", 9, [header, lines[0]])

    cell_names = [f"C{i}.1" for i in range(60)]
    labels = [
        f"C{i}-1\t{cell_type.replace('VS2:', 'VS2-')}"
        for i, cell_type in enumerate(cell_types[:58])
    ]
    labels += [
        "C0-1\tWall_cell",
        "GHOST-1\tGhost_cell",
        "no tab",
        "C58-1\tWall_cell\textra",
    ]
    transforms = {
        "good": lambda lines: [*lines, "\t".join(["UNKNOWN", *["9"] * 60])],
        "2": lambda lines: lines[:150],
        "short": lambda lines: [*lines[:5], "G200\t1"],
        "decimal": lambda lines: [*lines[:5], lines[5] + ".5"],
        "twice": lambda lines: [*lines[:5], lines[4]],
    }
    for experiment, transform in transforms.items():
        lines = [
            "\t".join([gene, *map(str, values)])
            for gene, values in zip(GENES, _generate_expression(rng, cell_types).T)
        ]
        rows += make_file_rows(
            f"cnv/{experiment}/counts.mat",
            4,
            transform(["\t".join(cell_names), *lines]),
        )
        rows += make_file_rows(f"cnv/{experiment}/label.txt", 4, labels)
        rows += make_file_rows(f"cnv/{experiment}/ref.txt", 4, ["VS0:Origin"])
        rows += make_file_rows(
            f"cnv/{experiment}/ref.txt", 5, ["Guard_cell,VS2-Drain,Ghost_cell\r"]
        )
    return rows + make_file_rows("cnv/partial/label.txt", 4, labels)


def _generate_resources(rng: np.random.Generator) -> dict[str, list]:
    tfs = [program[0] for program in GENE_PROGRAMS.values()]
    curated_lists = {
        "features": [
            *GENERIC_GENES[:130],
            "G003",
            "IGA",
            "Igc",
            "SILENT",
            "HBB",
            "UNKNOWN",
        ],
        "heatmap_panel": ["G021", "UNKNOWN", "G001", "SILENT", "G021", "VWF"],
        "violin_panel": ["G001", "G001", "G200", "SILENT", "HBB", "UNKNOWN"],
        "tfs_hs": [*tfs, tfs[0], "G250", "SILENT", "UNKNOWN"],
        "tfs_mm": tfs[:2],
        "type_levels": [
            "Wall_cell",
            "Unused",
            "Rare_β",
            *list(TYPE_CENTERS)[:3],
            "Guard_cell",
            "Wall_cell",
        ],
    }
    profiles = [
        (profile_id, cell_type)
        for profile_id, cell_type in enumerate(3 * list(TYPE_CENTERS))
    ]
    log_expr = np.log2(
        1 + _generate_expression(rng, [cell_type for _, cell_type in profiles])
    ).round(1)

    def sample_genes(count: int) -> list[str] | None:
        return (
            rng.choice(
                [*GENERIC_GENES[:120:4], *GENERIC_GENES[200:206]], count
            ).tolist()
            or None
        )

    rankings = {}
    for motif in range(30):
        top_genes = (
            GENE_PROGRAMS[list(GENE_PROGRAMS)[motif % 6]][1 + motif // 6 : 14]
            if motif < 7
            else []
        )
        rankings[f"M{motif}"] = [
            *top_genes,
            *rng.permutation(
                [gene for gene in GENERIC_GENES[2:] if gene not in top_genes]
            ).tolist(),
        ]
    return {
        "curated_lists": [
            (name, entry_no, entry)
            for name in curated_lists
            for entry_no, entry in enumerate(curated_lists[name], 1)
        ],
        "ref_labels": [
            (99, "No profile", None),
            *(
                (profile_id, cell_type[:2], cell_type + ", γ" if profile_id else None)
                for profile_id, cell_type in profiles
            ),
        ],
        "ref_profiles": [
            (98, "G001", 1.0),
            *(
                (profile_id, gene, log_expr[profile_id, gene_index])
                for profile_id, _ in profiles
                for gene_index, gene in enumerate(GENERIC_GENES)
                if gene_index != 9 * profile_id
            ),
        ],
        "lr_pairs": [
            *(
                (
                    f"I{i}",
                    ["VEGF", "WNT", "TNF"][i % 3],
                    *map(sample_genes, rng.integers([1, 1, 0, 0, 0, 0], 3)),
                )
                for i in range(24)
            ),
            (
                "REPEATS",
                "SOLO",
                ["G000", "G000", None],
                ["G020"],
                ["UNKNOWN", "G200"],
                [],
                [None],
                None,
            ),
            (
                "NO_SUBUNIT",
                "VEGF",
                ["G000", "UNKNOWN"],
                ["G020"],
                ["MT-A"],
                None,
                None,
                None,
            ),
            ("NO_LIGAND", "VEGF", [None], ["G020"], None, None, None, None),
            ("NEVER", "QUIET", ["SILENT"], ["G020"], None, None, None, None),
        ],
        "protein_links": [
            *(sample_genes(2) for _ in range(40)),
            ("G000", "G000"),
            ("G000", "UNKNOWN"),
            ("G004", "G001"),
        ],
        "motif_ranks": [
            (motif, species, gene, rank)
            for motif, ranking in rankings.items()
            for species, ranked_genes in (("hs", ranking), ("mm", ranking[:200]))
            for rank, gene in enumerate(ranked_genes, 1)
        ],
        "motif_tfs": [
            *((f"M{motif}", "hs", tfs[motif % 6]) for motif in (0, 0, 1, 2, 3, 6, 20)),
            ("M1", "mm", tfs[1]),
        ],
    }


def generate_edge_case_tables() -> dict[str, list]:
    """Return the rows of all twelve tables, keyed by table name."""
    rng = np.random.default_rng(7)
    cells, umi_counts = _generate_atlas(rng)
    file_rows = _generate_sample_folders(rng) + _generate_dense_files(rng)
    file_rows += file_rows[::13]
    return {
        "cells": cells,
        "umi_counts": umi_counts,
        "genes": _generate_genes(),
        "aligned_reads": _generate_reads(rng),
        "sample_files": [file_rows[index] for index in rng.permutation(len(file_rows))],
        **_generate_resources(rng),
    }
