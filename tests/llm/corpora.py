"""Synthetic test corpora."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Names that collide with the operators' internal columns, including case variants and names with special characters.
CONFLICTING_COLUMNS = tuple(
    "_ _row_key __size _Hits row_key hash count draw document position a.b x`y".split()
)


def generate_text(
    seed: int, length: int, syllables: str = "ta re mi no ku sel an or é"
) -> str:
    """Generate ``length`` words of synthetic text, twelve words per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "the" if rng.random() < 0.2 else "".join(rng.choices(syllable_pool, k=3))
        for _ in range(length)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, length, 12)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, empty and long texts, ties, and duplicate rows and IDs."""
    passage = generate_text(1, 70)
    footer = "All rights are reserved by the É company"
    long_text = generate_text(2, 40_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\f",
            "\n\n",
            "12345 678",
            "one",
            "One  TWO",
            "a b c\x1cd\x00e",
            "😀 " * 90,
        ),
        *(
            long_text,
            long_text.replace("the", "The", 3) + " more",
            "a" * 5000,
            "x" * 199,
            "x" * 199,
            "ab" * 150,
        ),
        *(
            generate_text(seed, 30)
            + "\n"
            + passage
            + "\n"
            + generate_text(-seed - 50, 30)
            for seed in range(3, 9)
        ),
        *(
            f"{generate_text(seed, 900)}\n {footer.upper() if seed % 2 else footer}\t\n{footer}\n"
            for seed in range(10, 16)
        ),
        *(generate_text(seed, 80) for seed in (20, 20, 20, 21, 22, 23)),
        "### $$$ <b>buy</b> | now | " * 30,
    ]
    sources = ["web", "Web", "ärzte", None, "", "😀", "￿"]
    rows = [
        (3 * index - 9, text, "en" if index % 5 else None, sources[index % 7])
        for index, text in enumerate(texts)
    ]
    rows += [
        (500 + seed, generate_text(seed, 90, "zu sch ver ein ach ü"), "de", "web")
        for seed in range(30, 38)
    ]
    duplicate_id_row = (rows[16][0], generate_text(40, 60) + "\n" + footer, "en", "web")
    null_id_row = (None, footer, None, None)
    boundary_id_rows = [
        (None, generate_text(41, 60), "en", "web"),
        (2**63 - 1, "z", "en", "z"),
    ]
    return [
        *rows,
        rows[17],
        rows[17],
        rows[0],
        duplicate_id_row,
        null_id_row,
        *boundary_id_rows,
    ]


def make_edge_case_items() -> list[tuple]:
    passage = generate_text(1, 70).split()
    items = [
        (10, " ".join(passage[5:30]).upper()),
        (9, "-".join(passage[20:31])),
        (9, "one, two"),
        (2, "12345"),
    ]
    return [
        *items,
        (3, None),
        (4, ""),
        (5, "?!"),
        (None, "buy b now"),
        items[0],
        (6, " ".join(passage[40:49]) + " no"),
    ]


def write_corpus(
    output_dir: Path, documents: list[tuple], items: list[tuple], labels: list[tuple]
) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "benchmark": (BENCHMARK_SCHEMA, items),
        "labels": (LABELS_SCHEMA, labels),
    }
    for name, (schema, rows) in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::3]], schema
            )
            for column in CONFLICTING_COLUMNS if name == "documents" else ():
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(query))


def assert_preserves_other_columns(
    result_df: DataFrame, docs_df: DataFrame, added_columns: list[str]
) -> None:
    assert result_df.columns == docs_df.columns + added_columns
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS)
        for row in result_df.drop("text", *added_columns).collect()
    } <= {CONFLICTING_COLUMNS}
