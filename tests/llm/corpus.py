"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})

# Covers unusual whitespace, non-ASCII case mappings and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\x0b\x0c\r\n\n",
    "one",
    "Two words",
    "no\u00a0break\u2003em\x1cfile\x85next",
    "\u0130STANBUL \u212aELVIN \u017f ÉTÉ été",
    "\U0001f3b5 \U0001f3b6\x00 音楽",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key doc ids words size line digest dropped node root verdict secrets n_lines".split()

_SYLLABLES = "an be co di er fa gu hi jo ka le mi no or pu ra se ti un vo".split()


def random_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = next_roots
    return roots


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def write_corpus(
    data_dir: Path,
    texts: Iterable[str | None],
    sources: Mapping[int, str | None] | None = None,
    quality: Mapping[int, int | None] | None = None,
) -> str:
    """Write `documents` (IDs starting at 0) and `labels` as Parquet and return the directory path."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (sources or {}).get(doc_id),
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": value}
        for doc_id, value in (quality or {}).items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_sample_texts(data_dir: str) -> list[str]:
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by the DataFrame's first column."""
    rows = df.toArrow().sort_by(df.columns[0])
    return list(zip(*(rows[name].to_pylist() for name in columns)))
