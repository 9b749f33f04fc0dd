"""Column expressions and Arrow helpers shared by the document operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spinmart.operators.skew import lookup

# The only word delimiters. Java's `\s` and Python's `bytes.split()` use the same set.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column, blanking: str = "") -> Column:
    """Lowercase ASCII letters only, and replace the characters in `blanking` with spaces."""
    spaces = " " * len(blanking)
    return F.translate(
        text, string.ascii_uppercase + blanking, string.ascii_lowercase + spaces
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key(*extra_cols: str) -> Column:
    """Build a key from the id and a content hash, since ids can be null or duplicated."""
    content_hash = F.xxhash64(*(F.xxhash64(column) for column in ("text", *extra_cols)))
    return F.struct(F.col("doc_id"), content_hash.alias("content"))


def join_to_documents(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to `lookup_df`, which must have one row per `key`.

    Document columns are returned in a `doc` struct to avoid name collisions.
    A shuffle hash join is used to avoid sorting the document text.
    """
    # Match the lookup key's exact type so later steps on `key` reuse the join's partitioning.
    join_key = join_key.cast(lookup_df.schema["key"].dataType)
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("doc"))
    return lookup(keyed_docs, lookup_df.hint("shuffle_hash"), ["key"], how)


def make_elementwise_udf(
    function: Callable[..., object], return_type: str
) -> Callable[[Column], Column]:
    """Wrap `function` in an Arrow UDF that converts batch values to Python one at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(process_batch, spark_type)
