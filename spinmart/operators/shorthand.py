"""Dictionary encoding of long, frequently repeated strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.sources.scratch import materialize

# Together these limits cap the dictionary, which is sent to every task, at 4 MB.
_MAX_DICTIONARY_ENTRIES = 16_384
_MAX_ENTRY_BYTES = 256
_LITERAL_PREFIX = "="


class DictionaryEncoder:
    """Encode the most frequent strings in the given `columns` of a `sample` as numeric codes.

    Other strings are kept as prefixed literals, and nulls stay null. The encoding is lossless and
    preserves equality, so the choice of sample does not affect results.
    """

    def __init__(self, sample: DataFrame, columns: Sequence[str]):
        texts = sample.select(F.explode(F.array(*columns)).alias("text"))
        counts = (
            texts.filter(F.octet_length("text") <= _MAX_ENTRY_BYTES)
            .groupBy("text")
            .count()
        )
        frequent = counts.orderBy(F.desc("count"), "text").limit(
            _MAX_DICTIONARY_ENTRIES
        )
        self._texts = materialize(
            frequent.agg(F.collect_list("text").alias("texts")), "shorthand"
        )
        self._columns = columns

    def shorten(self, rows: DataFrame) -> DataFrame:
        dictionary = F.broadcast(
            self._texts.select(F.posexplode("texts").alias("_number", "_text"))
        )
        for name in self._columns:
            encoded = F.coalesce(
                F.col("_number").cast("string"), F.concat(F.lit(_LITERAL_PREFIX), name)
            )
            joined = rows.join(dictionary, F.col(name) == F.col("_text"), "left")
            rows = joined.withColumn(name, encoded).drop("_number", "_text")
        return rows

    def restore(self, rows: DataFrame) -> DataFrame:
        def decode(encoded: Column) -> Column:
            # Strip the prefix as binary to preserve invalid UTF-8.
            literal_value = F.substr(encoded.cast("binary"), F.lit(2)).cast("string")
            dictionary_value = F.get(self._texts.scalar(), encoded.try_cast("int"))
            return F.when(encoded.startswith(_LITERAL_PREFIX), literal_value).otherwise(
                dictionary_value
            )

        return rows.withColumns({name: decode(F.col(name)) for name in self._columns})
