"""Text preprocessing for the toxicity and emotion models."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from memowatch.functions.escapes import try_unescape, unescape_or_keep
from memowatch.models.splitter import Splitter
from memowatch.models.text_models import SpellingCorrector


def _remove_digits(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"\p{Nd}+", "")


def _decode_text(text: Column, compat: bool) -> Column:
    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (unescape_or_keep(texts, compat) for texts in batches)

    return decode(make_valid_utf8(text))


def strip_digits(decoded_text: Column) -> Column:
    """Remove digits from already unescaped text to prepare it for the word splitter."""

    @arrow_udf("string")
    def delete_digits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_remove_digits, batches)

    return delete_digits(make_valid_utf8(decoded_text))


def normalize_text(text: Column, compat: bool = False) -> Column:
    """Decode escape sequences and remove digits to prepare ``text`` for the word splitter.

    Decoding and word splitting both need Python. Removing digits in Python too lets Spark run all
    three steps in one worker, instead of serialising every text out of the JVM twice.
    """

    @arrow_udf("string")
    def decode_and_delete_digits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_remove_digits(unescape_or_keep(texts, compat)) for texts in batches)

    return decode_and_delete_digits(make_valid_utf8(text))


def with_decoded_description(texts: DataFrame) -> DataFrame:
    """Add ``decoded_description`` and ``decode_failed``."""
    decoded = try_unescape(col("tx_description"))
    return texts.withColumns(
        {
            "decoded_description": coalesce(decoded, "tx_description"),
            "decode_failed": decoded.isNull(),
        }
    )


def with_clean_description(
    texts: DataFrame,
    splitter: Splitter,
    compat: bool = False,
    repairer: SpellingCorrector | None = None,
) -> DataFrame:
    """Add ``processed_description`` by decoding escape sequences, removing digits and splitting concatenated words.

    If ``repairer`` is given, spelling correction runs before digit removal, because digits can substitute for letters.
    """
    raw_text = col("tx_description")
    output_col = "processed_description"
    if repairer is None:
        normalized = texts.withColumn(output_col, normalize_text(raw_text, compat))
    else:
        corrected = repairer.repair(
            texts.withColumn(output_col, _decode_text(raw_text, compat)), output_col
        )
        normalized = corrected.withColumn(output_col, strip_digits(col(output_col)))
    return splitter.split(normalized, output_col, into=output_col)
