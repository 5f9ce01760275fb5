"""Evaluation of word splitters on phrases with known word boundaries and the spaces removed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, crc32, length

from memowatch.functions.fragments import aggregate
from memowatch.functions.segmentation import MAX_UNSPLIT_TOKEN_LENGTH
from memowatch.models.splitter import Splitter


def split_train_test(phrases: DataFrame, num_folds: int) -> tuple[DataFrame, DataFrame]:
    """Split phrases into a training set and one test fold. Phrases that differ only in spacing share a fold."""
    is_test_fold = crc32(array_join("words", "")) % num_folds == 0
    return phrases.where(~is_test_fold), phrases.where(is_test_fold)


def evaluate_splitter(phrases: DataFrame, splitter: Splitter) -> DataFrame:
    """Return one row of metrics on how well ``splitter`` recovers each phrase's ``words`` from their concatenation.

    ``exact_share`` is the exact-match rate over ``phrases``; ``precision`` and ``recall`` are over word boundaries.
    """
    concatenated_df = phrases.selectExpr("words", "array_join(words, '') AS run").where(
        length("run") > MAX_UNSPLIT_TOKEN_LENGTH
    )
    segmented_df = splitter.split(concatenated_df, "run", into="division")
    boundaries_df = segmented_df.selectExpr(
        f"{_split_offsets_sql('words')} AS wanted",
        f"{_split_offsets_sql('split(division, chr(32))')} AS made",
    )
    true_positives_sql = "sum(size(array_intersect(wanted, made)))"
    metrics = {
        "phrases": "count(*)",
        "exact_share": "avg(int(wanted = made))",
        "precision": f"try_divide({true_positives_sql}, sum(size(made)))",
        "recall": f"try_divide({true_positives_sql}, sum(size(wanted)))",
    }
    return aggregate(boundaries_df, [], metrics)


def _split_offsets_sql(words_sql: str) -> str:
    """Build the SQL for the character offset of each word except the first, ignoring spaces."""
    offsets_sql = f"aggregate({words_sql}, array(0), (ends, word) -> array_append(ends, element_at(ends, -1) + length(word)))"
    return f"slice({offsets_sql}, 2, size({words_sql}) - 1)"
