"""Per-payment signals: text statistics, toxicity, emotion and sentiment.

Every function expects a non-null ``tx_description``. Those that apply a model drop the description,
deduplicate the rows, and require the remaining columns to uniquely identify a payment.
"""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
    unhex,
)

from memowatch.columns import (
    EMOTIONS,
    PAIR_MONTH_KEYS,
    TEXT_STATISTICS,
    TOXICITY_CLASSES,
)
from memowatch.errors import require_columns
from memowatch.functions.fragments import argmax_label
from memowatch.models.signal import Signal, compute_signals
from memowatch.models.text_models import TextModels
from memowatch.models.text_statistics import compute_text_statistics
from memowatch.operators.cleaning import with_clean_description
from memowatch.operators.skew import (
    is_broadcastable,
    join_skewed,
    repartition_by_row_count,
)
from memowatch.session import (
    ThreadSafeCachedProperty,
    checkpoint,
    run_concurrently,
    max_broadcast_rows,
)

# The minimum score at which a message is considered hostile, or a pair is flagged.
ALERT_THRESHOLD = 0.5
IS_HOSTILE = f"toxicity >= {ALERT_THRESHOLD}"
# A text is common if it appears in more than 1/N of the rows, which caps common texts at N for any input size.
MOST_COMMON_TEXTS = 50_000


class SignalFamily(Enum):
    """A group of signals produced by one model. The value lists the output columns."""

    STATISTICS = tuple(TEXT_STATISTICS)
    TOXICITY = tuple(TOXICITY_CLASSES)
    EMOTION = tuple(EMOTIONS)
    SENTIMENT = ("neg", "compound")


ENRICHED_COLUMNS = [
    "txn_id",
    *PAIR_MONTH_KEYS,
    "tx_date",
    "amount",
    *(name for family in SignalFamily for name in family.value),
    "num_trans",
]


class SignalExtractor:
    """Applies text models to a DataFrame of descriptions. Initialization loads the models but reads no text."""

    def __init__(
        self,
        texts: DataFrame,
        models: TextModels,
        families: Sequence[SignalFamily] = tuple(SignalFamily),
        compat: bool = False,
        bulky: Sequence[str] = (),
    ):
        raw_text = col("tx_description")
        clean_text = col("processed_description")
        needs_cleaning = (
            SignalFamily.TOXICITY in families or SignalFamily.EMOTION in families
        )

        def clean_descriptions(rows: DataFrame) -> DataFrame:
            return (
                with_clean_description(rows, models.splitter, compat, models.repairer)
                if needs_cleaning
                else rows
            )

        def build_clean_text_signals() -> list[Signal]:
            toxicity = (
                [models.toxicity.toxicity(clean_text)]
                if SignalFamily.TOXICITY in families
                else []
            )
            return toxicity + (
                [models.emotion.emotion(clean_text)]
                if SignalFamily.EMOTION in families
                else []
            )

        def build_raw_text_signals() -> list[Signal]:
            statistics = (
                [compute_text_statistics(raw_text, compat)]
                if SignalFamily.STATISTICS in families
                else []
            )
            return statistics + (
                [models.sentiment.sentiment(raw_text)]
                if SignalFamily.SENTIMENT in families
                else []
            )

        # Each model loads its table lazily on first use, so initialize the models concurrently.
        _, self._of_clean_text, self._of_raw_text = run_concurrently(
            texts.sparkSession,
            lambda: needs_cleaning and models.splitter.costs,
            build_clean_text_signals,
            build_raw_text_signals,
        )
        self._texts = texts
        self._cleaned = clean_descriptions
        self._families = families
        self._bulky = bulky
        self._costly = any(signal.costly for signal in self._of_clean_text)

    @ThreadSafeCachedProperty
    def rows(self) -> DataFrame:
        """The input rows for :meth:`measured`. Expensive models have already scored each distinct cleaned text once.

        Scores add to the shuffle size, so only rare texts hold them inline. Common texts hold a lookup ID instead.
        """
        if not self._costly:
            return self._texts
        keyed_df, common_scores, rare_scores = self._scored
        common_ids = broadcast(common_scores.select("clean_digest", "clean_no"))
        # The inner join drops common texts anyway, but filtering them out first avoids shuffling them.
        candidates_df = (
            keyed_df
            if is_broadcastable(rare_scores)
            else keyed_df.join(common_ids, "clean_digest", "left_anti")
        )
        rare_df = join_skewed(candidates_df, rare_scores, ["clean_digest"]).select(
            *keyed_df.columns, self._results("clean_results")
        )
        return rare_df.unionByName(
            keyed_df.join(common_ids, "clean_digest"), allowMissingColumns=True
        ).drop("clean_digest")

    def measured(
        self, rows: DataFrame, partition_by: Sequence[str] = (), row_count: int = 0
    ) -> DataFrame:
        """Deduplicate some or all of :attr:`rows` and compute their signals.

        With ``partition_by``, which must have no hot keys, the data is shuffled only once, by those columns, into
        enough partitions for ``row_count`` rows. Cleaning runs before the shuffle because Spark does not preserve
        partitioning across a Python step.
        """
        key_columns = [
            name
            for name in rows.columns
            if name not in ("tx_description", "processed_description")
        ]
        rows, signals = rows if partition_by else rows.distinct(), self._of_raw_text
        if not self._costly:
            rows, signals = self._cleaned(rows), self._of_clean_text + signals
        if partition_by:
            rows = repartition_by_row_count(rows, partition_by, row_count).distinct()
        signals_df = compute_signals(rows, key_columns, *signals, bulky=self._bulky)
        if self._costly:
            signals_df = self._with_results(signals_df)
        return (
            with_emotion_flags(signals_df)
            if SignalFamily.EMOTION in self._families
            else signals_df
        )

    @ThreadSafeCachedProperty
    def _scored(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The texts, the scores of common texts and the scores of rare texts, all keyed by ``clean_digest``."""
        spark = self._texts.sparkSession
        digest = unhex(sha2("processed_description", 256))
        keyed_df = checkpoint(
            self._cleaned(self._texts).withColumn("clean_digest", digest)
        )
        # Texts are small but expensive to score, so fix the partition count instead of letting Spark coalesce by size.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_texts = (
            keyed_df.groupBy("processed_description")
            .count()
            .repartition(num_partitions, digest)
        )
        # Digests do not compress, so recompute them instead of shuffling them with the text.
        scored_df = compute_signals(
            distinct_texts.withColumn("clean_digest", digest),
            ["clean_digest", "count"],
            *self._of_clean_text,
        )
        scored_df = checkpoint(
            scored_df.withColumn("clean_no", monotonically_increasing_id())
        )
        if "processed_description" not in self._bulky:
            # Spark cannot prune this column because deduplication compares every column.
            keyed_df = keyed_df.drop("processed_description")
        total_rows = scored_df.agg(F.sum("count")).first()[0] or 0
        is_common = (
            col("count") * min(MOST_COMMON_TEXTS, max_broadcast_rows(spark))
            > total_rows
        )
        return (
            keyed_df,
            scored_df.where(is_common),
            scored_df.where(~is_common).drop("count", "clean_no"),
        )

    def _results(self, alias: str) -> Column:
        return struct(
            *(name for signal in self._of_clean_text for name in signal.results)
        ).alias(alias)

    def _with_results(self, rows: DataFrame) -> DataFrame:
        """Resolve the inline scores and lookup IDs from :attr:`rows` into one column per result."""
        _, common_scores, _ = self._scored
        return (
            rows.join(
                broadcast(
                    common_scores.select("clean_no", self._results("common_results"))
                ),
                "clean_no",
                "left",
            )
            .withColumn("clean_results", coalesce("clean_results", "common_results"))
            .select(
                *(
                    f"{name}.*" if name == "clean_results" else name
                    for name in rows.columns
                )
            )
            .drop("clean_no")
        )


def with_signals(
    texts: DataFrame,
    models: TextModels,
    families: Sequence[SignalFamily] = tuple(SignalFamily),
    compat: bool = False,
    bulky: Sequence[str] = (),
) -> DataFrame:
    """Add the signal columns of ``families``. Emotion also adds its label, and sentiment adds ``neu`` and ``pos``.

    Statistics and sentiment use the raw description; toxicity and emotion use the cleaned one. List
    either column in ``bulky`` to retain it. Payments are never dropped: a model error fails the job.
    """
    extractor = SignalExtractor(texts, models, families, compat, bulky)
    return extractor.measured(extractor.rows)


def with_emotion_flags(rows: DataFrame) -> DataFrame:
    """One-hot encode ``emotion``, including emotions that the model never predicts."""
    return rows.selectExpr(
        "*", *(f"int(emotion = '{name}') AS {name}" for name in EMOTIONS)
    )


def with_hostility(
    raw_payments: DataFrame, models: TextModels, *extra_families: SignalFamily
) -> DataFrame:
    """Return deduplicated payments with their keys, timestamp, toxicity scores, ``extra_families`` and ``hostile`` flag."""
    texts = raw_payments.select("txn_id", *PAIR_MONTH_KEYS, "tx_date", "tx_description")
    return with_signals(
        texts, models, [SignalFamily.TOXICITY, *extra_families]
    ).withColumn("hostile", expr(IS_HOSTILE))


def select_hostility_columns(enriched: DataFrame) -> DataFrame:
    """Derive the columns of :func:`with_hostility`, including emotion, from the output of :func:`enrich`."""
    emotion_sql = argmax_label(f"array({', '.join(EMOTIONS)})", EMOTIONS)
    return enriched.selectExpr(
        "*", f"{emotion_sql} AS emotion", f"{IS_HOSTILE} AS hostile"
    )


def merge_signals(
    payments: DataFrame, precomputed: Mapping[SignalFamily, DataFrame]
) -> DataFrame:
    """Join precomputed signal families on ``txn_id``. The job fails if a family is missing a payment."""
    for family, signals_df in precomputed.items():
        label = f"the {family.name.lower()} signals"
        require_columns(signals_df.columns, ["txn_id", *family.value], label)
        deduplicated_df = signals_df.select("txn_id", *family.value).dropDuplicates(
            ["txn_id"]
        )
        missing_payment_error = raise_error(
            concat(lit(f"{label} lack payment "), col("txn_id").cast("string"))
        )
        payments = payments.join(deduplicated_df, "txn_id", "left").withColumns(
            {name: coalesce(name, missing_payment_error) for name in family.value}
        )
    return payments


def enrich(
    raw_payments: DataFrame,
    models: TextModels,
    precomputed: Mapping[SignalFamily, DataFrame] | None = None,
) -> DataFrame:
    """Return deduplicated payments with all 26 signals, computing only the families not in ``precomputed``."""
    precomputed = precomputed or {}
    texts = raw_payments.select(
        "txn_id", *PAIR_MONTH_KEYS, "tx_date", "amount", "tx_description"
    )
    computed_df = with_signals(
        texts, models, [family for family in SignalFamily if family not in precomputed]
    )
    return (
        merge_signals(computed_df, precomputed)
        .withColumn("num_trans", lit(1))
        .select(*ENRICHED_COLUMNS)
    )
