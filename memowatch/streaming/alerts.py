"""Streaming jobs that score payments as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest

from memowatch.api import score
from memowatch.columns import (
    PAIR_KEYS,
    PAIR_MONTH_KEYS,
    TOXICITY_CLASSES,
    feature_names,
)
from memowatch.functions.calendar import year_month
from memowatch.functions.fragments import aggregate
from memowatch.models.classifiers import Classifier
from memowatch.models.text_models import TextModels
from memowatch.operators.contact import join_replies_within
from memowatch.operators.features import build_feature_table
from memowatch.operators.hostility import find_first_triggers
from memowatch.operators.periods import list_months
from memowatch.operators.prepare import (
    exclude_self_payments,
    reverse_pairs,
    usable_deliveries,
)
from memowatch.operators.scaling import Scale, compute_monthly_min_max
from memowatch.operators.scoring import sort_by_score, require_inputs
from memowatch.operators.signals import ALERT_THRESHOLD, SignalFamily, with_hostility
from memowatch.sources.storage import BatchTable, Output
from memowatch.stores.pair_months import PairMonthStore
from memowatch.streaming.job import StreamJob

DATED_PAYMENT_EXPRS = ["txn_id", *PAIR_MONTH_KEYS, "tx_date", "date(tx_date) AS tx_day"]


class _ScoringJob(StreamJob):
    def __init__(self, output: Output, models: TextModels):
        super().__init__(output)
        self.models = models

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return usable_deliveries(stream_df)


def _expand_to_adjacent_days(payments_df: DataFrame, days: int) -> DataFrame:
    """Return one row per pair and calendar day within ``days`` of any of that pair's payments."""
    pair_days_df = payments_df.select(*PAIR_KEYS, "tx_day").distinct()
    expanded_df = pair_days_df.selectExpr(
        *PAIR_KEYS, f"explode(sequence(tx_day - {days}, tx_day + {days})) AS tx_day"
    ).distinct()
    return expanded_df.withColumn("year_month", year_month("tx_day"))


class MessageAlerts(_ScoringJob):
    """Emit one alert for each payment that reaches the threshold in any toxicity class."""

    def __init__(self, output: Output, models: TextModels):
        super().__init__(output, models)
        self.alerts = BatchTable(
            output / "alerts", partition_by=["year_month"], sorted_by="txn_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_classes_sql = ", ".join(
            f"IF({name} >= {ALERT_THRESHOLD}, '{name}', NULL)"
            for name in sorted(TOXICITY_CLASSES)
        )
        alerts_df = (
            with_hostility(
                self.alerts.unseen(batch_df, ["txn_id"], before=batch_id), self.models
            )
            .where(greatest(*TOXICITY_CLASSES) >= ALERT_THRESHOLD)
            .withColumn("classes", expr(f"array_compact(array({flagged_classes_sql}))"))
            .select(
                "txn_id", *PAIR_MONTH_KEYS, "tx_date", "classes", "toxicity", "threat"
            )
        )
        self.alerts.write(batch_id, alerts_df)

    def result(self) -> DataFrame | None:
        return self.alerts.read()


class PairAlerts(_ScoringJob):
    """Emit one alert per pair with three hostile messages in a week. Late data can move the trigger time earlier.

    Any new trigger must involve a new payment, so only stored payments within a week of a new one are read.
    """

    def __init__(self, output: Output, models: TextModels):
        super().__init__(output, models)
        self.hostile = BatchTable(
            output / "hostile_payments", partition_by=["year_month"], sorted_by="txn_id"
        )
        self.alerts = BatchTable(output / "alerts", key=PAIR_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_hostility(
            self.hostile.unseen(batch_df, ["txn_id"], before=batch_id), self.models
        )
        new_df = self.hostile.write(
            batch_id, scored_df.where("hostile").selectExpr(*DATED_PAYMENT_EXPRS)
        )
        stored_df = self.hostile.read(
            batch_id, touching=_expand_to_adjacent_days(new_df, 7)
        )
        triggers_df = find_first_triggers(
            new_df if stored_df is None else new_df.unionByName(stored_df)
        )
        batch_stats_df = aggregate(
            new_df,
            PAIR_KEYS,
            {"hostile_payments": "count(*)", "last_hostile_at": "max(tx_date)"},
        )
        merge_aggs = {
            "trigger": "min",
            "hostile_payments": "sum",
            "last_hostile_at": "max",
        }
        self.alerts.add_up(
            batch_id, batch_stats_df.join(triggers_df, PAIR_KEYS, "left"), merge_aggs
        )

    def result(self) -> DataFrame | None:
        if (pairs_df := self.alerts.read()) is None:
            return None
        trigger_exprs = [
            "trigger.txn_id AS trigger_txn_id",
            "trigger.tx_date AS triggered_at",
        ]
        return pairs_df.where("trigger IS NOT NULL").selectExpr(
            *PAIR_KEYS, *trigger_exprs, "hostile_payments", "last_hostile_at"
        )


class ReplyMatches(_ScoringJob):
    """Join each hostile message to the replies sent within a day of it, regardless of arrival order."""

    def __init__(self, output: Output, models: TextModels):
        super().__init__(output, models)
        self.payments = BatchTable(
            output / "payments", partition_by=["year_month"], sorted_by="txn_id"
        )
        self.matches = BatchTable(output / "matches")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = self.payments.unseen(
            exclude_self_payments(batch_df), ["txn_id"], before=batch_id
        )
        scored_df = with_hostility(unseen_df, self.models, SignalFamily.EMOTION)
        new_df = self.payments.write(
            batch_id, scored_df.selectExpr(*DATED_PAYMENT_EXPRS, "hostile", "emotion")
        )
        stored_df = self.payments.read(
            batch_id, touching=_expand_to_adjacent_days(reverse_pairs(new_df), 1)
        )
        if stored_df is None:
            matches_df = join_replies_within(new_df.where("hostile"), new_df)
        else:
            new_message_matches_df = join_replies_within(
                new_df.where("hostile"), new_df.unionByName(stored_df)
            )
            matches_df = new_message_matches_df.union(
                join_replies_within(stored_df.where("hostile"), new_df)
            )
        self.matches.write(batch_id, matches_df)

    def result(self) -> DataFrame | None:
        return self.matches.read()


class LiveRanking(_ScoringJob):
    """Incrementally update the monthly pair features and publish the latest month's ranking after each batch.

    Min-max scaling spans all months. Each month's min and max are stored, so they are only
    recomputed for the months present in a batch.
    """

    def __init__(
        self, output: Output, models: TextModels, classifier: Classifier, lag: int = 0
    ):
        super().__init__(output, models)
        require_inputs(classifier, feature_names(lag))
        self.classifier, self.lag = classifier, lag
        self.features = PairMonthStore(output, models)
        self.extremes = BatchTable(
            output / "extremes", key=["year_month"], partition_by=["year_month"]
        )
        self.ranking = output / "ranking"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.merge(batch_df, batch_id)
        pair_months_df = self.features.read(before=batch_id + 1)
        self.extremes.write(
            batch_id,
            compute_monthly_min_max(
                pair_months_df.where(col("year_month").isin(list_months(batch_df)))
            ),
        )
        min_max_rows = self.extremes.read(before=batch_id + 1).collect()
        latest_months = sorted(row.year_month for row in min_max_rows)[-1:]
        features_df = build_feature_table(
            Scale.from_extremes(min_max_rows).apply(pair_months_df),
            latest_months,
            self.lag,
        )
        self.ranking.write(score(features_df, self.classifier, PAIR_MONTH_KEYS))

    def result(self) -> DataFrame | None:
        return sort_by_score(self.ranking.read()) if self.ranking.exists() else None
