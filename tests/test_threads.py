"""Thread-safety tests: jobs build their plans in multiple threads that share the text models."""

import threading
from contextlib import suppress

from pyspark.sql.functions import col

from memowatch import Tables
from memowatch.models import token_weights
from memowatch.models.signal import compute_signals
from memowatch.session import run_concurrently, defaults_applied, create_local_dataframe
from tests.support import SMALL


def test_model_table_is_built_once_on_concurrent_first_use(spark, monkeypatch):
    barrier = threading.Barrier(2)
    broadcast_calls = []
    original_broadcast = token_weights.broadcast_if_small

    def broadcast_after_barrier(df):
        broadcast_calls.append(df)
        with suppress(threading.BrokenBarrierError):
            barrier.wait(timeout=3)
        return original_broadcast(df)

    monkeypatch.setattr(token_weights, "broadcast_if_small", broadcast_after_barrier)
    models = Tables(spark, SMALL).text_models
    texts = create_local_dataframe(spark, [(1, "rent")], "txn_id int, text string")

    def build_signal_plan(signal):
        compute_signals(texts, ["txn_id"], signal)
        return signal

    text = col("text")
    signals = run_concurrently(
        spark,
        lambda: build_signal_plan(models.toxicity.toxicity(text)),
        lambda: build_signal_plan(models.emotion.emotion(text)),
    )
    assert compute_signals(texts, ["txn_id"], *signals).count() == 1
    assert len(broadcast_calls) == 1


def test_default_config_persists_until_last_context_exits(spark):
    first, second = (
        defaults_applied(spark, {"spark.memowatch.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.memowatch.example", None) == "on"
    assert spark.conf.get("spark.memowatch.example", None) is None
