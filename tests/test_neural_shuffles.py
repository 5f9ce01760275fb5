"""Tests for which data is shuffled during neural text scoring. Uses a synthetic model checkpoint and payments."""

import math
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame

from memowatch import Tables
from memowatch.columns import TOXICITY_CLASSES
from memowatch.models.onnx_models import OnnxTextModel
from memowatch.operators import signals
from memowatch.operators.relationships import pair_months
from memowatch.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS_KEY, checkpoint
from tests.onnx_files import make_text_checkpoint
from tests.support import make_input_folder, make_payment

CLASSES = ["unrelated", *reversed(TOXICITY_CLASSES)]
INSULT_LOGIT = 0.1
INSULT_SCORE = 1 / (1 + math.exp(-float(np.float32(INSULT_LOGIT))))
PAYMENTS = [
    *(make_payment(txn_id, "id1iot", 1, 2, "2024-01-05") for txn_id in range(5)),
    make_payment(5, None, 3, 4, "2024-01-05"),
    make_payment(6, "", 4, 3, "2024-01-06"),
    make_payment(7, "rent idiot", 5, 5, "2024-01-07"),
    make_payment(8, "rent", 6, 5, "2024-01-07"),
    make_payment(9, "idiot", None, 2, "2024-01-07"),
]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory) -> DataFrame:
    return Tables(
        spark,
        make_input_folder(tmp_path_factory.mktemp("neural"), payments=PAYMENTS * 2),
    ).deliveries


@pytest.fixture(scope="module")
def neural(spark, models, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("checkpoint")
    files = make_text_checkpoint(
        CLASSES, {"idiot": [INSULT_LOGIT * (name == "insult") for name in CLASSES]}
    )
    for name, content in files.items():
        (model_dir / name).write_bytes(content)
    return replace(models, toxicity=OnnxTextModel.from_folder(spark, str(model_dir)))


def get_shuffled_columns(df: DataFrame, capsys) -> list[set[str]]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_shuffles_exclude_digests_and_redundant_cleaned_text(
    deliveries, neural, monkeypatch, capsys
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        signals, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    (pair_month_shuffle,) = get_shuffled_columns(
        pair_months(deliveries, neural), capsys
    )
    assert not pair_month_shuffle & {"processed_description", "clean_digest"}
    text_shuffles = [
        columns
        for columns in get_shuffled_columns(checkpointed_dfs[-1], capsys)
        if "processed_description" in columns
    ]
    assert set().union(*text_shuffles) == {"processed_description", "count"}


def test_scores_are_shuffled_only_for_rare_texts(deliveries, neural, monkeypatch):
    monkeypatch.setattr(signals, "MOST_COMMON_TEXTS", 2)
    rows = signals.SignalExtractor(
        deliveries.select("txn_id", "tx_description"), neural
    ).rows.collect()
    assert {row.txn_id for row in rows if row.clean_results} == {5, 6, 7, 8}
    assert {row.txn_id for row in rows if row.clean_no is not None} == set(range(5))


@pytest.mark.parametrize(
    ("most_common", "limits"),
    [
        (100, {}),
        (1, {}),
        (2, {}),
        (100, {MAX_BROADCAST_ROWS: 2, MAX_GROUP_ROWS_KEY: 4}),
    ],
    ids=["all common", "all rare", "both", "both, shuffled and hot"],
)
def test_scores_are_exact_for_edge_case_rows(
    deliveries, neural, configure, monkeypatch, most_common, limits
):
    monkeypatch.setattr(signals, "MOST_COMMON_TEXTS", most_common)
    configure(limits)
    monthly_rows = pair_months(deliveries, neural).collect()
    assert {row.sender_id: row.num_trans_sum for row in monthly_rows} == {
        1: 5,
        3: 1,
        4: 1,
        5: 1,
        6: 1,
    }
    scores = {row.sender_id: row.insult_percentile for row in monthly_rows}
    assert scores == pytest.approx(
        {1: INSULT_SCORE, 3: 0.5, 4: 0.5, 5: INSULT_SCORE, 6: 0.5}, rel=0, abs=1e-15
    )


def test_with_signals_retains_requested_cleaned_text_and_handles_empty_input(
    deliveries, neural
):
    def collect_cleaned_texts(df: DataFrame) -> list:
        scored_df = signals.with_signals(
            df, neural, [signals.SignalFamily.TOXICITY], bulky=["processed_description"]
        )
        return [row.processed_description for row in sorted(scored_df.collect())]

    texts_df = deliveries.select("txn_id", "tx_description")
    assert collect_cleaned_texts(texts_df) == [
        *["idiot"] * 5,
        "",
        "",
        "rent idiot",
        "rent",
    ]
    assert collect_cleaned_texts(texts_df.where("txn_id < 0")) == []
