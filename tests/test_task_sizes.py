"""Larger inputs must increase the partition count, not the partition size. All payments are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from memowatch import Tables
from memowatch.operators import relationships
from memowatch.operators.periods import Request
from memowatch.operators.relationships import pair_months, summarise
from memowatch.operators.respelling import (
    repair_texts,
    with_original_and_repaired_scores,
)
from memowatch.plans import learning, shared
from memowatch.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS_KEY,
    MAX_TASK_ROWS_KEY,
    checkpoint,
    create_local_dataframe,
)
from tests.support import (
    SMALL,
    assert_tables_equal,
    make_input_folder,
    make_payment,
    get_physical_plan,
)

TASK_ROWS = 200
PAIR_MONTH_BUILDERS = {
    "from texts": lambda tables: pair_months(tables.deliveries, tables.text_models),
    "from signals": lambda tables: summarise(
        tables.deliveries, {"amount": ["median"], "num_trans": ["sum"]}
    ),
}


@pytest.mark.parametrize("way", PAIR_MONTH_BUILDERS)
def test_payment_aggregation_bounds_partition_size(spark, tmp_path, configure, way):
    configure({"spark.memowatch.maxTaskRows": TASK_ROWS})
    rows = [make_payment(i, "rent", i // 2, 1, "2024-01-09") for i in range(4000)]
    monthly_df = PAIR_MONTH_BUILDERS[way](
        Tables(spark, make_input_folder(tmp_path, payments=rows + rows[:100]))
    )
    partition_counts = (
        monthly_df.groupBy(spark_partition_id(), "num_trans_sum").count().collect()
    )
    assert {payments_per_pair for _, payments_per_pair, _ in partition_counts} == {2}
    sizes = [
        payments_per_pair * num_pairs
        for _, payments_per_pair, num_pairs in partition_counts
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 1.5 * TASK_ROWS


def test_pair_month_sort_bounds_partition_size(spark, tmp_path, configure):
    configure({"spark.memowatch.maxTaskRows": TASK_ROWS})
    rows = [
        make_payment(i, "rent", i, i ^ 1, "2024-01-09", f"{i}") for i in range(4000)
    ]
    tables = Tables(spark, make_input_folder(tmp_path, payments=rows))
    features = shared.build_features_for_request(tables, Request(lag=0)).table
    for result in (features, shared.compute_monthly_scores(tables, "long", [202401])):
        sizes = Counter(
            result.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        ).values()
        assert sum(sizes) == len(rows) and max(sizes) < 1.5 * TASK_ROWS

    configure({"spark.memowatch.maxTaskRows": len(rows)})
    assert_tables_equal(
        features, shared.build_features_for_request(tables, Request(lag=0)).table
    )


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BROADCAST_ROWS: 1}], ids=["few hot keys", "too many to collect"]
)
def test_hot_key_scoring_bounds_partition_size(
    spark, tmp_path, configure, monkeypatch, models, limits
):
    rows = [
        make_payment(i, "rent " * (i % 5), 1, 2, f"2024-01-{i % 9 + 1:02}")
        for i in range(4000)
    ]
    folder = make_input_folder(
        tmp_path,
        payments=[*rows, *rows[:100], make_payment(4000, "thanks", 2, 1, "2024-01-09")],
    )
    deliveries = Tables(spark, folder).deliveries
    checkpoints = []
    baseline = pair_months(deliveries, models).toArrow()

    def checkpoint_spy(scored_df):
        checkpoints.append(checkpoint(scored_df))
        return checkpoints[-1]

    monkeypatch.setattr(relationships, "checkpoint", checkpoint_spy)
    configure({MAX_TASK_ROWS_KEY: TASK_ROWS, MAX_GROUP_ROWS_KEY: TASK_ROWS, **limits})
    assert_tables_equal(pair_months(deliveries, models), baseline)
    [scored_df] = checkpoints
    sizes = [
        size for _, size in scored_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 1.5 * TASK_ROWS


@pytest.mark.parametrize(
    "limits",
    [{}, {MAX_BROADCAST_ROWS: 1}],
    ids=["few verdicts", "too many to broadcast"],
)
def test_pair_month_labelling_bounds_partition_size(spark, tmp_path, configure, limits):
    rows = [
        make_payment(i, "rent", i, i ^ 1, "2024-01-09", f"{i}") for i in range(4000)
    ]
    reviews = [
        (i, i, i ^ 1, 202401, i % 2, datetime(2024, 2, 5)) for i in range(100, 4100)
    ]
    tables = Tables(
        spark, make_input_folder(tmp_path, payments=rows, case_reviews=reviews)
    )
    baseline = learning._build_one_month_examples(tables).toArrow()

    configure(
        {
            MAX_TASK_ROWS_KEY: TASK_ROWS,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            **limits,
        }
    )
    examples = checkpoint(learning._build_one_month_examples(tables))
    assert_tables_equal(examples, baseline)
    sizes = [
        size for _, size in examples.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3900 and max(sizes) < 1.5 * TASK_ROWS


def test_text_repair_bounds_partition_size(spark, configure):
    configure({MAX_TASK_ROWS_KEY: 3 * TASK_ROWS})
    three_token_texts = spark.range(4000).selectExpr(
        "id AS txn_id", "concat('id1ot ', id) AS text"
    )
    repairs = create_local_dataframe(
        spark, [("id1ot", "idiot", 1)], "word string, repair string, distance int"
    )
    repaired = checkpoint(repair_texts(three_token_texts, repairs))
    assert sorted(repaired.select("txn_id", "repaired_text").collect()) == [
        (n, f"idiot {n}") for n in range(4000)
    ]
    assert (
        max(
            size for _, size in repaired.groupBy(spark_partition_id()).count().collect()
        )
        < 1.5 * TASK_ROWS
    )


def test_joining_repaired_texts_to_payments_bounds_partition_size(spark, configure):
    configure(
        {
            MAX_TASK_ROWS_KEY: TASK_ROWS,
            MAX_BROADCAST_ROWS: 100,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    cases = [(f"id1ot #{n}", f"idiot #{n}") for n in range(200)] * 2 + [
        (f"rent #{n}",) * 2 for n in range(3600)
    ]
    repairer = Tables(spark, SMALL, repair_respellings=True).text_models.repairer
    repaired = checkpoint(
        repairer.repair(
            create_local_dataframe(spark, cases, "text string, wanted string"), "text"
        )
    )
    assert sorted(repaired.collect()) == sorted(
        (expected_text, expected_text) for _, expected_text in cases
    )
    assert (
        max(
            size for _, size in repaired.groupBy(spark_partition_id()).count().collect()
        )
        < 1.5 * TASK_ROWS
    )


def test_pair_scores_are_not_broadcast(spark):
    scores = spark.range(4000).selectExpr(
        "id AS sender_id", "1L AS receiver_id", "id / 4000 AS probability_abuse"
    )
    pairs = scores.where("sender_id = 1000").drop("probability_abuse")
    joined_df = with_original_and_repaired_scores(
        pairs, checkpoint(scores), checkpoint(scores)
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.collect() == [(1000, 1, 0.25, 0.25, False)]
