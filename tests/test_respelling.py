"""Tests for the edit-distance join and the repair of obfuscated insults. All messages are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from memowatch import Output, Tables
from memowatch.cli import main
from memowatch.errors import MemowatchError
from memowatch.operators.edit_distance import join_by_edit_distance
from memowatch.plans import casework, text
from memowatch.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS_KEY,
    create_local_dataframe,
)
from tests.odd_rows import load_sample_with_edge_cases
from tests.support import (
    SMALL,
    SqlReference,
    to_arrow_table,
    assert_tables_equal,
    make_input_folder,
    make_payment,
    get_physical_plan,
)

LOW_LIMITS_CONF = {
    MAX_BROADCAST_ROWS: 1,
    MAX_GROUP_ROWS_KEY: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
TARGETS_SCHEMA = "target string, max_edits int"
EXPECTED_RESPELLINGS = {
    "W0RTHL3SS, you w0rthl3ss id1ot": ["worthless", "worthless", "idiot"],
    "\\x73uff*r\n\\\\x69diot": ["suffer"],
    "é1diot_f00l fo0l **** 1234": ["idiot", "fool"],
    "youarea l0ser " * 500: ["loser"] * 500,
}


@cache
def distance(a: str, b: str) -> int:
    if not (a and b):
        return len(a + b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "salted"])
def test_edit_distance_join_matches_brute_force(spark, configure, limits):
    configure(limits)
    rng = random.Random(1)

    def apply_random_edits(word: str, num_edits: int) -> str:
        position = rng.randint(0, len(word))
        num_deleted = rng.randrange(2)
        edited = (
            word[:position]
            + rng.choice(["", "a", "b", "😀"])
            + word[position + num_deleted :]
        )
        return apply_random_edits(edited, num_edits - 1) if num_edits else word

    targets = {"".join(rng.choices("abc😀", k=n // 3)): n % 3 for n in range(42)}
    words = [
        apply_random_edits(target, num_edits)
        for target in targets
        for num_edits in (0, 1, 2, 2, 3, 4)
    ]
    pairs = {
        (word, target, distance(word, target)) for word in words for target in targets
    }
    words_df = create_local_dataframe(
        spark, [(word,) for word in [*words, None]], "word string"
    )
    matches_df = join_by_edit_distance(
        words_df,
        create_local_dataframe(spark, [*targets.items(), (None, 2)], TARGETS_SCHEMA),
    )
    assert sorted(matches_df.collect()) == sorted(
        pair for pair in pairs if pair[2] <= targets[pair[1]]
    )
    assert "Cartesian" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)
    assert join_by_edit_distance(
        words_df, create_local_dataframe(spark, [], TARGETS_SCHEMA)
    ).isEmpty()


def test_payments_are_rescored_with_repaired_descriptions(spark, tmp_path):
    extra_payments = [
        make_payment(700 + n, description, None, None, None)
        for n, description in enumerate(EXPECTED_RESPELLINGS)
    ] * 2
    payments = pa.concat_tables(
        [
            load_sample_with_edge_cases()["payments"],
            to_arrow_table("payments", extra_payments),
        ]
    )
    folder = make_input_folder(tmp_path, payments=payments)
    expected = SqlReference(folder)
    repaired_path = tmp_path / "repaired.parquet"
    rescored_path = tmp_path / "rescored.parquet"
    pq.write_table(expected["repaired_descriptions"], repaired_path)
    pq.write_table(
        SqlReference(folder, decode_escapes=f"FROM '{repaired_path}'")[
            "toxicity_scores"
        ],
        rescored_path,
    )
    expected_sql = f"""SELECT txn_id, words, repairs, usual.toxicity, again.toxicity AS repaired_toxicity
        FROM repaired_descriptions JOIN toxicity_scores usual USING (txn_id) JOIN '{rescored_path}' again USING (txn_id)"""

    result = text.respelt_insults(spark, folder).toArrow()
    assert_tables_equal(result, expected.query(expected_sql, "toxicity_scores"))
    repairs = {row["txn_id"]: row["repairs"] for row in result.to_pylist()}
    assert [repairs[700 + n] for n in range(len(EXPECTED_RESPELLINGS))] == list(
        EXPECTED_RESPELLINGS.values()
    )


@pytest.fixture(scope="module")
def respelt_folder(tmp_path_factory) -> str:
    """Return a sample input folder with an extra pair that sends only respelled insults for three months.

    Each added payment is duplicated.
    """
    days = [
        f"{month}-{day}"
        for month in ("2023-12", "2024-01", "2024-02")
        for day in range(10, 14)
    ]
    extra_payments = [
        make_payment(700 + n, list(EXPECTED_RESPELLINGS)[n % 3], 71, 72, day, "5.00")
        for n, day in enumerate(days)
    ] * 2
    payments = pa.concat_tables(
        [
            load_sample_with_edge_cases()["payments"],
            to_arrow_table("payments", extra_payments),
        ]
    )
    return make_input_folder(tmp_path_factory.mktemp("respelt"), payments=payments)


@pytest.fixture(scope="module")
def after_repair(respelt_folder, tmp_path_factory) -> SqlReference:
    """Return a SQL reference in which every job reads the descriptions produced by the repair query."""
    repaired_path = tmp_path_factory.mktemp("repairs") / "repaired.parquet"
    pq.write_table(SqlReference(respelt_folder)["repaired_descriptions"], repaired_path)
    repaired_sql = f"""SELECT txn_id, coalesce(r.decoded_description, o.decoded_description) AS decoded_description
        FROM original o LEFT JOIN '{repaired_path}' r USING (txn_id)"""
    return SqlReference(respelt_folder, decode_escapes=repaired_sql)


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF], ids=["broadcast", "shuffled"])
def test_repair_preserves_all_rows_and_surrounding_text(spark, configure, limits):
    configure(limits)
    repairer = Tables(spark, SMALL, repair_respellings=True).text_models.repairer
    cases = [("you id1ot", "you idiot")] * 100
    cases += [("", ""), ("Rent  12", "Rent  12"), ("é L0SER\n😀", "é loser\n😀")]
    df = create_local_dataframe(spark, cases, "text string, word string")
    assert sorted(repairer.repair(df, "text").collect()) == sorted(
        (expected_text, expected_text) for _, expected_text in cases
    )
    assert repairer.repair(df.limit(0), "text").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "clean_descriptions",
        "toxicity_scores",
        "message_bursts",
        "stream_hostile_alerts",
    ],
)
def test_cli_flag_runs_jobs_on_repaired_descriptions(
    spark, respelt_folder, after_repair, tmp_path, job
):
    main(
        ["run", job, "-t", respelt_folder, "-r", str(tmp_path), "--repair-respellings"]
    )
    assert_tables_equal(Output(spark, tmp_path).read(), after_repair[job])


def test_evasive_relationship_scores_match_full_runs_with_and_without_repair(
    spark, respelt_folder, after_repair
):
    baseline = SqlReference(respelt_folder)
    baseline.db.register("rescored", after_repair["abuse_scores_long"])
    expected_sql = """
        WITH pairs AS (
            SELECT sender_id, receiver_id, count(*) AS respelt_payments
            FROM prepare_payments JOIN repaired_descriptions USING (txn_id) WHERE year_month >= 202312 GROUP BY ALL)
        SELECT pairs.*, u.probability_abuse, r.probability_abuse AS repaired_probability,
            u.probability_abuse < 0.5 AND r.probability_abuse >= 0.5 AS newly_flagged
        FROM pairs JOIN abuse_scores_long u USING (sender_id, receiver_id)
            JOIN rescored r USING (sender_id, receiver_id)"""
    result = casework.evasive_relationships(spark, respelt_folder).toArrow()
    assert_tables_equal(
        result,
        baseline.query(
            expected_sql,
            "prepare_payments",
            "repaired_descriptions",
            "abuse_scores_long",
        ),
    )
    (injected_pair,) = (
        row
        for row in result.to_pylist()
        if (row["sender_id"], row["receiver_id"]) == (71, 72)
    )
    assert (
        injected_pair["respelt_payments"] == 12
        and injected_pair["repaired_probability"] > injected_pair["probability_abuse"]
    )


def test_results_stored_without_repair_are_not_reused_when_repair_is_enabled(
    spark, tmp_path
):
    tables = Tables(spark, SMALL, pair_months=str(tmp_path))
    output = Output(spark, tmp_path)
    output.note(origin=tables.origin)
    tables.require_origin(output)
    assert (
        tables.repairing(False) is tables and tables.repairing(True).pair_months is None
    )
    with pytest.raises(MemowatchError, match="respellings repaired"):
        tables.repairing(True).require_origin(output)
