"""Filter documents through a cascade of quality rules that short-circuits on the first rejection.

Each rule is profiled on a sample. The rules are then ordered by rejections per second, counting at
each step only the texts that pass the earlier rules (Babu et al., SIGMOD 2004). The sample affects
only the evaluation order: the same documents are kept under any order. Only the sample is
shuffled.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    isnull,
    lit,
    octet_length,
    when,
)

from memowatch.functions.text import null_to_empty
from memowatch.llm.quality_rules import QUALITY_METRICS, RULES, Rule, Text
from memowatch.llm.tables import materialize

log = logging.getLogger(__name__)

# Lower bound on a rule's estimated cost, as a fraction of the time to scan the sample.
MIN_RULE_COST = 0.05


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its estimated cost and selectivity."""

    rule: Rule
    seconds: float
    """The rule's runtime on the sample, excluding scan time."""
    selectivity: float
    """The fraction of the sample that the rule rejects."""
    rejected: float
    """The fraction of the sample that the rule is the first to reject."""


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2000,
    seed: int = 0,
    measured: bool = False,
) -> list[CascadeStep]:
    """Return all ``rules`` in the order that is cheapest on a random sample of at most ``sample_size`` texts.

    Ties, including rules that reject none of the sample, are broken by lowest cost. Empty input is allowed.
    Set ``measured`` if the cascade will run on the output of :func:`with_quality_metrics`, with metrics precomputed.
    """
    fraction = min(sample_size / max(documents.count(), 1), 1.0)
    texts = (
        documents.select(null_to_empty("text").alias("text"))
        .sample(fraction, seed)
        .limit(sample_size)
    )
    sample = materialize(
        with_quality_metrics(texts) if measured else texts, "quality-sample"
    )
    text = build_rule_input(measured)
    predicates = [coalesce(rule.rejects(text), lit(False)) for rule in rules]
    outcomes = {
        tuple(failed): count
        for failed, count in sample.groupBy(array(*predicates)).count().collect()
    }
    scan_time = min(_time_expression(sample, octet_length("text")) for _ in range(2))
    costs = [
        max(_time_expression(sample, predicate) - scan_time, MIN_RULE_COST * scan_time)
        for predicate in predicates
    ]
    cascade = order_rules(rules, costs, outcomes)
    for step in cascade:
        log.info(
            f"{step.rule.name} takes {step.seconds:.3f} s and rejects {step.selectivity:.1%} of the sample"
        )
    return cascade


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Mapping[tuple, int]
) -> list[CascadeStep]:
    """Order rules greedily by rejections per second. ``outcomes`` counts sampled texts by which rules they fail."""

    def count_rejections(index: int, counts: Mapping[tuple, int]) -> int:
        return sum(count for failed, count in counts.items() if failed[index])

    num_sampled, passing = max(sum(outcomes.values()), 1), outcomes
    remaining = sorted(range(len(rules)), key=costs.__getitem__)
    cascade = []
    while remaining:
        scores = {
            index: count_rejections(index, passing) / costs[index]
            for index in remaining
        }
        best = max(scores, key=scores.get)
        rejection_rates = (
            count_rejections(best, counts) / num_sampled
            for counts in (outcomes, passing)
        )
        cascade.append(CascadeStep(rules[best], costs[best], *rejection_rates))
        passing = {
            failed: count for failed, count in passing.items() if not failed[best]
        }
        remaining.remove(best)
    return cascade


def build_rule_input(measured: bool = False) -> Text:
    """Wrap the ``text`` column for the rules, reusing the columns of :func:`with_quality_metrics` if ``measured``."""
    return Text(
        null_to_empty("text"), {name: col(name) for name in QUALITY_METRICS if measured}
    )


def first_failed_rule(text: Text, cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a text, or null. Later rules are not evaluated for that text."""
    failed_rule = when(lit(False), lit(""))
    for step in cascade:
        failed_rule = failed_rule.when(step.rule.rejects(text), step.rule.name)
    return failed_rule


def evaluate_quality(documents: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add a ``kept`` flag to every row, and ``rejected_by`` with the first rule that it fails, if any.

    Only ``rejected_by`` depends on rule order. Null text is treated as empty, which is too short for the default rules.
    A text exactly at a threshold passes, duplicates get the same result, and with no rules all rows are kept.
    """
    evaluated = documents.withColumn(
        "rejected_by", first_failed_rule(build_rule_input(), cascade)
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass all ``rules``, unchanged."""
    return documents.where(
        isnull(first_failed_rule(build_rule_input(), plan_cascade(documents, rules)))
    )


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns, computed over the full text. They are 0 for null or blank text."""
    return documents.drop(*QUALITY_METRICS).select(
        "*", inline_outer(array(build_rule_input().all_measures()))
    )


def _time_expression(sample: DataFrame, expression: Column) -> float:
    """Return the seconds taken to evaluate ``expression`` for every row."""
    writer = sample.select(expression).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
