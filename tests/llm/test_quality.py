import random
import re
from collections import Counter

from pyspark.sql.functions import crc32, expr, isnull, raise_error, repeat, sha2, when

from memowatch.llm import jobs
from memowatch.llm.quality import (
    CascadeStep,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
    with_quality_metrics,
)
from memowatch.llm.quality_rules import QUALITY_METRICS, RULES, Rule
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import MEDIUM, assert_tables_equal, get_physical_plan

CLEAN_TEXT = generate_text("clean", 60)
# One synthetic text per rule, each failing only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text("short", 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "word_length": CLEAN_TEXT.replace("w", "w" * 10),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 7),
    "few_letters": CLEAN_TEXT.replace("w", "1", 13),
    "shouting": CLEAN_TEXT.replace("w", "ÉW", 31),
    "repeated_lines": f"{CLEAN_TEXT}\nagain\nagain",
    "bullet_lines": "•" + CLEAN_TEXT.replace(" ", "\n -"),
    "cut_off_lines": CLEAN_TEXT.replace(" ", "… \n", 1),
    "broken_encoding": CLEAN_TEXT.replace(" ", "� ", 5),
    "placeholder": f"Lorem ipsum {CLEAN_TEXT}",
}


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_failed_rules(text: str | None) -> set[str]:
    text, (n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words) = (
        text or "",
        compute_quality_metrics(text),
    )
    lines = [line for line in text.split("\n") if split_words(line)]
    uppercase_runs = re.findall(
        "UU+", "".join("U" if character.isupper() else " " for character in text)
    )
    failed_by_rule = {
        "too_short": n_words < 50,
        "repeated_phrases": 2 * n_repeated_words > n_words,
        "word_length": not 3 * n_words <= n_chars <= 12 * n_words,
        "symbols": 10 * n_symbols > n_words,
        "few_letters": 5
        * sum(not any(map(str.isalpha, word)) for word in split_words(text))
        > n_words,
        "shouting": 2 * len(uppercase_runs) > n_words,
        "repeated_lines": 10 * n_duplicate_lines > 3 * len(lines),
        "bullet_lines": 10 * sum(line.lstrip(" \t")[0] in "-*•‣◦·" for line in lines)
        > 9 * len(lines),
        "cut_off_lines": 10
        * sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines)
        > 3 * len(lines),
        "broken_encoding": 100 * text.count("�") > len(text),
        "placeholder": bool(re.search("[Ll]orem ipsum", text)),
    }
    return {name for name, failed in failed_by_rule.items() if failed}


def make_steps(rules) -> list[CascadeStep]:
    return [CascadeStep(rule, 1.0, 0.0, 0.0) for rule in rules]


def test_job_matches_reference_rule_evaluation(spark, corpus, documents):
    expected = Counter()
    for doc_id, text, *_ in documents:
        failed_rules = get_failed_rules(text)
        expected[
            doc_id,
            *compute_quality_metrics(text),
            bool(failed_rules & {"too_short", "repeated_phrases"}),
            not failed_rules,
        ] += 1
    result = jobs.document_quality(spark, corpus)
    assert Counter(map(tuple, result.collect())) == expected
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)


def test_metrics_match_reference_on_random_small_alphabet_texts(spark):
    rng = random.Random(1)
    alphabet = ["a", "b", "😀", "|", " ", " ", " ", "\n", "\r", "\x0b", "\xa0", "\x00"]
    rows = [(n, "".join(rng.choices(alphabet, k=n))) for n in range(300)] + [
        (300, "a a a"),
        (301, "a a a a"),
    ]
    metrics_df = (
        with_quality_metrics(make_documents_df(spark, rows, clashing="n_words words"))
        .orderBy("doc_id")
        .select(*QUALITY_METRICS)
    )
    assert metrics_df.collect() == [compute_quality_metrics(text) for _, text in rows]


def test_each_rule_rejects_its_example_regardless_of_rule_order(spark):
    boundary_texts = [
        generate_text("short", 50),
        CLEAN_TEXT.replace(" ", "# ", 6),
        CLEAN_TEXT.replace("w", "1", 12),
    ]
    documents = make_documents_df(
        spark,
        list(enumerate([*LOW_QUALITY_TEXTS.values(), None, *boundary_texts])),
        "kept rejected_by",
    )
    expected = [(name, False) for name in [*LOW_QUALITY_TEXTS, "too_short"]] + [
        (None, True)
    ] * 3
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    for rules in (RULES, RULES[::-1]):
        result = evaluate_quality(documents, make_steps(rules))
        assert (
            result.orderBy("doc_id").select("rejected_by", "kept").collect() == expected
        )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "tripwire",
        lambda text: when(text["n_words"] < 9, raise_error("run on a rejected text"))
        == 1,
    )
    result = evaluate_quality(
        make_documents_df(spark, [(1, "short"), (2, CLEAN_TEXT)]),
        make_steps([RULES[0], raising_rule]),
    )
    assert [row.kept for row in result.orderBy("doc_id").collect()] == [False, True]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, isnull)
        for name in ("slow", "overlapping", "cheap", "idle", "cheap and idle")
    ]
    outcome_counts = {
        (1, 0, 0, 0, 0): 40,
        (1, 1, 1, 0, 0): 10,
        (0, 1, 1, 0, 0): 10,
        (0, 0, 0, 0, 0): 40,
    }
    cascade = order_rules(rules, [10, 2, 1, 3, 0.5], outcome_counts)
    assert [(step.rule.name, step.selectivity, step.rejected) for step in cascade] == [
        ("cheap", 0.2, 0.2),
        ("slow", 0.5, 0.4),
        ("cheap and idle", 0, 0),
        ("overlapping", 0.2, 0),
        ("idle", 0, 0),
    ]


def test_plan_cascade_puts_slow_rule_after_fast_rule_that_rejects_less(spark):
    slow_rule = Rule("slow", lambda text: sha2(repeat(text.value, 5000), 512) < "8")
    fast_rule = Rule("quick", lambda text: crc32(text.value) % 4 == 0)
    documents = make_documents_df(
        spark, [(n, generate_text(n, 60)) for n in range(1000)]
    )
    first, second = plan_cascade(documents, [slow_rule, fast_rule], sample_size=150)
    assert (first.rule, second.rule) == (fast_rule, slow_rule)
    assert 0.1 < first.selectivity < second.selectivity < 0.7


def test_drop_low_quality_preserves_valid_rows_and_is_noop_without_rules(spark):
    valid_rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, generate_text("long", 100_000)),
    ]
    conflicting_columns = "kept rejected_by"
    documents = make_documents_df(
        spark,
        [*valid_rows, (1, ""), (None, None), *enumerate(LOW_QUALITY_TEXTS.values())],
        conflicting_columns,
    )
    assert_tables_equal(
        drop_low_quality(documents),
        make_documents_df(spark, valid_rows, conflicting_columns),
    )
    assert_tables_equal(drop_low_quality(documents, []), documents)


def test_quality_filter_agrees_with_human_labels(spark):
    quality_df = jobs.document_quality(spark, MEDIUM).where("n_words >= 50")
    labelled_df = quality_df.join(jobs.read_table(spark, MEDIUM, "labels"), "doc_id")
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1
