"""Tests for text quality metrics, rule ordering and short-circuit evaluation."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import quality_rules
from shelfcast.llm.quality_rules import DEFAULT_RULES, Measures, Rule, RuleProfile
from tests.llm.helpers import (
    assert_input_preserved,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    words_of,
)

WORDS = prose(1, 200).split()

FAILING_TEXTS = {
    "too_few_words": prose(1, 49),
    "repetitive": " ".join(WORDS[:30] * 2),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word + "x" * 9 for word in WORDS),
    "many_symbols": "| ".join(WORDS),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "duplicate_lines": "".join(
        f"{word}{n}\nMenu\nHome\n" for n, word in enumerate(WORDS)
    ),
    "bullet_list": "".join(
        f"• {' '.join(WORDS[n : n + 10])}\n" for n in range(0, 200, 10)
    ),
    "cut_off_lines": "".join(
        f"{' '.join(WORDS[n : n + 10])}...\n" for n in range(0, 200, 10)
    ),
    None: prose(1, 50),
}


def compute_expected_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@given(st.lists(st.text("a😀#  \n\r ", max_size=40), min_size=1, max_size=5))
def test_measures_match_reference_counts_and_respect_text_boundaries(texts):
    measures = Measures(pa.array(texts * 2))
    for i, text in enumerate(texts * 2):
        expected = compute_expected_counts(text)
        assert {name: measures[name][i] for name in expected} == expected


def test_each_rule_rejects_its_failing_text_regardless_of_order(spark):
    docs = make_numbered_documents(spark, FAILING_TEXTS.values())
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        rows = quality_rules.apply_rules_in_order(docs, rules).collect()
        assert {row.rejected_by: row.text for row in rows} == FAILING_TEXTS
        assert [row.text for row in rows if row.kept] == [FAILING_TEXTS[None]]


def test_rules_are_ordered_by_new_rejections_per_second():
    rule_stats = {
        "slow": (10, "1111100"),
        "idle": (0.1, "0000000"),
        "redundant": (1.1, "1110000"),
        "best": (1, "1110000"),
        "other": (1, "0000010"),
    }
    profiles = [
        RuleProfile(Rule(name, None), seconds, np.array(list(rejection_mask)) == "1")
        for name, (seconds, rejection_mask) in rule_stats.items()
    ]
    ordered = [rule.name for rule in quality_rules.order_rules(profiles)]
    assert ordered == ["best", "other", "slow", "idle", "redundant"]


def test_profiling_orders_expensive_rule_after_cheap_rule(spark):
    def slow_predicate(measures):
        sum(range(3_000_000))
        return measures["n_words"] < 3

    rules = [
        Rule("costly", slow_predicate),
        Rule("cheap", lambda measures: measures["n_words"] < 2),
    ]
    result_df = quality_rules.apply_quality_rules(
        make_numbered_documents(spark, ["a", "a b", "a b c"]), rules
    )
    reasons = dict(result_df.select("doc_id", "rejected_by").collect())
    assert reasons == {0: "cheap", 1: "costly", 2: None}


def test_rejected_text_skips_later_rules(spark):
    def raise_on_rejected_text(measures):
        if "" in measures.texts.to_pylist():
            raise ValueError("a rejected text was looked at again")
        return measures["n_lines"] > 1

    rules = [
        Rule("empty", lambda measures: measures["n_lines"] == 0),
        Rule("long", raise_on_rejected_text),
    ]
    result_df = quality_rules.apply_rules_in_order(
        make_numbered_documents(spark, ["", "a\nb", "a"]).coalesce(1), rules
    )
    assert [row.rejected_by for row in result_df.collect()] == ["empty", "long", None]


def test_quality_rules_handle_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    metric_names = list(compute_expected_counts(""))
    result_df = quality_rules.apply_quality_rules(docs, report=metric_names)
    for row in assert_input_preserved(
        result_df, [*metric_names, "kept", "rejected_by"]
    ):
        assert {name: row[name] for name in metric_names} == compute_expected_counts(
            row["text"]
        )
        assert row["kept"] == (row["n_words"] >= 50) == (row["rejected_by"] is None)
    assert quality_rules.apply_quality_rules(docs.limit(0)).collect() == []
