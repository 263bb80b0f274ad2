"""Heuristic quality filters that short-circuit at the first rule a document fails.

Rules are profiled on a sample and ordered by rejections per second (Babu et al., "Adaptive Ordering
of Pipelined Stream Filters", 2004). The order affects performance, but not which documents are
kept. The defaults follow the language-agnostic rules of Rae et al., "Scaling Language Models"
(2021).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.llm.batches import (
    Columns,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from shelfcast.llm.samples import SampleLimit, draw_balanced_sample
from shelfcast.llm.words import TokenizedTexts, split_lines, split_words

PROFILE_SAMPLE = SampleLimit(documents=1_000, text_bytes=4 << 20)


class Measures:
    """Lazily computed, cached ``MEASURES`` counts for a batch of texts."""

    def __init__(self, texts: pa.Array, words: TokenizedTexts | None = None):
        self.texts = texts
        self._words = words
        self._lines: TokenizedTexts | None = None
        self._counts: dict[str, np.ndarray] = {}

    @property
    def words(self) -> TokenizedTexts:
        self._words = self._words or split_words(self.texts)
        return self._words

    @property
    def lines(self) -> TokenizedTexts:
        self._lines = self._lines or split_lines(self.texts)
        return self._lines

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._counts:
            self._counts[name] = np.asarray(MEASURES[name](self), np.int64)
        return self._counts[name]

    def of_texts(self, mask: np.ndarray) -> Measures:
        """Return the measures for the texts selected by ``mask``, preserving cached results."""
        subset = Measures(
            self.texts.filter(mask), self._words and self._words.of_texts(mask)
        )
        subset._lines = self._lines and self._lines.of_texts(mask)
        subset._counts = {name: counts[mask] for name, counts in self._counts.items()}
        return subset


def _count_matches(tokens: TokenizedTexts, pattern: str) -> np.ndarray:
    return tokens.totals(
        tokens.each(pc.match_substring_regex(tokens.vocabulary, pattern))
    )


# Lines are split on line feeds and counted only if they contain a word.
MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda m: m.words.counts,
    "word_chars": lambda m: m.words.totals(
        m.words.each(pc.utf8_length(m.words.vocabulary))
    ),
    "n_symbols": lambda m: pc.count_substring_regex(m.texts, "[#*$%&|<>]"),
    "n_letter_words": lambda m: _count_matches(m.words, r"\pL"),
    "n_repeat_words": lambda m: m.words.totals(m.words.in_repeated_window(3)),
    "n_lines": lambda m: m.lines.counts,
    "n_dup_lines": lambda m: m.lines.totals(m.lines.seen_before(m.lines.owners)),
    "n_bullet_lines": lambda m: _count_matches(m.lines, r"^\s*[-*•‣◦]\s"),
    "n_ellipsis_lines": lambda m: _count_matches(m.lines, r"(\.\.\.|…)\s*$"),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``rejects`` evaluates each text independently and flags the failures."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

DEFAULT_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < MIN_WORDS),
    Rule(
        "repetitive",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    ),
    Rule("short_words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 10 * m["n_words"]),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 80 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("bullet_list", lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"]),
    Rule("cut_off_lines", lambda m: 100 * m["n_ellipsis_lines"] > 30 * m["n_lines"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's CPU time and rejection mask on a sample of texts."""

    rule: Rule
    seconds: float
    rejected: np.ndarray


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_limit: SampleLimit = PROFILE_SAMPLE,
) -> DataFrame:
    """Add a ``kept`` flag, the ``rejected_by`` rule name and the measures listed in ``report``.

    Reported measures are computed for every document; others are computed only for documents that
    reach a rule that needs them. The sample only determines rule order. Because the order depends
    on timings, ``rejected_by`` may vary between runs for documents that fail multiple rules. Null
    and empty texts have zero counts and fail ``too_few_words``; there is no maximum length.
    Duplicate rows are evaluated independently. Empty input produces empty output, and existing
    columns with the output names are overwritten.
    """
    texts = draw_balanced_sample(
        docs, docs.select("doc_id", lit(0).alias("label")), sample_limit
    ).texts
    return apply_rules_in_order(docs, order_rules(profile_rules(texts, rules)), report)


def profile_rules(texts: pa.Array, rules: Sequence[Rule]) -> list[RuleProfile]:
    """Profile each rule independently. Word tokenization is shared and excluded from timings."""
    batches = [(batch, split_words(batch)) for batch in iter_slices(texts)]
    profiles = []
    for rule in rules:
        start_time = time.thread_time()
        masks = [rule.rejects(Measures(*batch)) for batch in batches]
        seconds = time.thread_time() - start_time
        profiles.append(
            RuleProfile(rule, seconds, np.concatenate([np.zeros(0, bool), *masks]))
        )
    return profiles


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily order rules by additional rejections per second, breaking ties by lowest cost."""
    pending = sorted(profiles, key=lambda profile: profile.seconds)
    ordered, remaining = [], True
    while pending:
        rejection_rates = [
            (p.rejected & remaining).sum() / max(p.seconds, 1e-9) for p in pending
        ]
        best = pending.pop(int(np.argmax(rejection_rates)))
        ordered.append(best.rule)
        remaining = remaining & ~best.rejected
    return ordered


def apply_rules_in_order(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as ``apply_quality_rules``."""
    rule_names = pa.array([rule.name for rule in rules], pa.string())

    def evaluate_batch(texts: pa.Array) -> Columns:
        measures, remaining = Measures(texts), np.arange(len(texts))
        reported = {name: measures[name] for name in report}
        failed_rule = np.full(len(texts), -1)
        for rule_index, rule in enumerate(rules):
            if len(remaining) and (rejected := rule.rejects(measures)).any():
                failed_rule[remaining[rejected]] = rule_index
                measures, remaining = measures.of_texts(~rejected), remaining[~rejected]
        passed = failed_rule < 0
        return {
            **reported,
            "kept": passed,
            "rejected_by": rule_names.take(pa.array(failed_rule, mask=passed)),
        }

    schema_fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_computed_columns(
        docs, text_or_empty(), ", ".join(schema_fields), evaluate_batch
    )
