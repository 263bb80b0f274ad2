"""Detect licence declarations by sentence matching, using only native Spark expressions.

Legal sentences are normalised and mapped to IDs, and ordered rules are matched against the ID
sequence (German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010). Merely mentioning a licence does not produce a match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    exists,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from shelfcast.llm import license_rules
from shelfcast.llm.batches import text_or_empty, with_struct_fields

UNKNOWN_SENTENCE = "unknown"

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:[#*;%]++|/[/*]++|--)"

# Copyright and licence lines count as sentences even without a full stop, unless they continue on
# the next line.
_STATEMENT_LINES = (
    r"(?im)^[ \t]*+((?:copyright (?:\(c\)|©|\d{4})|©|spdx-license-identifier|licen[cs]e:).*+)"
    r"(?!\r?\n[ \t]*+(?-i:[a-z]))"
)

# A blank line, or end punctuation followed by whitespace, excluding abbreviations and field names.
_SENTENCE_END = r"(?i)\n[ \t\r]*+\n|[.!?:](?<!\bv\.|\bver\.|\binc\.|\bltd\.|identifier:|licen[cs]e:)[\"')]?\s"

# Applied before the phrase replacements: expand the copyright sign and the "+" version suffix, then
# strip everything except words and version numbers.
_NORMALISATION_RULES = (
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
    (r"^ | $", ""),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = license_rules.RULES,
) -> DataFrame:
    """Add the ``licenses`` detected in each text and the ``sentence_ids`` used to detect them.

    Licences are deduplicated and listed in order of appearance, by SPDX identifier where available.
    Unrecognised legal sentences get the ID ``unknown``, and rules cannot match across them. Null
    and empty texts produce empty arrays. Long texts are scanned in full, and duplicate rows are
    scanned independently. Sentence IDs and licence names must not contain brackets. Empty input
    produces empty output, and existing columns with the output names are overwritten.
    """
    sentence_ids = transform(
        _extract_legal_sentences(text_or_empty()),
        lambda sentence: _bind(
            _normalise(sentence), lambda s: _classify_sentence(s, sentence_patterns)
        ),
    )
    result = _bind(sentence_ids, lambda ids: struct(_apply_rules(ids, rules), ids))
    return with_struct_fields(docs, result, ["licenses", "sentence_ids"])


def _extract_legal_sentences(text: Column) -> Column:
    stems = list(license_rules.LEGAL_STEMS)
    uncommented = regexp_replace(text, _COMMENT_MARKS, "")
    raw_sentences = split(
        regexp_replace(uncommented, _STATEMENT_LINES, "\n$1\n"), _SENTENCE_END
    )
    sentences = transform(
        raw_sentences, lambda sentence: regexp_replace(sentence, r"\s+", " ")
    )
    legal_sentences = F.filter(
        sentences, lambda sentence: _contains_any(sentence, stems)
    )
    # Prefilter to avoid splitting most texts. Phrases may span lines, so check only the longest word.
    keywords = [max(stem.split(), key=len) for stem in stems]
    return when(_contains_any(text, keywords), legal_sentences).otherwise(array())


def _contains_any(text: Column, stems: list[str]) -> Column:
    return _bind(
        F.lower(text), lambda lower: exists(lit(stems), lambda s: lower.contains(s))
    )


def _normalise(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, replacement in (
        *_NORMALISATION_RULES,
        *license_rules.PHRASE_REPLACEMENTS,
    ):
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _classify_sentence(
    normalised: Column, sentence_patterns: Sequence[tuple[str, str]]
) -> Column:
    matches = [
        when(normalised.rlike(pattern), lit(name))
        for name, pattern in sentence_patterns
    ]
    return coalesce(*matches, lit(UNKNOWN_SENTENCE))


def _apply_rules(
    sentence_ids: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Encode the IDs as ``<a><b>``, replace rule matches with ``[name]`` and extract the names."""
    replacements = arrays_zip(
        lit(
            ["".join(f"<{sentence_id}>" for sentence_id in ids) for _, ids in rules]
        ).alias("run"),
        lit([f"[{name}]" for name, _ in rules]).alias("license"),
    )
    encoded_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    replaced = aggregate(
        replacements,
        encoded_ids,
        lambda acc, rule: replace(acc, rule["run"], rule["license"]),
    )
    licenses = array_distinct(regexp_extract_all(replaced, lit(r"\[(.*?)\]")))
    return when(size(sentence_ids) > 0, licenses).otherwise(array())


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
