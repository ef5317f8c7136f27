"""Rule-based license detection by sentence matching (German, Manabe and Inoue, 2010) in Spark SQL."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let
from tillwatch.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCES,
    SPELLING_REPLACEMENTS,
    LicenseRule,
)

UNKNOWN = "?"

# Maximum number of unmatched sentences, such as clause numbers, between two sentences of a rule.
MAX_GAP = 3

# Notices are often wrapped, so a single line break doesn't end a sentence. Nor does "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s+|\n[^\w\n]{0,8}\n"

_NOT_NEGATED_PATTERN = r"(?<!\b(?:not|never|no longer) (?:[a-z]{1,12} )?)"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect the licenses declared in each document's full text, without a shuffle.

    The text is split into sentences, which are normalised and mapped to the identifiers of matching
    patterns. Rules then consume that sequence in order, so a three-clause BSD text doesn't also
    match the two-clause rule. Negated grants ("not licensed under") are ignored, as is "All rights
    reserved" between a copyright line and a license.

    Returns:
        The documents with ``license_sentences`` (matched identifiers, in order), ``licenses``
        (distinct and sorted, using SPDX identifiers where available) and ``license_category`` (the
        most restrictive category found). Text that is null, empty or has no notice gets empty
        arrays and the category ``unknown``. Duplicate rows are preserved, empty input produces
        empty output, and existing columns with these names are overwritten.
    """
    detected_licenses = F.array_sort(
        F.array_distinct(_apply_rules(F.col("license_sentences")))
    )
    has_match = F.exists("license_sentences", lambda name: name != UNKNOWN)
    return (
        documents.withColumn("license_sentences", sentence_identifiers(F.col("text")))
        .withColumn(
            "licenses", F.when(has_match, detected_licenses).otherwise(F.array())
        )
        .withColumn("license_sentences", F.array_remove("license_sentences", UNKNOWN))
        .withColumn("license_category", _strictest_category(F.col("licenses")))
    )


def sentence_identifiers(text: Column) -> Column:
    """Return the text's sentence identifiers, using ``UNKNOWN`` for unmatched sentences.

    The array is empty if the text contains no license keyword.
    """

    def classify_sentence(sentence: Column) -> Column:
        matches = F.when(
            _has_license_keyword(sentence),
            let(_normalise(sentence), _match_sentence_patterns),
        )
        return F.coalesce(matches, F.array(F.lit(UNKNOWN)))

    def split_and_classify(lowercase_text: Column) -> Column:
        identifiers = F.flatten(
            F.transform(
                F.split(lowercase_text, _SENTENCE_END_PATTERN), classify_sentence
            )
        )
        return F.when(_has_license_keyword(lowercase_text), identifiers).otherwise(
            F.array()
        )

    return let(F.lower(text), split_and_classify)


def _has_license_keyword(lowercase_text: Column) -> Column:
    return reduce(
        or_, [lowercase_text.contains(keyword) for keyword in LICENSE_KEYWORDS]
    )


def _normalise(sentence: Column) -> Column:
    normalised = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        normalised = F.replace(normalised, F.lit(variant), F.lit(canonical))
    return normalised


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the pattern names matching a normalised sentence, ordered by position, or null if none.

    Multiple patterns can match because the lines of a notice often lack closing punctuation.
    """
    match_positions = [
        F.struct(
            F.when(
                sentence.contains(candidate.keyword),
                F.regexp_instr(
                    sentence,
                    F.lit(rf"\b(?={candidate.pattern}\b){_NOT_NEGATED_PATTERN}"),
                ),
            ).alias("at"),
            F.lit(candidate.name).alias("name"),
        )
        for candidate in SENTENCES
    ]
    matched_names = F.sort_array(
        F.filter(F.array(*match_positions), lambda match: match["at"] > 0)
    )["name"]
    return let(matched_names, lambda names: F.when(F.size(names) > 0, names))


def _apply_rules(identifiers: Column) -> Column:
    """Replace each rule match with a ``[license]`` marker, then extract the license names."""
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    for rule in RULES:
        sequence = F.regexp_replace(
            sequence, _build_rule_pattern(rule), f"[{rule.license}]"
        )
    return F.regexp_extract_all(sequence, F.lit(r"\[(.+?)]"), 1)


def _build_rule_pattern(rule: LicenseRule) -> str:
    gap = f"(?:<{re.escape(UNKNOWN)}>){{0,{MAX_GAP}}}"
    pattern = (
        f"(?:<Copyright>{gap}<AllRightsReserved>{gap})?<{re.escape(rule.sentences[0])}>"
    )
    for name in rule.sentences[1:]:
        pattern += (
            f"(?:{gap}<{re.escape(name.removesuffix('?'))}>)" + "?" * name.endswith("?")
        )
    return pattern


def _strictest_category(licenses: Column) -> Column:
    category = F.lit("unknown")
    for name in CATEGORIES:
        category_licenses = sorted(
            {rule.license for rule in RULES if rule.category == name}
        )
        category = F.when(
            F.arrays_overlap(licenses, F.lit(category_licenses)), name
        ).otherwise(category)
    return category
