"""Detect licences by sentence matching.

Sentences containing licence keywords are normalised and mapped to known sentence ids. Ordered
rules then identify the licences in that id sequence (the method of German, Manabe and Inoue,
"A Sentence-Matching Method for Automatic License Identification", ASE 2010). Only row-level
built-in Spark functions are used, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

from stallbook.llm.corpus import bind_once, sanitize_text
from stallbook.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    NORMALISATION_RULES,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are often line-wrapped inside code comments, so a single newline does not end a sentence.
SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?=\s|$)|\n[ \t\r#*/;>-]*+\n"


def _has_license_keyword(lowered: Column) -> Column:
    return exists(
        lit(list(LICENSE_KEYWORDS)), lambda keyword: lowered.contains(keyword)
    )


def normalise_sentence(sentence: Column) -> Column:
    """Normalise a lowercase sentence to single-spaced words with canonical spellings."""
    for pattern, replacement in NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_known_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns that match a normalised sentence, ordered by position.

    Several can match, because a heading without a full stop merges with the next sentence.
    """

    def match_pattern(sentence_id: str, pattern: str) -> Column:
        bounded_pattern = rf"\b(?:{pattern})\b"
        prefix, _, placeholder = sentence_id.partition("{")
        suffixes = [
            translate(regexp_extract(sentence, bounded_pattern, 1), " ", "-")
        ] * bool(placeholder)
        match = struct(
            regexp_instr(sentence, lit(bounded_pattern)).alias("at"),
            concat(lit(prefix), *suffixes).alias("identifier"),
        )
        return when(sentence.rlike(bounded_pattern), match)

    def get_ids_or_unknown(sorted_matches: Column) -> Column:
        fallback = when(sentence.contains("license"), array(lit(UNKNOWN)))
        return when(
            array_size(sorted_matches) > 0, sorted_matches.identifier
        ).otherwise(fallback)

    matches = sort_array(
        array_compact(array(*(match_pattern(*item) for item in patterns.items())))
    )
    return when(
        ~sentence.rlike(NEGATION_PATTERN), bind_once(matches, get_ids_or_unknown)
    )


def extract_sentence_ids(
    text: Column, patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the ids of the licence sentences in `text`, in order of appearance.

    Sentences that mention a licence but match none of the `patterns` map to `unknown`. Negated
    sentences, such as "not licensed under", are skipped.
    """

    def identify_sentence(sentence: Column) -> Column:
        return bind_once(
            normalise_sentence(sentence),
            lambda normalised: _match_known_sentences(normalised, patterns),
        )

    def extract_ids(lowered: Column) -> Column:
        candidates = F.filter(split(lowered, SENTENCE_END), _has_license_keyword)
        sentence_ids = flatten(array_compact(transform(candidates, identify_sentence)))
        return when(_has_license_keyword(lowered), sentence_ids).otherwise(
            array().cast("array<string>")
        )

    return bind_once(lower(text), extract_ids)


def match_rules(sentence_ids: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the distinct licences in `sentence_ids`, in order, as (`name`, `category`) structs.

    Rules are applied in order and consume the ids they match, so later rules cannot reuse them.
    """
    sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    for rule in rules:
        pattern = f"(?<= )(?:{rule.sentences})(?= )"
        sequence = regexp_replace(sequence, pattern, f"<{rule.category}:{rule.name}>")

    def parse_license_tag(tag: Column) -> Column:
        name = substring_index(tag, ":", -1)
        return struct(
            when(name.startswith("CC-"), upper(name)).otherwise(name).alias("name"),
            substring_index(tag, ":", 1).alias("category"),
        )

    tagged_sequence = when(array_size(sentence_ids) > 0, sequence).otherwise("")
    return transform(
        array_distinct(regexp_extract_all(tagged_sequence, lit("<(.+?)>"))),
        parse_license_tag,
    )


def scan(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan each full text and add `license_sentences`, `licenses` and `license_category` columns.

    Licences use SPDX names, without a version if the text specifies none. The category is that of
    the most restrictive licence, or `none` if there is no match, including for null or empty text.
    Each row is scanned independently, regardless of its other columns.
    """
    licenses = col("licenses")
    categories = lit(list(CATEGORIES))
    ranks = transform(
        licenses.category, lambda category: array_position(categories, category)
    )
    strictest_category = get(categories, (array_max(ranks) - 1).cast("int"))
    return (
        docs.withColumn(
            "license_sentences", extract_sentence_ids(sanitize_text(), patterns)
        )
        .withColumn("licenses", match_rules(col("license_sentences"), rules))
        .withColumns(
            {
                "license_category": coalesce(strictest_category, lit("none")),
                "licenses": licenses["name"],
            }
        )
    )
