"""Detect license statements with prioritized signature rules, using built-in Spark functions and no shuffle.

Running hundreds of regular expressions over every document would be slow, so rules are prefiltered by keyword.
A rule is evaluated only on the context window around each occurrence of its keyword. Overlaps are then resolved:
a match is suppressed by any overlapping higher-tier match, or by any same-tier match that contains it. For
example, the Lesser General Public License is not also reported as the General Public License.
"""

import json
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from cellweave.llm.license_rules import BASE_PHRASES, CONTEXT_WORDS, CONFIDENCE_TIERS

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _group_rules_by_keyword() -> dict[str, list[dict]]:
    """Group all rules by keyword. Base phrases have null confidence because they are excluded from suppression."""
    rules_by_keyword = defaultdict(list)
    ordered_rules = [
        (confidence, *rule)
        for confidence, tier in (*CONFIDENCE_TIERS, (None, BASE_PHRASES))
        for rule in tier
    ]
    for rule_index, (confidence, label, pattern) in enumerate(ordered_rules):
        (keyword,) = set(re.findall(r"@(\w+)", pattern))
        rules_by_keyword[keyword].append(
            {
                "label": label,
                "confidence": confidence,
                "number": rule_index,
                "pattern": pattern,
            }
        )
    return rules_by_keyword


def _match_rules_at(
    occurrence: Column, rules_by_keyword: dict[str, list[dict]]
) -> Column:
    """Return the rule matches for one keyword occurrence, a struct of ``position``, ``keyword`` and ``context``."""
    # Pass each pattern as a literal so that it is compiled once rather than per row.
    matched_texts = coalesce(
        *(
            when(
                occurrence["keyword"] == keyword,
                array(
                    *(
                        regexp_extract(
                            occurrence["context"], f" ({rule['pattern']}) ", 1
                        )
                        for rule in rules
                    )
                ),
            )
            for keyword, rules in rules_by_keyword.items()
        )
    )
    rule_metadata = from_json(
        lit(json.dumps(rules_by_keyword)),
        "map<string, array<struct<label: string, confidence: double, number: int>>>",
    )

    def add_span(matched_text: Column, rule: Column) -> Column:
        start = occurrence["position"] - regexp_count(
            substring_index(matched_text, "@", 1), lit(" ")
        )
        end = (
            occurrence["position"]
            + regexp_count(substring_index(matched_text, "@", -1), lit(" "))
            + 1
        )
        return when(
            matched_text != "", rule.withField("start", start).withField("end", end)
        )

    return array_compact(
        zip_with(matched_texts, rule_metadata[occurrence["keyword"]], add_span)
    )


def _suppresses(other: Column, match: Column) -> Column:
    """Check if ``other`` is a higher-tier overlap or a same-tier span containing ``match``. Rule order breaks ties."""
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    contains_in_same_tier = (other["confidence"] == match["confidence"]) & contains
    return other["confidence"].isNotNull() & (
        ((other["confidence"] > match["confidence"]) & overlaps)
        | (contains_in_same_tier & (is_longer | (other["number"] < match["number"])))
    )


def scan_licenses(documents_df: DataFrame) -> DataFrame:
    """Find license statements in the full ``text`` of each row in ``documents_df``.

    Returns ``doc_id``, ``n_words``, ``detections`` (unsuppressed matches) and ``base_places`` (all base phrase
    occurrences). Both arrays hold structs with ``label``, ``start`` and ``end`` (zero-based word offsets, end
    exclusive), the rule's ``number`` and, for detections, its tier's ``confidence``.

    Null or empty text yields zero words and empty arrays. Runtime is linear in text length. Each input row
    produces one output row, including duplicates and rows with a null ID. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    rules_by_keyword = _group_rules_by_keyword()
    words = col("words")
    matches_by_occurrence = col("sites")

    def build_occurrence(position: Column) -> Column:
        """Build a struct of a keyword and its context window. The ``@`` marker anchors rules to this occurrence."""
        start = greatest(position - CONTEXT_WORDS, lit(0))
        before = F.slice(words, start + 1, position - start)
        after = F.slice(words, position + 2, CONTEXT_WORDS)
        context = concat_ws(
            " ", lit(""), before, concat(lit("@"), words[position]), after, lit("")
        )
        return struct(
            position.alias("position"),
            words[position].alias("keyword"),
            context.alias("context"),
        )

    def drop_suppressed_matches(matches: Column, index: Column) -> Column:
        """Return the unsuppressed matches for one keyword occurrence, excluding base phrases.

        Matches can only overlap if their keywords are close, so comparisons are bounded regardless of text length.
        """
        start = greatest(index - 2 * CONTEXT_WORDS, lit(0))
        nearby_matches = flatten(
            F.slice(matches_by_occurrence, start + 1, 4 * CONTEXT_WORDS + 1)
        )
        return F.filter(
            matches,
            lambda match: match["confidence"].isNotNull()
            & ~exists(nearby_matches, lambda other: _suppresses(other, match)),
        )

    lowercase_text = translate(
        coalesce("text", lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    keyword_positions = array_compact(
        transform(
            words, lambda word, position: when(word.isin(*rules_by_keyword), position)
        )
    )
    return (
        documents_df.select(
            "doc_id",
            regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "doc_id",
            size(words).cast("long").alias("n_words"),
            transform(
                transform(keyword_positions, build_occurrence),
                lambda occurrence: _match_rules_at(occurrence, rules_by_keyword),
            ).alias("sites"),
        )
        .select(
            "doc_id",
            "n_words",
            flatten(transform(matches_by_occurrence, drop_suppressed_matches)).alias(
                "detections"
            ),
            F.filter(
                flatten(matches_by_occurrence),
                lambda match: match["confidence"].isNull(),
            ).alias("base_places"),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license statements of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (the number of base phrase occurrences), ``first_word`` and
    ``last_word`` (their minimum and maximum start offsets), ``base_labels``, ``labels`` (the union of base phrase
    and detection labels) and ``score`` (the highest detection confidence, or 0 if there are no detections).
    """
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(documents_df).select(
        "doc_id",
        "n_words",
        size("base_places").cast("long").alias("n_base"),
        array_min("base_places.start").cast("long").alias("first_word"),
        array_max("base_places.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("base_places.label")), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union("base_places.label", "detections.label")), ","
        ).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )
