"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only DataFrame functions.

Each text is split into sentences, which are normalised to lower-case words and mapped to known sentence identifiers.
The resulting sequence is matched against ordered rules, so reordering or omitting a clause gives a different licence
or no match. All processing is row-level and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import valid_text
from skyledger.llm.licence_rules import (
    ANY_SENTENCE,
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCES,
)

# A sentence ends at a full stop followed by whitespace (except in an abbreviation) or at a blank line.
# Single line breaks do not count, because notices are often hard-wrapped.
_SENTENCE_END = r"\.(?<!\b(?:v|ver|inc|ltd|co|corp)\.)\s|\n[ \t\r]*\n"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licences`` in order of appearance, ``sentences`` and ``category`` for each row.

    Licences are reported as SPDX identifiers, without a version if the text has none; an unrecognised grant is
    ``Unknown``. ``sentences`` lists the identifiers of the matched sentences. ``category`` is that of the most
    restrictive licence, or ``none`` if no licence is found, including for null or empty text. "Copyright ... All rights
    reserved." directly before a licence counts as part of that notice. Negations such as "not licensed under" do not
    count as grants.
    """
    lowercase_df = docs.select("doc_id", F.lower(valid_text()).alias("text"))
    sequence = F.array_join(
        F.transform(F.split("text", _SENTENCE_END), _identify_sentence), ""
    )
    sequences_df = lowercase_df.withColumn(
        "sequence", F.when(F.col("text").rlike(KEYWORDS), sequence).otherwise("")
    )
    licences_df = sequences_df.select(
        "doc_id",
        F.array_distinct(
            F.regexp_extract_all(_apply_rules(F.col("sequence")), F.lit("<(.+?)>"))
        ).alias("licences"),
        F.array_remove(
            F.regexp_extract_all("sequence", F.lit("(.+?);")), "other"
        ).alias("sentences"),
    )
    return licences_df.withColumn(
        "category", _most_restrictive_category(F.col("licences"))
    )


def _identify_sentence(sentence: Column) -> Column:
    """Map a sentence to semicolon-terminated identifiers: ``other`` for unmatched prose, none for a bare list number."""
    normalized = F.regexp_replace(sentence, r"[^\pL\pN]+", " ")
    phrases = F.regexp_extract_all(
        normalized, F.lit(f"(?<![^ ])(?:{ANY_SENTENCE})(?![^ ])"), 0
    )
    matched_ids = F.when(
        sentence.rlike(KEYWORDS),
        F.array_join(F.transform(phrases, _identify_phrase), ""),
    ).otherwise("")
    return F.when(
        sentence.rlike(r"\pL\pL"), F.regexp_replace(matched_ids, "^$", "other;")
    ).otherwise("")


def _identify_phrase(phrase: Column) -> Column:
    return F.coalesce(
        *(
            F.when(phrase.rlike(f"^(?:{pattern})$"), f"{name};")
            for name, pattern in SENTENCES.items()
        )
    )


def _apply_rules(sequence: Column) -> Column:
    """Apply the rules in order, replacing each match with its licence name in angle brackets."""
    copyright_prefix = "(?:copyright;(?:other;)?rights-reserved;)?"
    for rule in RULES:
        sequence = F.regexp_replace(
            sequence, copyright_prefix + rule.pattern, f"<{rule.licence}>"
        )
    return sequence


def _most_restrictive_category(licences: Column) -> Column:
    def has_category(category: str) -> Column:
        return F.arrays_overlap(
            licences,
            F.lit([rule.licence for rule in RULES if rule.category == category]),
        )

    return F.coalesce(
        *(
            F.when(has_category(category), category)
            for category in reversed(CATEGORIES)
        ),
        F.lit("none"),
    )
