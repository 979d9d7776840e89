"""Rule-based license detection using only built-in Spark functions.

A single pass over each text's words extracts keywords, which are used to prefilter the rules.
When detections overlap, the higher priority wins; at equal priority, a detection contained in
another is suppressed, so "CC BY-NC" is not also reported as "CC BY". No shuffle is required.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.frames import unwrap_columns, wrap_columns
from candleflow.llm.license_rules import RULES, LicenseRule

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII character that lowercases to an ASCII letter, and a placeholder that does not.
_KELVIN = "\N{KELVIN SIGN}"
_NOT_ASCII = "\N{REPLACEMENT CHARACTER}"
_RULE_SCHEMA = "struct<rule int, label string, priority int, gate array<array<string>>, regex string>"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``labels`` and ``score`` to every row.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, a ``rule`` index, a
    ``label``, a ``priority`` and a ``suppressed`` flag. Ties on span and priority go to the earlier
    rule. ``labels`` holds the sorted, distinct labels of the unsuppressed detections, and ``score``
    is their highest priority on a scale from 0 to 1.

    Null or empty text has no words, no labels and a score of 0. Each row is scanned independently,
    regardless of length or duplicates. Input columns with the same names as the output columns are
    replaced. Empty input produces empty output.
    """
    df = wrap_columns(docs, scan=license_scan_expr(F.col(text_column), rules))
    return unwrap_columns(
        df.select("row", "scan.*"), "n_words", "detections", "labels", "score"
    )


def license_scan_expr(text: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the four ``scan_licenses`` outputs for ``text`` as a struct column."""
    keywords = sorted(
        {word for rule in rules for group in _keyword_groups(rule) for word in group}
    )

    def scan_words(words: Column) -> Column:
        def detect(candidates: Column) -> Column:
            tagged_text = F.when(F.size(candidates) > 0, _tag_word_positions(words))
            return _let(
                _let(tagged_text, lambda tagged: _find_matches(tagged, candidates)),
                _resolve_overlaps,
            )

        def summarize(detections: Column) -> Column:
            unsuppressed = F.filter(
                detections, lambda detection: ~detection["suppressed"]
            )
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                detections.alias("detections"),
                F.array_sort(F.array_distinct(unsuppressed["label"])).alias("labels"),
                (
                    F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0)) / 100
                ).alias("score"),
            )

        matched_keywords = F.array_intersect(
            words, F.split(F.lit(" ".join(keywords)), " ")
        )
        candidate_rules = _let(
            matched_keywords, lambda found: _prefilter_rules(rules, found)
        )
        return _let(_let(candidate_rules, detect), summarize)

    cleaned_text = F.replace(
        F.coalesce(text, F.lit("")), F.lit(_KELVIN), F.lit(_NOT_ASCII)
    )
    return _let(
        F.regexp_extract_all(F.lower(cleaned_text), F.lit(_WORD_PATTERN), 0), scan_words
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return F.transform(F.array(value), func)[0]


def _keyword_groups(rule: LicenseRule) -> list[list[str]]:
    return [group.split("|") for group in rule.keywords.split()]


def _prefilter_rules(rules: Sequence[LicenseRule], keywords: Column) -> Column:
    """Return the rules for which every keyword group has a match in ``keywords``."""
    if not all(rule.keywords.split() and 0 <= rule.priority <= 100 for rule in rules):
        raise ValueError("every rule needs a keyword, and a priority from 0 to 100")
    rule_records = [
        {
            **rule._asdict(),
            "rule": index,
            "gate": _keyword_groups(rule),
            "regex": _build_positional_regex(rule.pattern),
        }
        for index, rule in enumerate(rules)
    ]
    candidate_rules = F.filter(
        F.from_json(F.lit(json.dumps(rule_records)), f"array<{_RULE_SCHEMA}>"),
        lambda rule: F.forall(
            rule["gate"], lambda group: F.arrays_overlap(group, keywords)
        ),
    )
    return F.when(F.size(keywords) > 0, candidate_rules).otherwise(F.array())


def _tag_word_positions(words: Column) -> Column:
    """Join the words as `` mit@7 license@8``, so that each match includes its word positions."""
    tagged_words = F.transform(
        words, lambda word, index: F.concat(F.lit(" "), word, F.lit("@"), index)
    )
    return F.array_join(tagged_words, "")


def _build_positional_regex(pattern: str) -> str:
    """Rewrite a rule's pattern to match whole words in position-tagged text."""
    parts = [part.replace(" ", r"(?:@\d+ )") for part in pattern.split(" ~ ")]
    tagged_pattern = r"@\d+ (?:\S+ ){0,8}?".join(parts)
    return rf" (?:{tagged_pattern})@\d+"


def _find_matches(tagged_text: Column, rules: Column) -> Column:
    """Return the matches of all ``rules``, sorted by start position."""

    def match_rule(rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(tagged_text, rule["regex"], 0),
            lambda match: F.struct(
                F.regexp_extract(match, r"@(\d+)", 1).cast("long").alias("first_word"),
                F.substring_index(match, "@", -1).cast("long").alias("last_word"),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    return F.sort_array(F.flatten(F.transform(rules, match_rule)))


def _resolve_overlaps(found: Column) -> Column:
    """Mark each detection as ``suppressed`` if another one supersedes it.

    Detections are compared only if their start positions are within the maximum span length of
    each other. This avoids quadratic runtime on texts made up of license notices.
    """
    starts = found["first_word"]

    def find_neighbors(max_distance: Column) -> Column:
        lower_bounds = _counts_below(
            starts, F.transform(starts, lambda start: start - max_distance)
        )
        upper_bounds = _counts_below(
            starts, F.transform(starts, lambda start: start + max_distance + 1)
        )
        return F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(found, low + 1, high - low),
        )

    def mark_suppressed(match: Column, neighbors: Column) -> Column:
        return match.withField(
            "suppressed", F.exists(neighbors, lambda other: _supersedes(other, match))
        )

    max_span = F.array_max(
        F.transform(found, lambda match: match["last_word"] - match["first_word"])
    )
    return F.zip_with(found, _let(max_span, find_neighbors), mark_suppressed)


def _supersedes(other: Column, match: Column) -> Column:
    left_margin = match["first_word"] - other["first_word"]
    right_margin = other["last_word"] - match["last_word"]
    overlaps = (other["first_word"] <= match["last_word"]) & (
        match["first_word"] <= other["last_word"]
    )
    covers = (
        (left_margin >= 0)
        & (right_margin >= 0)
        & ((left_margin + right_margin > 0) | (other["rule"] < match["rule"]))
    )
    priority_diff = other["priority"] - match["priority"]
    return ((priority_diff > 0) & overlaps) | ((priority_diff == 0) & covers)


def _counts_below(values: Column, limits: Column) -> Column:
    """Count the ``values`` less than each of the sorted ``limits`` by merging the two arrays."""
    merged = F.sort_array(
        F.concat(
            F.transform(limits, lambda x: 2 * x),
            F.transform(values, lambda x: 2 * x + 1),
        )
    )
    limit_positions = F.array_compact(
        F.transform(merged, lambda x, index: F.when(x % 2 == 0, index))
    )
    return F.transform(
        limit_positions, lambda position, limit_index: position - limit_index
    )
