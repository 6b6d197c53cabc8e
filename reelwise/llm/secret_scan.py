"""Detect and redact secrets using only built-in Spark functions.

Three regexes match secrets with a recognizable format. Other secrets are distinguished from words, names
and paths by their randomness: each long token is interpreted in the smallest matching encoding and run
through statistical tests (chi-squared on symbols and on character classes, runs, serial correlation).

Tokens that fail the randomness tests are treated as structured text. The p-value threshold is set by the
Benjamini-Hochberg procedure over the whole corpus, separately for each encoding and length class: long
tokens fail the tests far more decisively than short ones and would otherwise skew their threshold.
Within each class, the expected fraction of truly random tokens among those treated as structured text
stays below the configured false discovery rate.

The corpus is scanned twice. No text is shuffled, only a fixed-size histogram of p-values.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log10,
    log2,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from reelwise.llm.rows import pack_rows, unpack_rows

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# Sort order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Detection regex and alphabet for each encoding, smallest alphabet first. A token of single-case letters
# is far more likely to be a word than base32 or base36, so those encodings also require a digit.
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$", string.digits + "abcdef"),
    "upper_hex": (r"^[0-9A-F]+$", string.digits + "ABCDEF"),
    "base32": (r"^(?=.*[2-7])[A-Z2-7]+$", "234567" + string.ascii_uppercase),
    "base36": (r"^(?=.*[0-9])[a-z0-9]+$", string.digits + string.ascii_lowercase),
    "upper_base36": (r"^(?=.*[0-9])[A-Z0-9]+$", string.digits + string.ascii_uppercase),
    "base62": (
        r"^[A-Za-z0-9]+$",
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
    ),
    "base64": (
        r"",
        "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    ),
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")

# P-values are bucketed on a log scale with this many steps per power of ten, down to _MIN_P_VALUE.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-15

FALSE_DISCOVERY_RATE = 0.01
_SPANS_TYPE = "array<struct<start: int, kind: int, end: int>>"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), func)[0]


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling in O(n log n); appending to an array would take O(n^2)."""
    exponents = sequence(lit(0), floor(log2(size(values))).cast("int"))

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return aggregate(exponents, values, add_shifted)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
    group: int = 0,
    whole_matches: bool = False,
) -> Column:
    """Return a span for each leftmost non-overlapping match whose secret passes the optional ``predicate``.

    The secret is capture group ``group``, which must end the match. Spans cover only the secret unless
    ``whole_matches`` is set.
    """

    def build_span(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, pattern, group) if group else match
        span = struct(
            end - length(match if whole_matches else secret),
            lit(SECRET_KINDS.index(kind)),
            end,
        )
        return when(predicate(secret), span) if predicate else span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _compute_prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = array_compact(zip_with(matches, ends, build_span)).cast(_SPANS_TYPE)
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        upper_tail = exp(-z * z / 2) / (
            2.5066283 * (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return _evaluate_once(z, approximate_tail)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def detect_encoding(token: Column) -> Column:
    """Return the name of the first encoding in `ENCODINGS` that matches the token."""
    return coalesce(
        *[when(token.rlike(pattern), name) for name, (pattern, _) in ENCODINGS.items()]
    )


def _compute_p_values(
    token: Column, alphabet: Column, symbol_indices: Column
) -> Column:
    """Compute each test's p-value. ``symbol_indices`` holds each symbol's 0-based index in the alphabet."""
    n = size(symbol_indices).cast("double")
    base = length(alphabet).cast("double")

    def count_occurrences(symbol: Column) -> Column:
        return n - length(replace(token, symbol))

    sum_of_squares = _total(
        transform(
            split(alphabet, ""), lambda symbol: F.pow(count_occurrences(symbol), 2)
        )
    )

    # Short tokens rarely repeat a symbol, but they still show whether digits, uppercase and lowercase
    # letters occur in the expected proportions.
    proportions = [
        regexp_count(alphabet, lit(char_class)) / base
        for char_class in _CHARACTER_CLASSES
    ]
    observed = [
        regexp_count(token, lit(char_class)) for char_class in _CHARACTER_CLASSES
    ]
    class_terms = array_compact(
        array(
            *[
                try_divide(F.pow(o, 2), n * e)
                for o, e in zip(observed, proportions, strict=True)
            ]
        )
    )

    def compute_adjacent_z_score(
        score_func: Callable[[Column, Column], Column],
    ) -> Column:
        """Sum a zero-mean, unit-variance score over adjacent symbol pairs and normalize it to a z-score."""
        left, right = (
            F.slice(symbol_indices, start, size(symbol_indices) - 1) for start in (1, 2)
        )
        mean = (base - 1) / 2
        return _total(
            zip_with(left, right, lambda a, b: score_func(a - mean, b - mean))
        ) / sqrt(n - 1)

    # A run ends wherever adjacent symbols fall in different halves of the alphabet.
    runs_z = compute_adjacent_z_score(lambda a, b: -signum(a * b))
    correlation_z = compute_adjacent_z_score(
        lambda a, b: a * b * 12 / (base * base - 1)
    )
    return struct(
        _chi_squared_tail(sum_of_squares * base / n - n, base - 1).alias("symbols"),
        _evaluate_once(
            class_terms,
            lambda terms: _chi_squared_tail(_total(terms) - n, size(terms) - 1),
        ).alias("kinds"),
        (2 * _normal_tail(F.abs(runs_z))).alias("runs"),
        (2 * _normal_tail(F.abs(correlation_z))).alias("serial"),
    )


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token matching `LONG_TOKEN_PATTERN`.

    Returns a struct of p-values: ``symbols``, ``kinds``, ``runs`` and ``serial``. Each is the probability of
    a result at least as extreme for a uniformly random token in the same encoding.
    """
    alphabets = create_map(
        *[lit(x) for name, (_, alphabet) in ENCODINGS.items() for x in (name, alphabet)]
    )

    def run_tests(normalized_token: Column, alphabet: Column) -> Column:
        symbol_indices = transform(
            split(normalized_token, ""), lambda symbol: position(symbol, alphabet) - 1
        )
        return _evaluate_once(
            symbol_indices,
            lambda indices: _compute_p_values(normalized_token, alphabet, indices),
        )

    # Normalize URL-safe base64, which differs from standard base64 in only two symbols.
    return _evaluate_once(
        translate(token, "-_", "+/"),
        lambda t: _evaluate_once(
            alphabets[detect_encoding(t)], lambda a: run_tests(t, a)
        ),
    )


def _score_regularity(token: Column) -> Column:
    """Convert the Bonferroni-corrected p-value to an integer log-scale score. Higher means less random."""
    min_p = _evaluate_once(
        run_randomness_tests(token),
        lambda p: least(p["symbols"], p["kinds"], p["runs"], p["serial"]),
    )
    adjusted_p = greatest(least(4 * min_p, lit(1.0)), lit(_MIN_P_VALUE))
    return floor(-_STEPS_PER_DECADE * log10(adjusted_p))


def _classify_token(token: Column) -> Column:
    """Classify a token by encoding and length bucket, with two buckets per power of two."""
    return concat_ws("/", detect_encoding(token), floor(2 * log2(length(token))))


def compute_regularity_thresholds(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> dict[str, int]:
    """Compute, per token class, the minimum regularity score at which a token is treated as structured text.

    There are at most 400 classes, so the result is safe to collect.
    """
    token = col("token")
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(LONG_TOKEN_PATTERN), 0)).alias("token")
    )
    scored_tokens = tokens.select(
        _classify_token(token).alias("class"), _score_regularity(token).alias("level")
    )
    class_window = Window.partitionBy("class")
    cumulative_share = F.sum("count").over(class_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(class_window)
    histogram = (
        scored_tokens.groupBy("class", "level")
        .count()
        .withColumn("share", cumulative_share)
    )
    significant = histogram.where(
        F.pow(10, -col("level") / _STEPS_PER_DECADE) <= fdr * col("share")
    )
    return dict(significant.groupBy("class").agg(F.min("level")).collect())


def find_secret_spans(
    text: Column, thresholds: dict[str, int], whole_matches: bool = False
) -> Column:
    """Return a ``(kind, start, end)`` span for each secret, sorted by start and then by `SECRET_KINDS` order."""
    threshold_map = create_map(
        *[lit(x) for pair in thresholds.items() for x in pair]
    ).cast("map<string, bigint>")

    def has_min_length(value: Column) -> Column:
        return length(value) >= MIN_ASSIGNED_CHARS

    def is_random(token: Column) -> Column:
        return coalesce(
            _score_regularity(token)
            < try_element_at(threshold_map, _classify_token(token)),
            lit(True),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    text = coalesce(text, lit(""))
    spans = concat(
        _find_match_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            has_min_length,
            group=2,
            whole_matches=whole_matches,
        ),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_PATTERN),
        _find_match_spans(text, "random", LONG_TOKEN_PATTERN, is_random),
    )
    return transform(sort_array(spans), resolve_kind_name)


def scan_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, *, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for every row of ``docs``, including duplicate rows and null ids.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Assignment spans
    cover only the value, or start at the keyword if ``whole_matches`` is set. Spans of different kinds may overlap.
    Null or empty ``text`` has no spans. Other columns are ignored, and empty input returns an empty result.
    """
    spans = find_secret_spans(
        col("text"), compute_regularity_thresholds(docs, fdr), whole_matches
    )
    return docs.select("doc_id", spans.alias("spans"))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span in the text with the placeholder, merging overlapping spans.

    With starts and ends sorted independently, the text to keep lies between the i-th end and the next start.
    """
    starts = array_append(transform(spans, lambda span: span["start"]), length(text))
    ends = array_prepend(sort_array(transform(spans, lambda span: span["end"])), 0)

    def extract_gaps(characters: Column) -> Column:
        def slice_gap(end: Column, start: Column) -> Column:
            return when(
                start >= end, array_join(F.slice(characters, end + 1, start - end), "")
            )

        return zip_with(ends, starts, slice_gap)

    return when(
        size(spans) > 0,
        array_join(_evaluate_once(split(text, ""), extract_gaps), placeholder),
    ).otherwise(text)


def redact(
    docs: DataFrame, placeholder: str = "[REDACTED]", fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Redact the secrets `scan_secrets` finds in ``text``, preserving all rows and columns. Null text stays null."""
    text = col("row.text")
    spans = find_secret_spans(text, compute_regularity_thresholds(docs, fdr))
    return unpack_rows(
        pack_rows(docs),
        _evaluate_once(spans, lambda s: _redact_spans(text, s, placeholder)),
    )
