"""Detect and redact credentials using only Spark SQL functions.

Three regex patterns match secrets with a known format. Other secrets are detected as random-looking tokens: two
character-level Markov chains, one trained on random strings and one on ordinary identifiers, give each candidate a
log-likelihood ratio. Each document is scanned by a single row-level expression, so no shuffle is needed.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    instr,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.text import quoted
from tallyhouse.llm.rows import restore_columns, text_of, wrapped
from tallyhouse.workspace import materialize

# Secret kind -> (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]

# In the Markov chains, symbol 0 represents the start of a token or any character outside the alphabet.
_ALPHABET = string.digits + string.ascii_letters + "+/_-"
_SYMBOLS = len(_ALPHABET) + 1
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Short words in an unseen language look as random as keys, so they are scored only after a `_VALUE_PREFIX`.
_PLAIN_WORD = f"(?:[A-Z]?[a-z/_-]++|[A-Z/_-]++)(?!{_TOKEN_CHARACTER})"
_VALUE_PREFIX = r"""(?:=\x20?|(?i:bearer\x20|(?:pwd|key):\x20?))["']?"""
# A corpus has far more words than the training set, so short tokens must outscore all negative samples by this margin.
_MARGIN_BITS = 10


@dataclass(frozen=True)
class RandomnessModel:
    """Token classifier based on the log2 likelihood ratio (random vs. ordinary) of each symbol transition.

    A token of at least `min_length` characters is a secret if its transitions average more than `threshold` bits. The
    average is noisier for shorter tokens, so they are secrets only if their total exceeds `short_bits`.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 20
    threshold: float = 0.5
    short_bits: float = math.inf

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.02) -> RandomnessModel:
        """Fit both Markov chains on `sample` strings labelled by `is_random`. Rows containing a null are ignored.

        Only transition counts are collected to the driver, at most two per symbol pair. Each chain is interpolated
        with a uniform distribution of weight `smoothing`; with no samples, both are uniform and nothing is flagged.
        `short_bits` is set above both the total of every negative sample and the total required at `min_length`.
        """
        samples = materialize(samples)
        transitions = samples.filter("is_random IS NOT NULL").select(
            "is_random", explode(_transition_indices(col("sample")))
        )
        counts = {
            (is_random, transition): n
            for is_random, transition, n in transitions.groupBy(*transitions.columns)
            .count()
            .collect()
        }

        def fit_chain(is_random: bool) -> list[float]:
            probabilities = []
            for prev_symbol in range(_SYMBOLS):
                smoothed_counts = [
                    counts.get((is_random, prev_symbol * _SYMBOLS + symbol), 0) + 0.1
                    for symbol in range(_SYMBOLS)
                ]
                total = sum(smoothed_counts)
                probabilities += [
                    (1 - smoothing) * count / total + smoothing / _SYMBOLS
                    for count in smoothed_counts
                ]
            return probabilities

        model = cls(
            tuple(
                math.log2(p_random / p_ordinary)
                for p_random, p_ordinary in zip(
                    fit_chain(True), fit_chain(False), strict=True
                )
            )
        )
        prefixes_expr = f"explode(transform(sequence(1, {model.min_length - 1}), n -> left(sample, n))) AS token"
        max_ordinary_bits = (
            samples.filter("NOT is_random")
            .selectExpr(prefixes_expr)
            .agg(F.max(model.bits(col("token"))))
            .first()[0]
        )
        return replace(
            model,
            short_bits=max(max_ordinary_bits or 0, model.min_length * model.threshold)
            + _MARGIN_BITS,
        )

    def bits(self, token: Column) -> Column:
        """Return the token's total log-likelihood ratio in bits."""
        lookup_table = split(
            lit(",".join(f"{bits:.2f}" for bits in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits per character."""
        return self.bits(token) / greatest(F.length(token), lit(1))

    def is_secret(self, token: Column) -> Column:
        length = F.length(token)
        return self.bits(token) > when(
            length >= self.min_length, length * self.threshold
        ).otherwise(self.short_bits)

    def shortest_secret(self) -> int:
        """Return the minimum token length worth scoring. No shorter token can exceed `short_bits`."""
        best_scores, symbols = {0: 0.0}, range(1, _SYMBOLS)
        for length in range(1, self.min_length):
            best_scores = {
                b: max(
                    best_scores[a] + round(self.log_ratios[a * _SYMBOLS + b], 2)
                    for a in best_scores
                )
                for b in symbols
            }
            if max(best_scores.values()) > self.short_bits:
                return length
        return self.min_length


def generate_training_samples(
    docs: DataFrame, text_column: str = "text", max_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic training data for `RandomnessModel.train` from a corpus with no labelled secrets.

    Samples one word trigram per document and keeps the `max_samples` distinct trigrams with the smallest hashes.
    Each produces one negative sample, formatted as an identifier, path or number, and one positive (random) sample,
    the trigram's digest in an encoding commonly used for keys.
    """
    text = text_of(text_column)
    snippet = substr(
        text, (pmod(xxhash64(text), F.length(text) + 1)).cast("int"), lit(80)
    )
    trigrams = docs.select(
        F.slice(regexp_extract_all(lower(snippet), lit("[a-z]{2,}"), 0), 2, 3).alias(
            "words"
        )
    )
    trigrams = (
        trigrams.filter("size(words) = 3")
        .distinct()
        .orderBy(xxhash64("words"))
        .limit(max_samples)
    )
    negative_exprs = [
        "array_join(words, '')",
        "array_join(words, '_')",
        "array_join(words, '-')",
        "concat('/', array_join(words, '/'), '/', left(digits, 4))",
        "upper(array_join(words, '_'))",
        "replace(initcap(array_join(words, ' ')), ' ')",
        "concat(words[0], initcap(words[1]), initcap(words[2]))",
        "concat(words[0], '_', words[1], left(digits, 1), '_', words[2])",
        "concat_ws('-', left(digits, 4), substr(digits, 5, 4), substr(digits, 9))",
    ]
    positive_exprs = [
        "lower(hex(digest))",
        "hex(digest)",
        "base64(digest)",
        "translate(base64(digest), '+/', '-_')",
        "lower(translate(base64(digest), '+/', ''))",
        "upper(translate(base64(digest), '+/', ''))",
    ]

    def choose_by_hash(exprs: list[str]) -> str:
        return f"elt(1 + pmod(hash(words), {len(exprs)}), {', '.join(exprs)})"

    return trigrams.selectExpr(
        "words",
        "unhex(sha2(array_join(words, ' '), 256)) AS digest",
        "right(string(xxhash64(1, words)), 16) AS digits",
    ).selectExpr(
        f"stack(2, {choose_by_hash(negative_exprs)}, false, left({choose_by_hash(positive_exprs)}, 32), true) AS (sample, is_random)"
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, text_column: str = "text"
) -> DataFrame:
    """Add a `secrets` column of detected spans, sorted by start offset and then by kind in `KINDS` order.

    Each span has a `start` and an exclusive `end` in code points, a `kind`, and a `value_start` marking where the
    secret itself begins (an `assign` span starts at its keyword). Matches of one kind are leftmost and non-overlapping;
    those that are too short or not random are filtered out afterwards. Spans of different kinds may overlap.

    Null and empty texts have no secrets, and long texts are never truncated. No other column is read, so null ids and
    duplicate rows pass through. An existing `secrets` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn("secrets", _detect_secret_spans(text_of(text_column), model))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    marker: str = "[REDACTED]",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous run of secret characters with `marker`, returning the same columns as the input.

    Texts without secrets, including nulls, are unchanged. If `length_column` exists, it is updated for each text that
    changed. All other columns pass through unchanged.
    """
    text = col("row")[text_column]

    def redact_spans(value_spans: Column) -> Column:
        # Spans may overlap, so each retained gap runs from the running maximum end to the next span start beyond it.
        gap_starts = array_prepend(_prefix_scan(value_spans["end"], greatest), lit(0))
        gap_ends = array_append(value_spans["start"], F.length(text))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        gaps = F.filter(
            gaps,
            lambda gap, i: (gap["end"] > gap["start"])
            | (i == 0)
            | (i == size(value_spans)),
        )

        def join_gaps(characters: Column) -> Column:
            def extract_gap_text(gap: Column) -> Column:
                return array_join(
                    F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
                )

            return array_join(transform(gaps, extract_gap_text), marker)

        return when(
            size(value_spans) > 0, _evaluate_once(split(text, ""), join_gaps)
        ).otherwise(text)

    secret_spans = _detect_secret_spans(col("text"), model)
    value_spans = transform(
        secret_spans,
        lambda span: struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    redacted_df = wrapped(docs, text_of(text_column)).withColumn(
        "text", _evaluate_once(sort_array(value_spans), redact_spans)
    )
    if length_column in docs.columns:
        length = when(col("text") != text, F.length("text")).otherwise(
            col("row")[length_column]
        )
        redacted_df = redacted_df.withColumn(
            "row", col("row").withField(quoted(length_column), length)
        )
    return restore_columns(redacted_df, docs.columns, text_column)


def _detect_secret_spans(text: Column, model: RandomnessModel) -> Column:
    def match_rule(kind: str, pattern: str, group: int, min_length: int) -> Column:
        def get_secret_length(match: Column) -> Column:
            length = F.length(regexp_extract(match, pattern, group))
            return when(length >= min_length, length)

        return _find_pattern_spans(text, kind, pattern, get_secret_length)

    candidate_lookaround = f"(?:(?!{_PLAIN_WORD})|(?={_TOKEN_CHARACTER}{{{model.min_length}}})|(?<={_VALUE_PREFIX}))"
    token_pattern = f"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{{model.shortest_secret()}}}){candidate_lookaround}{_TOKEN_CHARACTER}++"
    random_spans = _find_pattern_spans(
        text,
        "random",
        token_pattern,
        lambda match: when(model.is_secret(match), F.length(match)),
    )
    spans = sort_array(
        concat(
            *(match_rule(kind, *rule) for kind, rule in PATTERNS.items()), random_spans
        )
    )
    return transform(spans, lambda span: span.dropFields("rank"))


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return spans of matches with a non-null secret length. Offsets are prefix sums of the gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            lit(kind).alias("kind"),
            (end - get_secret_length(match)).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            operator.add,
        )
        return F.filter(
            zip_with(matches, ends, build_span),
            lambda span: span["value_start"].isNotNull(),
        )

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _transition_indices(token: Column) -> Column:
    """Return the flattened transition matrix index for each character of a token, beginning from the start symbol."""

    def encode_transitions(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: coalesce(get(symbols, i - 1), lit(0)) * _SYMBOLS + symbol,
        )

    return _evaluate_once(
        transform(split(token, ""), lambda character: instr(lit(_ALPHABET), character)),
        encode_transitions,
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, so the cost is O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` or its lambdas reference it."""
    return transform(F.array(value), lambda x: func(x))[0]
