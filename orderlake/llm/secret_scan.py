"""Detect and redact secrets using only native Spark expressions, with no shuffle.

Three regexes detect common formats, and other secrets are detected by entropy. A window slides over
each long run of one character class, and if any window's Shannon entropy reaches the class's
threshold, the run is reported as kind ``entropy``. An allow-list masks the benign parts of a run,
and the remainder is still scanned. The allow-list never suppresses a regex-based finding.

Positions are zero-based code point offsets with exclusive ends. Null or empty text has no secrets.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def _char_class(alphabet: str) -> str:
    """Build a regex class that lists every character, which Java matches faster than ranges."""
    return f"[{re.escape(alphabet)}]"


def _word_containing(pattern: str) -> str:
    """Build a case-insensitive regex for a full alphanumeric run containing the pattern."""
    return rf"(?i)(?<!\p{{Alnum}})(?>\p{{Alnum}}*?(?:{pattern}))\p{{Alnum}}*+"


PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0123456789abcdef]{24,}"

_BASE64 = string.ascii_letters + string.digits + "+/_-"
_SPANS_SCHEMA = "array<struct<start:int,end:int,value:string>>"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by secrets, with its window size and entropy threshold."""

    alphabet: str
    window: int
    bits: float


# Hexadecimal, uppercase keys, lowercase keys and Base64. Each threshold is slightly below the mean
# entropy of a random window, so a few random keys that barely fill a window are missed, while
# longer ones are almost always detected.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, bits=3.6),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, bits=3.6),
    CharacterClass(_BASE64, window=24, bits=4.0),
)

# Known high-entropy false positives. Each pattern matches only the benign part.
ALLOW_LIST = (
    r"^\D*$",  # words and identifiers
    r"^[^A-Za-z]*$",  # numbers
    r"^(?!.*[A-Z])(?!.*[a-z0-9]{16}).*",  # paths and slugs
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"^sha1-(\p{XDigit}{40}|.{1,27})",  # integrity digests, hexadecimal or Base64
    r"^sha256-(\p{XDigit}{64}|.{1,43})",
    r"^sha384-(\p{XDigit}{96}|.{1,64})",
    r"^sha512-(\p{XDigit}{128}|.{1,86})",
    _word_containing("example|placeholder|xxxxxx"),  # documentation placeholders
    _word_containing("abcdefgh|12345678"),  # sequential characters
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (kind, start, end), by start and then kind."""
    return docs.select(
        "doc_id", find_secrets(col("text"), classes, allow_list).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret or group of overlapping secrets with the marker, preserving nulls."""
    text = col("text")

    def redact(secrets: Column) -> Column:
        return when(size(secrets) > 0, _redact_spans(text, secrets, marker)).otherwise(
            text
        )

    return docs.withColumn(
        "text", _let(find_secrets(text, classes, allow_list), redact)
    )


def find_secrets(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return a text's secrets as an array of (kind, start, end). Different kinds may overlap."""

    def has_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def add_rank(rank: int, spans: Column) -> Column:
        return transform(
            spans, lambda span: _struct(start=span.start, rank=lit(rank), end=span.end)
        )

    def resolve_kind(span: Column) -> Column:
        return _struct(
            kind=get(lit(list(KINDS)), span.rank), start=span.start, end=span.end
        )

    spans_by_kind = [
        F.filter(_find_regex_spans(text, ASSIGNMENT_PATTERN), has_min_length),
        _find_regex_spans(text, ACCESS_KEY_PATTERN),
        _find_regex_spans(text, HEX_PATTERN),
    ]
    if classes:
        spans_by_kind.append(_find_high_entropy_spans(text, classes, allow_list))
    spans = sort_array(concat(*(add_rank(*pair) for pair in enumerate(spans_by_kind))))
    return transform(_let(spans, _deduplicate_sorted), resolve_kind)


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a run of the class, in bits per character.

    For counts c in a window of size w, the entropy is log2(w) - sum(c * log2(c)) / w. Each step
    updates two counts and adjusts the sum by two lookup table entries. The sum (``mass``) uses
    fixed-point integers to avoid floating-point drift.
    """
    window, scale = char_class.window, 2**40
    terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window + 1)
    ]
    deltas = lit([after - before for before, after in pairwise(terms)])

    def compute_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            incoming = get(symbols, i)
            outgoing = coalesce(get(symbols, i - window), lit(-1))
            increment = get(deltas, get(state.counts, incoming))
            decrement = coalesce(get(deltas, get(state.counts, outgoing) - 1), lit(0))
            window_sum = state.mass + when(incoming == outgoing, 0).otherwise(
                increment - decrement
            )
            min_sum = when(i >= window - 1, least(state.lowest, window_sum))

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == incoming).cast("int")
                    - (symbol == outgoing).cast("int")
                )

            return _struct(
                counts=transform(state.counts, update_count),
                mass=window_sum,
                lowest=min_sum,
            )

        initial_state = _struct(
            counts=array_repeat(lit(0), len(char_class.alphabet)),
            mass=lit(0).cast("long"),
            lowest=lit(None).cast("long"),
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        ).lowest

    symbols = transform(
        split(run, ""), lambda ch: instr(lit(char_class.alphabet), ch) - 1
    )
    return math.log2(window) - _let(symbols, compute_min_sum) / (scale * window)


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Find candidates in one pass, then scan only those for high-entropy runs of each class."""
    allow_pattern = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def is_not_allow_listed(span: Column) -> Column:
        return ~span.value.rlike(f"^(?:{allow_pattern})$")

    def mask_allow_listed(span: Column) -> Column:
        """Replace allow-listed substrings with spaces, preserving the remaining offsets."""
        parts = split(regexp_replace(span.value, allow_pattern, "\n$0\n"), "\n")
        masked_parts = transform(
            parts,
            lambda part, i: when(i % 2 == 0, part).otherwise(
                regexp_replace(part, ".", " ")
            ),
        )
        return _struct(start=span.start, value=array_join(masked_parts, ""))

    def scan_candidate(candidate: Column, char_class: CharacterClass) -> Column:
        pattern = f"{_char_class(char_class.alphabet)}{{{char_class.window},}}"
        return F.filter(
            _find_regex_spans(candidate.value, pattern, offset=candidate.start),
            lambda run: is_not_allow_listed(run)
            & (peak_entropy(run.value, char_class) >= char_class.bits),
        )

    alphabet = "".join(
        sorted({ch for char_class in classes for ch in char_class.alphabet})
    )
    min_window = min(char_class.window for char_class in classes)
    candidates = F.filter(
        _find_regex_spans(text, f"{_char_class(alphabet)}{{{min_window},}}"),
        is_not_allow_listed,
    )
    masked_spans = transform(candidates, mask_allow_listed)
    return flatten(
        transform(
            masked_spans,
            lambda span: concat(
                *(scan_candidate(span, char_class) for char_class in classes)
            ),
        )
    )


def _find_regex_spans(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value).

    Spark does not return their positions, so these are derived from match and gap lengths.
    """

    def build_span(value: Column, end: Column) -> Column:
        return _struct(
            start=end + offset - length(value), end=end + offset, value=value
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, _prefix_scan(lengths, lambda x, y: x + y), build_span)
        return when(size(values) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _redact_spans(text: Column, secrets: Column, marker: str) -> Column:
    """Replace spans with the marker, slicing in UTF-32 for constant-time access by position."""
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def build_redacted_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(context.wide, start * 4 + 1, (end - start) * 4)
            return decode(concat(byte_order_mark, slice_bytes), "UTF-32")

        def build_segment(secret: Column, i: Column) -> Column:
            prev_end = coalesce(get(context.reach, i - 1), lit(0))
            return when(
                secret.start >= prev_end,
                concat(slice_text(prev_end, secret.start), lit(marker)),
            )

        suffix = slice_text(element_at(context.reach, -1), length(text))
        return concat(array_join(transform(secrets, build_segment), ""), suffix)

    utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
    return _let(
        _struct(wide=utf32_bytes, reach=_prefix_scan(secrets.end, greatest)),
        build_redacted_text,
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima by recursive doubling, avoiding an array copy per element."""

    def combine_at_stride(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, combine_at_stride
        )

    return _let(numbers, scan)


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
