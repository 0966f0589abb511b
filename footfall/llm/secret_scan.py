"""Finding secrets in texts, by known shapes and by entropy. It uses built-in functions only, and no shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    concat,
    flatten,
    length,
    lit,
    named_struct,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from footfall.llm.arrays import let, prefix_scan
from footfall.llm.corpus import sanitise_text


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret: each whole match of a pattern whose ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """ASCII characters, as in a pattern's brackets, of which a ``window`` is random if it has ``min_bits`` each."""

    kind: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 1 < self.window < 128:
            raise ValueError("a window has 2 to 127 characters")


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Twenty random characters have about 3.4 bits each if they are hexadecimal, and 4.0 if they are Base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_=-", 20, 3.7),
)

# Strings that may look random but are no secrets.
ALLOWLIST_PATTERNS = (
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[+/_=-]++|$)){1,64}+$",  # words, numbers, paths and settings
    r"^(?:[A-Z/_-]{0,2}+[a-z]{2,}+){1,64}+[0-9]*+$",  # names in camel case
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"(?i:example|placeholder|changeme|abcdefgh|12345678)",  # stand-ins and alphabets
)

# Sums of c * log2(c) are kept as whole multiples of one over this, so that sliding adds no rounding errors.
_FIXED_POINT_SCALE = 2**32


def find_secret_spans(
    text: Column | str,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """An array of ``kind, start, end`` for the secrets in a whole text, in code points with the end exclusive.

    Each shape gives its leftmost matches that do not overlap. Each class gives the stretches of its runs that
    windows of high entropy cover, except in runs where an ``allowed`` pattern is found; these never suppress a
    shape. Spans of different kinds may overlap. They are ordered by start, then by kind in the order given.
    A null or empty text has none.
    """
    kinds = lit([rule.kind for rule in (*shapes, *classes)])

    def spans_of(whole: Column) -> Column:
        found = [_find_pattern_spans(whole, shape) for shape in shapes]
        found += [
            _find_high_entropy_spans(whole, characters, allowed)
            for characters in classes
        ]
        ranked = transform(
            array(*found),
            lambda spans, rank: transform(
                spans,
                lambda span: _named_struct(start=span.start, rank=rank, end=span.end),
            ),
        )
        return transform(
            sort_array(flatten(ranked)),
            lambda span: _named_struct(
                kind=kinds[span.rank], start=span.start, end=span.end
            ),
        )

    return let(sanitise_text(text), spans_of)


def _find_matches(text: Column, pattern: str) -> Column:
    """The ``value`` and ``end`` of each match. The ends follow from the lengths of the matches and their gaps."""

    def located(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = prefix_scan(steps, lambda left, right: left + right)
        return zip_with(
            values, ends, lambda value, end: _named_struct(value=value, end=end)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _find_pattern_spans(text: Column, shape: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        secret = (
            regexp_extract(match.value, shape.pattern, shape.group)
            if shape.group
            else match.value
        )
        return length(secret) >= shape.shortest

    matches = F.filter(_find_matches(text, shape.pattern), is_long_enough)
    return transform(
        matches,
        lambda match: _named_struct(
            start=match.end - length(match.value), end=match.end
        ),
    )


def _find_high_entropy_spans(
    text: Column, characters: CharacterClass, allowed: Sequence[str]
) -> Column:
    runs = _find_matches(
        text,
        f"(?<![{characters.characters}])[{characters.characters}]{{{characters.window},}}+",
    )
    if allowed:
        runs = F.filter(
            runs,
            lambda run: ~run.value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allowed)
            ),
        )

    def spans_in(run: Column) -> Column:
        codes = transform(split(run.value, ""), lambda character: F.ascii(character))
        return let(
            codes,
            lambda symbols: _scan_entropy_windows(
                symbols, run.end - size(symbols), characters
            ),
        )

    return flatten(transform(runs, spans_in))


def _scan_entropy_windows(
    symbols: Column, origin: Column, characters: CharacterClass
) -> Column:
    """Move a window along a run, and merge the places where its entropy is high into spans.

    A window of n symbols with counts c has log2(n) - sum(c * log2(c)) / n bits per symbol. A step changes two
    counts, and so two terms of that sum, the ``weight``. The counts are a string with one character for each
    ASCII code, since replacing a character costs far less than rebuilding an array.
    """
    window = characters.window
    terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(max(count, 1)))
        for count in range(window + 1)
    ]
    heaviest = math.ceil(
        _FIXED_POINT_SCALE * window * (math.log2(window) - characters.min_bits)
    )
    term = lit(terms).cast("array<long>")

    def counted(tally: Column, symbol: Column, change: int) -> Column:
        return let(
            F.ascii(substring(tally.counts, symbol, 1)),
            lambda count: _named_struct(
                counts=overlay(tally.counts, char(count + change), symbol),
                weight=tally.weight + term[count + change] - term[count],
            ),
        )

    def with_window(spans: Column, end: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = concat(
            F.slice(spans, 1, size(spans) - 1),
            array(_named_struct(start=last.start, end=end)),
        )
        added = concat(spans, array(_named_struct(start=end - window, end=end)))
        return when(last.end >= end - window, extended).otherwise(added)

    def step(state: Column, index: Column) -> Column:
        def judged(tally: Column) -> Column:
            spans = when(
                tally.weight <= heaviest, with_window(state.spans, origin + index + 1)
            )
            moved_on = counted(tally, symbols[index - window + 1], -1)
            full = _named_struct(tally=moved_on, spans=spans.otherwise(state.spans))
            return when(
                index < window - 1, _named_struct(tally=tally, spans=state.spans)
            ).otherwise(full)

        return let(counted(state.tally, symbols[index], 1), judged)

    start = _named_struct(
        tally=_named_struct(
            counts=repeat(char(lit(0)), 128), weight=lit(0).cast("long")
        ),
        spans=array().cast("array<struct<start int, end int>>"),
    )
    return aggregate(sequence(lit(0), size(symbols) - 1), start, step).spans


def _named_struct(**fields: Column) -> Column:
    return named_struct(
        *[part for name, value in fields.items() for part in (lit(name), value)]
    )
