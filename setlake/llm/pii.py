"""Finding and masking personal data, in SQL functions alone.

Regular expressions propose spans, validators (Luhn, mod-97, ranges and lengths) confirm them, and
words near a span raise or lower its score. Confirmed emails, IPv4 addresses, cards and international
phone numbers are always reported. Kinds that look like harmless numbers must reach ``min_score``.

Matches are leftmost and do not overlap within a kind; one that fails its validator is dropped without
a second try. Spans of different kinds can overlap. Positions count code points from zero, ends being
exclusive. A null text is empty and has no spans. These are column functions, so other columns and
repeated rows do not concern them, and nothing is shuffled.

The patterns use possessive quantifiers and never start inside a run that they have already tried. They
match what their plain forms do, but in linear time and constant stack on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from setlake.llm.frames import bind_once, text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_IPV4_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Words that announce a number which identifies a thing rather than a person.
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|serial|tracking|isbn|sku|ticket|version|build|release|example|sample"
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Only texts that contain ``needs`` are searched; that is a shortcut, no rule."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    always_reported: bool = False
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _fold_characters(
    text: Column, step: Callable[[Column, Column, Column], Column]
) -> Column:
    """``step(total, character, place from the right)`` over a short text, from the left and from zero."""
    return aggregate(
        sequence(length(text), lit(1)),
        lit(0),
        lambda total, n: step(total, substring(text, -n, 1), n),
    )


def passes_luhn(digits: Column) -> Column:
    def step(total: Column, digit: Column, place: Column) -> Column:
        return total + when(
            place % 2 == 0, translate(digit, "123456789", "246813579")
        ).otherwise(digit).cast("int")

    return _fold_characters(digits, step) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """ISO 13616: with its first four characters moved to the end and A to Z read as 10 to 35, the remainder is 1."""

    def step(remainder: Column, character: Column, _place: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return (
        bind_once(
            regexp_replace(account, "^(....)(.*)$", "$2$1"),
            lambda moved: _fold_characters(moved, step),
        )
        == 1
    )


def _is_card_number(match: Column) -> Column:
    return bind_once(
        _extract_digits(match),
        lambda digits: when(length(digits).between(13, 19), passes_luhn(digits)),
    )


def _is_iban(match: Column) -> Column:
    return bind_once(
        replace(match, lit(" ")),
        lambda iban: when(length(iban).between(15, 34), passes_mod_97(iban)),
    )


def _is_ipv6(match: Column) -> Column:
    """Eight groups, or three to seven around one ``::``. Shorter forms name no host and abound in program text."""
    groups = regexp_count(match, lit("[^:]+"))
    gaps = regexp_count(match, lit("::"))
    shaped = ((gaps == 0) & (groups == 8)) | ((gaps == 1) & groups.between(3, 7))
    return shaped & ~match.rlike(":::|^:[^:]|[^:]:$")


BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        score=0.7,
        supporting_words="e-?mail|mail|mailto|contact|kontakt|correo|courriel",
        always_reported=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^(?>{_IPV4_OCTET_PATTERN}(\.|$)){{4}}$"),
        score=0.6,
        supporting_words="ip|ipv4|address|host|server|client|login",
        always_reported=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        score=0.7,
        supporting_words="card|credit|debit|visa|mastercard|amex|payment|karte|kreditkarte|carte|tarjeta",
        always_reported=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        score=0.6,
        supporting_words="phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
        always_reported=True,
        needs="+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        score=0.8,
        supporting_words="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        score=0.3,
        supporting_words="ssn|social security|taxpayer",
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w.+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.3,
        supporting_words=BASE_RECOGNIZERS[3].supporting_words,
        needs="-",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,8}+(?![\w:])",
        _is_ipv6,
        score=0.6,
        supporting_words="ip|ipv6|address|host|server|client|login",
        needs=":",
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``score``, in the order of ``recognizers`` and then by start."""

    def of_all_kinds(whole: Column) -> Column:
        return concat(
            *(
                _find_recognizer_spans(whole, recognizer, min_score)
                for recognizer in recognizers
            )
        )

    return bind_once(text_or_empty(text), of_all_kinds)


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column | str, spans: Column) -> Column:
    """The text with ``<KIND>`` in place of each span. Spans that overlap are masked as one, of the first one's kind."""

    def masked(characters: Column, in_order: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def between(reached: Column) -> Column:
            def up_to_mask(span: Column, n: Column) -> Column:
                mask = concat(lit("<"), upper(span.kind), lit(">"))
                return when(
                    span.start >= reached[n],
                    concat(stretch(reached[n], span.start), mask),
                )

            tail = stretch(element_at(reached, -1), size(characters))
            return concat(array_join(transform(in_order, up_to_mask), ""), tail)

        return bind_once(_prefix_scan(in_order.getField("end"), greatest), between)

    whole = text_or_empty(text)
    by_start = array_sort(spans, lambda a, b: a.start - b.start)
    redacted = bind_once(
        split(whole, ""),
        lambda characters: bind_once(
            by_start, lambda in_order: masked(characters, in_order)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(whole)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    """The matches and the gaps around them make up the text, so their lengths add up to the positions."""

    def locate(matches: Column, gaps: Column) -> Column:
        def spans(ends: Column) -> Column:
            def span(match: Column, n: Column) -> Column:
                score = _score_match(recognizer, gaps[n], gaps[n + 1])
                found = struct(
                    lit(recognizer.kind),
                    ends[n + 1] - length(match),
                    ends[n + 1],
                    score,
                )
                return when(recognizer.confirm(match), found)

            return transform(matches, span).cast(_SPANS_TYPE)

        strides = transform(matches, lambda match, n: length(gaps[n]) + length(match))
        return bind_once(
            _prefix_scan(strides, lambda total, stride: total + stride), spans
        )

    def of_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind_once(
                split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
            ),
        )

    proposed = regexp_extract_all(text, lit(recognizer.pattern), 0)
    confirmed = when(text.contains(recognizer.needs), bind_once(proposed, of_matches))
    needed = 0.0 if recognizer.always_reported else min_score
    return coalesce(
        F.filter(confirmed, lambda span: span.score >= needed),
        F.array().cast(_SPANS_TYPE),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Context reaches ``CONTEXT_CHARACTERS`` to either side, and no further than the next match of the kind."""

    def adjusted(context: Column) -> Column:
        for_it, against_it = (
            context.rlike(rf"(?<!\p{{L}})({words})(?!\p{{L}})").cast("int")
            for words in (recognizer.supporting_words, _NON_PII_CONTEXT_PATTERN)
        )
        score = F.round(recognizer.score + CONTEXT_WEIGHT * (for_it - against_it), 2)
        return least(greatest(score, lit(0.0)), lit(1.0))

    width = lit(CONTEXT_CHARACTERS)
    return bind_once(
        lower(concat_ws(" ", right(before, width), left(after, width))), adjusted
    )


def _prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column], block: int = 256
) -> Column:
    """Zero, and then the running result after each of ``values``.

    Appending copies an array, so results are gathered in short blocks; else many spans would take quadratic time.
    """

    def extend(results: Column, value: Column) -> Column:
        return concat(results, F.array(combine(element_at(results, -1), value)))

    def scan(array: Column) -> Column:
        def add_block(results: Column, start: Column) -> Column:
            continued = aggregate(
                F.slice(array, start + 1, block), F.slice(results, -1, 1), extend
            )
            return concat(results, F.slice(continued, 2, block))

        return aggregate(
            sequence(lit(0), size(array), lit(block)), F.array(lit(0)), add_block
        )

    return bind_once(values, scan)
