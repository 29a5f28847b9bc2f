"""Column expressions that repair, clean and canonicalise change payloads.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything outside printable ASCII (U+0020 to U+007E). Non-ASCII letters go too.
NON_PRINTABLE = r"[^\x20-\x7E]"
# Control characters only (C0, DEL and C1), for payloads whose non-ASCII text must stay.
CONTROL = r"[\x00-\x1F\x7F-\x9F]"

# First-pass rewrites, applied literally and in this order after bare keys get
# their opening quote. The first two quote the remaining keys; the rest double
# backslashes and escape quote sequences.
REPAIR_REWRITES: tuple[tuple[str, str], ...] = (
    (r'", ', r'", "'),
    (r': "', r'": "'),
    (r'\\"', r'\\\\"'),
    (r'" , "', r'\\" \\, \\"'),
    (r'","', r'\\"\\,\\"'),
    (r'"\"', r'\\"\\\"'),
    (r'"\\"', r'\\"\\\\"'),
)


def _lit(value: str) -> Column:
    return F.lit(value)


def strip_non_printable(col: Column, keep_unicode: bool = False) -> Column:
    """Remove every character outside U+0020..U+007E, or only control characters
    when ``keep_unicode`` is set."""
    return F.regexp_replace(col, CONTROL if keep_unicode else NON_PRINTABLE, "")


def replace_all(col: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements in order; an empty search changes nothing."""
    out = col
    for src, tgt in pairs:
        if src:
            out = F.replace(out, _lit(src), _lit(tgt))
    return out


def repair_payload(col: Column, keep_unicode: bool = False) -> Column:
    """First-pass repair: strip non-printables, quote bare keys, rewrite quotes and backslashes.

    ``{NAME: "Ann", CITY: "Oslo"}`` becomes ``{"NAME": "Ann", "CITY": "Oslo"}``;
    compact valid JSON is corrupted on purpose, so that the second pass takes it.
    """
    stripped = strip_non_printable(col, keep_unicode)
    opened = F.regexp_replace(stripped, r"^\{", '{"')
    return replace_all(opened, REPAIR_REWRITES)


def clean_payload(col: Column, keep_unicode: bool = False) -> Column:
    """Second-pass cleaning: strip non-printables and doubled backslashes; keys untouched."""
    stripped = strip_non_printable(col, keep_unicode)
    return replace_all(stripped, [(r"\\", ""), (r' " ', r' \" ')])


def apply_replacements(col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply an object's configured ``(src, tgt)`` rules, already in their configured order."""
    return replace_all(col, rules)


# Closes the wrapping array in canonical_json; an input would have to end its
# own array and repeat this exact element to pass for valid.
_END = ',"~end~"]'

# Spark's JSON parser keeps plain numbers of up to 38 digits exactly. Numbers with an exponent, or
# longer ones, pass it as strings that begin with this private-use character.
_MARK = "\ue000"
_MAY_BE_INEXACT = r"[0-9][eE][+-]?[0-9]|[0-9.]{35}"
_STRING_OR_REST = r"""(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"?|[^"]++"""
_INEXACT_NUMBER = (
    r"(?<![0-9A-Za-z.+-])(-?(?:(?=[0-9.]{35})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?![eE])"
    r"|(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+[eE][+-]?[0-9]++))(?![0-9A-Za-z.+-]|\s*:)"
)
# Numbers of more digits before or after the point keep an exponent.
_MOST_ZEROS = 1000


def plain_decimal(number: Column) -> Column:
    """A JSON number in its shortest form without exponent, computed on its digits.

    ``1e2`` becomes ``100`` and ``-0.50`` becomes ``-0.5``. Where that would take over 1000 digits
    before or after the point, the form is whole digits and an exponent, such as ``1e5000``.
    """
    unsigned = F.lower(F.ltrim(number, _lit("-")))
    mantissa, power = F.split_part(unsigned, _lit("e"), _lit(1)), F.split_part(unsigned, _lit("e"), _lit(2))
    exponent = F.when(power == "", _lit("0")).otherwise(power).try_cast("decimal(38,0)")
    whole, fraction = F.split_part(mantissa, _lit("."), _lit(1)), F.split_part(mantissa, _lit("."), _lit(2))
    written = F.ltrim(F.concat(whole, fraction), _lit("0"))
    digits = F.rtrim(written, _lit("0"))
    # The value is 0.digits times ten to this power.
    point = exponent - F.length(fraction) + F.length(written)
    near = F.greatest(F.least(point, _lit(_MOST_ZEROS + 1)), _lit(-_MOST_ZEROS - 1)).cast("int")
    size = F.length(digits)
    form = (
        F.when(digits == "", _lit("0"))
        .when(F.abs(near) > _MOST_ZEROS, F.concat(digits, _lit("e"), (point - size).cast("string")))
        .when(near >= size, F.rpad(digits, near, "0"))
        .when(near > 0, F.concat(F.left(digits, near), _lit("."), F.substring(digits, near + 1, size)))
        .otherwise(F.concat(_lit("0."), F.repeat(_lit("0"), -near), digits))
    )
    return F.when(number.startswith("-") & (digits != ""), F.concat(_lit("-"), form)).otherwise(form)


def _marked(text: Column) -> Column:
    parts = F.regexp_extract_all(text, _lit(_STRING_OR_REST), _lit(0))
    marked = F.transform(parts, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, _INEXACT_NUMBER, f'"{_MARK}$1"')))
    return F.array_join(marked, "")


def _unmarked(text: Column) -> Column:
    def number(part: Column, place: Column) -> Column:
        digits = F.substring_index(part, '"', 1)
        return F.when(place == 0, part).otherwise(F.concat(plain_decimal(digits), F.substring(part, F.length(digits) + 2, F.length(part))))

    return F.array_join(F.transform(F.split(text, f'"{_MARK}'), number), "")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), _lit(0))


def _parsed(text: Column) -> Column:
    wrapped = F.try_parse_json(F.concat(_lit("["), text, _lit(_END)))
    value = F.to_json(F.try_variant_get(wrapped, "$[0]", "variant"))
    return F.when(F.to_json(wrapped) == F.concat(_lit("["), value, _lit(_END)), value)


def canonical_json(col: Column) -> Column:
    """Canonical form of a JSON text, or NULL when it is not exactly one JSON value.

    Keys are sorted at every depth, white space outside strings is dropped, numbers take their
    shortest decimal form (see ``plain_decimal``) and a repeated key makes the text invalid.
    Spark's parser ignores text after the first complete value, so the text is parsed once inside
    an array with a closing marker element: it is valid only when that array serializes back
    to exactly ``[value,"~end~"]``, which rejects trailing junk, extra values and
    unbalanced brackets.
    """
    def marked(text: Column) -> Column:
        return F.when(text.rlike(_MAY_BE_INEXACT) & ~F.contains(text, _lit(_MARK)), _marked(text)).otherwise(text)

    def unmarked(text: Column) -> Column:
        return F.when(F.contains(text, _lit(f'"{_MARK}')), _unmarked(text)).otherwise(text)

    return _once(_parsed(_once(col, marked)), unmarked)
