"""Format-preserving pseudonymisation of PII, using only built-in Spark SQL functions.

A value that passes its format's validation is replaced by another valid value of the same length
and punctuation. The replacement is a keyed permutation: equal values map to the same pseudonym in
every document regardless of punctuation, distinct values never collide, and the key reverses the
mapping. No shuffle is required.

Only dates with a month name or a single-digit day or month can change length. They are restored to
the same date, but leading zeros may differ and an abbreviated month may be spelled out in full.

The key is embedded in the query plan, so treat plans and event logs as secrets too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.expressions import literal
from tickloom.llm.feistel import Feistel, Field, let


class Format(NamedTuple):
    """A PII type, its regex, and a builder for its pseudonym SQL (null for invalid values).

    The SQL can reference ``found`` (the matched text) and ``figures`` (its digits).
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Feistel], str]


def _interleave(segments: str, replacements: str) -> str:
    pairs = f"zip_with({segments}, {replacements}, (_gap, _filling) -> _gap || nvl(_filling, ''))"
    return f"array_join({pairs}, '')"


def _replace_digits(new_digits: str) -> str:
    """Build SQL that substitutes ``new_digits`` for the digits of the match, propagating null."""
    replaced = _interleave("split(found, '[0-9]')", "split(_new, '')")
    return let(f"nvl2(_new, {replaced}, NULL)", _new=new_digits)


def _with_luhn_digit(body: str) -> str:
    weighted = (
        "int(IF(_at % 2 = 0, translate(_digit, '123456789', '246813579'), _digit))"
    )
    terms = f"transform(split(reverse(_body), ''), (_digit, _at) -> {weighted})"
    return let(
        f"_body || pmod(aggregate({terms}, 0, (_sum, _term) -> _sum - _term), 10)",
        _body=body,
    )


def _encrypt_card(cipher: Feistel) -> str:
    """Encrypt a card number, keeping the leading network digit and recomputing the check digit."""
    is_valid = "left(figures, 1) BETWEEN '2' AND '6' AND luhn_check(figures)"
    network = "left(figures, 1)"
    account = "substr(figures, 2, length(figures) - 2)"
    body = f"{network} || " + cipher.permute_numeral(
        account, 10, f"'card' || {network}"
    )
    return _replace_digits(f"IF({is_valid}, {_with_luhn_digit(body)}, NULL)")


def _iban_remainder(iban: str) -> str:
    step = "(_rest * IF(_char <= '9', 10, 100) + int(conv(_char, 36, 10))) % 97"
    rotated = "split(replace(substr(_iban, 5) || left(_iban, 4), ' ', ''), '')"
    return let(f"aggregate({rotated}, 0, (_rest, _char) -> {step})", _iban=iban)


def _encrypt_iban(cipher: Feistel) -> str:
    """Encrypt up to 18 trailing IBAN digits, keeping letters and recomputing the check digits."""
    checksum_ok = (
        f"left(figures, 2) BETWEEN '02' AND '98' AND {_iban_remainder('found')} = 1"
    )
    account = cipher.permute_numeral(
        "right(substr(figures, 3), 18)", 10, "'iban' || left(found, 2)"
    )
    zeroed_iban = _replace_digits(
        f"'00' || substr(figures, 3, length(figures) - 20) || {account}"
    )
    check_digits = f"lpad(98 - {_iban_remainder('_blank')}, 2, '0')"
    encrypted = let(
        f"overlay(_blank PLACING {check_digits} FROM 3)", _blank=zeroed_iban
    )
    return f"IF(length(figures) > 6 AND {checksum_ok}, {encrypted}, NULL)"


def _encrypt_north_american_phone(cipher: Feistel) -> str:
    """Encrypt a NANP number. Area or exchange codes below 200 require ``+1`` or parentheses."""
    area, exchange = (f"bigint(substr(figures, {start}, 3))" for start in (-10, -7))
    fields = [
        *(
            Field(code, f"IF({code} < 200, 0, 200)", f"IF({code} < 200, 200, 800)")
            for code in (area, exchange)
        ),
        Field("right(figures, 4)", 0, 10_000),
    ]
    is_valid = f"least({area}, {exchange}) >= 200 OR found RLIKE '[+(]'"
    permuted = cipher.permute_fields(fields, "%03d%03d%04d", "'phone'")
    return _replace_digits(
        f"IF({is_valid}, left(figures, length(figures) - 10) || {permuted}, NULL)"
    )


def _encrypt_international_phone(cipher: Feistel) -> str:
    """Encrypt a phone number, keeping the first three digits, which contain the country code."""
    suffix = cipher.permute_numeral(
        "substr(figures, 4)", 10, "'phone' || left(figures, 3)"
    )
    return _replace_digits(f"left(figures, 3) || {suffix}")


def _encrypt_ssn(cipher: Feistel) -> str:
    """Encrypt an SSN. The area must be 1-899 excluding 666, and the group and serial nonzero."""
    area, group, serial = (f"int(split_part(found, '-', {part}))" for part in (1, 2, 3))
    is_valid = (
        f"{area} BETWEEN 1 AND 899 AND {area} <> 666 AND {group} > 0 AND {serial} > 0"
    )
    # Map area 899 to the unused 666 so that the permutation's domain is contiguous.
    fields = [
        Field(f"IF({area} = 899, 666, {area})", 1, 898),
        Field(group, 1, 99),
        Field(serial, 1, 9999),
    ]
    permuted = cipher.permute_fields(fields, "%03d-%02d-%04d", "'ssn'")
    return f"IF({is_valid}, regexp_replace({permuted}, '^666', '899'), NULL)"


def _encrypt_ipv4(cipher: Feistel) -> str:
    """Encrypt an IPv4 address, preserving each octet's digit count (0-9, 10-99 or 100-255)."""
    lower_bounds = "array(0, 10, 100)"
    range_sizes = "array(10, 90, 156)"
    fields = [
        Field(
            octet,
            f"{lower_bounds}[length({octet}) - 1]",
            f"{range_sizes}[length({octet}) - 1]",
        )
        for octet in (f"_octets[{index}]" for index in range(4))
    ]
    is_valid = (
        "forall(_octets, _octet -> int(_octet) <= 255 AND string(int(_octet)) = _octet)"
    )
    permuted = cipher.permute_fields(
        fields, "%d.%d.%d.%d", "'ip' || regexp_replace(found, '[0-9]', '9')"
    )
    return let(f"IF({is_valid}, {permuted}, NULL)", _octets="split(found, '[.]')")


def _encrypt_email(cipher: Feistel) -> str:
    """Encrypt each a-z or digit run in the local part, tweaked by its prefix. Keep the domain."""
    base_26 = (digits + ascii_lowercase)[:26]
    prefix = "left(_name, length(_done))" if cipher.inverse else "_done"
    tweak = f"'email' || lower(_domain) || '@' || {prefix}"
    letters = cipher.permute_numeral(
        f"translate(_run, '{ascii_lowercase}', '{base_26}')", 26, tweak
    )
    permuted_run = (
        f"CASE WHEN _run RLIKE '[a-z]' THEN translate({letters}, '{base_26}', '{ascii_lowercase}')"
        f" WHEN _run RLIKE '[0-9]' THEN {cipher.permute_numeral('_run', 10, tweak)} ELSE _run END"
    )
    runs = "regexp_extract_all(_name, '[a-z]{1,12}|[0-9]{1,18}|.', 0)"
    permuted = f"aggregate({runs}, '', (_done, _run) -> _done || {permuted_run})"
    restore_case = (
        "(_new, _old) -> nvl(IF(_old BETWEEN 'A' AND 'Z', upper(_new), _new), _old)"
    )
    return let(
        f"array_join(zip_with(split({permuted}, ''), split(found, ''), {restore_case}), '')",
        _name=f"translate(split_part(found, '@', 1), '{ascii_uppercase}', '{ascii_lowercase}')",
        _domain="split_part(found, '@', 2)",
    )


def _with_digit_boundaries(pattern: str, separator: str) -> str:
    """Reject matches joined to more digits by ``separator``, as in a longer serial number."""
    return rf"(?<![0-9]{separator}){pattern}(?![0-9A-Za-z]|{separator}[0-9])"


_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
# Maps each date format code to its regex and the SQL that renders it from ``_date``.
_DATE_CODES = {
    "yyyy": ("(?:19|20)[0-9]{2}", "string(year(_date))"),
    "MMMM": (
        "|".join(_MONTHS),
        f"elt(month(_date), {', '.join(map(literal, _MONTHS))})",
    ),
    "MMM": ("|".join(_SHORT_MONTHS), "monthname(_date)"),
    "MM": ("[0-9]{2}", "lpad(month(_date), 2, '0')"),
    "M": ("[0-9]{1,2}", "string(month(_date))"),
    "dd": ("[0-9]{2}", "lpad(day(_date), 2, '0')"),
    "d": ("[0-9]{1,2}", "string(day(_date))"),
    "th": (
        "st|nd|rd|th",
        "nvl(get(array('st', 'nd', 'rd'), day(_date) % 30 % 20 - 1), 'th')",
    ),
}


def _date_parts(fmt: str) -> list[tuple[str, str]]:
    parts = re.findall(f"{'|'.join(_DATE_CODES)}|.", fmt)
    return [_DATE_CODES.get(part, (re.escape(part), literal(part))) for part in parts]


def _date_pattern(fmt: str) -> str:
    regex = "".join(f"(?:{pattern})" for pattern, _ in _date_parts(fmt))
    if separator := re.search("[./-]", fmt):
        regex = f"(?<![0-9][{separator[0]}]){regex}(?![{separator[0]}][0-9])"
    return f"{regex}(?![0-9])"


def _days_since_1900(fmt: str) -> str:
    """Build SQL that converts the date parts in ``_fields`` to days since 1900, null if invalid."""
    order = sorted("yMd", key=fmt.index)
    year, month, day = (f"_fields[{order.index(code)}]" for code in "yMd")
    month_from_name = f"find_in_set(left({month}, 3), '{','.join(_SHORT_MONTHS)}')"
    date_args = (
        f"int({year}), nvl(try_cast({month} AS INT), {month_from_name}), int({day})"
    )
    return f"datediff(try_make_timestamp_ntz({date_args}, 0, 0, 0), DATE '1900-01-01')"


def date_format(*formats: str) -> Format:
    """Create a ``Format`` for dates in 1900-2099, such as ``dd/MM/yyyy`` or ``MMMM dth, yyyy``.

    Each date is parsed and rendered with the first matching format. A trailing time is unchanged.
    """
    patterns = [_date_pattern(fmt) for fmt in formats]

    def case_by_format(build_expr: Callable[[str], str]) -> str:
        cases = (
            f"WHEN found RLIKE {literal(f'^{pattern}$')} THEN {build_expr(fmt)}"
            for fmt, pattern in zip(formats, patterns)
        )
        return f"CASE {' '.join(cases)} END"

    def render_date(fmt: str) -> str:
        return f"concat({', '.join(expr for _, expr in _date_parts(fmt))})"

    def encrypt_date(cipher: Feistel) -> str:
        # The years 1900-2099 span 73,049 days (17 * 4297).
        permuted = f"date_add(DATE '1900-01-01', int({cipher.permute('_day', 17, 4297, "'date'")}))"
        return let(
            f"IF(_day BETWEEN 0 AND 73048, {let(case_by_format(render_date), _date=permuted)}, NULL)",
            _fields="regexp_extract_all(found, '[0-9]+|[A-Z][a-z]+', 0)",
            _day=case_by_format(_days_since_1900),
        )

    return Format("date", f"(?=[0-9A-Z])(?:{'|'.join(patterns)})", encrypt_date)


# Patterns match on structure only, so a pseudonym matches at the same position as the original.
FORMATS = (
    Format(
        "email",
        r"[0-9A-Za-z][\p{L}0-9._%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+[.]){1,8}[A-Za-z]{2,24}",
        _encrypt_email,
    ),
    Format(
        "iban",
        _with_digit_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?:(?: [0-9]|[0-9A-Z])[0-9A-Z]{0,2})?",
            "-",
        ),
        _encrypt_iban,
    ),
    Format(
        "card",
        _with_digit_boundaries(
            "(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})",
            "[.-]",
        ),
        _encrypt_card,
    ),
    Format(
        "phone",
        _with_digit_boundaries(
            r"(?:(?:[+]1[ .-]?|1[ .-])?(?:[(][0-9]{3}[)] ?|[0-9]{3}[ .-])"
            r"[0-9]{3}[ .-][0-9]{4}|[+]1[0-9]{10})",
            "[.-]",
        ),
        _encrypt_north_american_phone,
    ),
    Format(
        "phone",
        "[+][2-9](?:[ .-]?[0-9]){7,14}(?![0-9A-Za-z])",
        _encrypt_international_phone,
    ),
    Format(
        "ssn", _with_digit_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}", "-"), _encrypt_ssn
    ),
    Format(
        "ip",
        _with_digit_boundaries("[0-9]{1,3}(?:[.][0-9]{1,3}){3}", "[.]"),
        _encrypt_ipv4,
    ),
    date_format(
        *(
            "yyyy-MM-dd",
            "yyyy/MM/dd",
            "dd.MM.yyyy",
            "d.M.yyyy",
            "MM/dd/yyyy",
            "M/d/yyyy",
        ),
        *("d MMMM yyyy", "dth MMMM yyyy", "d MMM yyyy", "dd-MMM-yyyy"),
        *("MMMM d, yyyy", "MMMM dth, yyyy", "MMM d, yyyy"),
    ),
)


def _rewrite(docs: DataFrame, cipher: Feistel, formats: Sequence[Format]) -> DataFrame:
    pii_regex = literal(
        f"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in formats)})"
    )
    cases = " ".join(
        f"WHEN found RLIKE {literal(f'^(?:{fmt.pattern})$')}"
        f" THEN ({literal(fmt.kind)} AS kind, {fmt.pseudonym(cipher)} AS value)"
        for fmt in formats
    )
    replacement = let(
        f"CASE {cases} END", figures="regexp_replace(found, '[^0-9]', '')"
    )
    substitutions = (
        "zip_with(replacements.value, matches, (value, found) -> nvl(value, found))"
    )
    matches = (
        f"IF(text RLIKE '[0-9@]', regexp_extract_all(text, {pii_regex}, 0), array())"
    )
    # explode() stops the optimiser from inlining the regex search into every use of its result.
    matches_df = docs.selectExpr("doc_id", "string(text) AS text").selectExpr(
        "*", f"explode(array({matches})) AS matches"
    )
    replacements_df = matches_df.selectExpr(
        "*", f"transform(matches, found -> {replacement}) AS replacements"
    )
    rewritten = _interleave(f"split(text, {pii_regex})", substitutions)
    return replacements_df.selectExpr(
        "doc_id",
        f"IF(size(matches) > 0, {rewritten}, text) AS text",
        "filter(replacements, replacement -> replacement.value IS NOT NULL) AS replacements",
    ).selectExpr("doc_id", "text", "size(replacements) AS n_replaced", "replacements")


def pseudonymise(
    docs: DataFrame, key: bytes, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Replace PII in each document with keyed pseudonyms.

    Returns ``doc_id``, the rewritten ``text``, ``n_replaced`` and ``replacements`` (kind, value).
    Invalid values and all other characters are unchanged, and null text stays null.
    """
    return _rewrite(docs, Feistel(key), formats)


def restore(
    docs: DataFrame, key: bytes, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _rewrite(docs, Feistel(key, inverse=True), formats)
