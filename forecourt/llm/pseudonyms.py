"""Format-preserving pseudonymisation of PII in pure Spark SQL.

A value that matches the pattern for a card number, IBAN, social security number, date, IPv4
address, phone number or email address, and passes that format's validation, is encoded as a list
of mixed-radix symbols. A keyed Feistel network permutes these lists, and the result is rendered in
the original format with recomputed check digits. Pseudonyms are therefore valid and preserve
length. The mapping is deterministic across documents, collision-free, and reversible with the key.

The key is embedded in the query as a literal, so treat query plans and event logs as secret too.
Formats with small domains, such as dates, can be enumerated by anyone who can pseudonymise values
of their choice (a chosen-plaintext attack).
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import let, sql_string_literal

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Generates SQL that encrypts or decrypts lists of symbols with a key."""

    key: str
    backwards: bool = False

    def permuted(self, symbols: str, radices: str, tweak: str) -> str:
        """Build the permutation SQL. Each round adds a keyed hash of one half to the other half."""
        key_digest = hashlib.sha256(self.key.encode()).hexdigest()
        rounds = (
            f"sequence({FEISTEL_ROUNDS}, 1)"
            if self.backwards
            else f"sequence(1, {FEISTEL_ROUNDS})"
        )
        other_half = (
            "array_join(filter(state, (symbol, at) -> (at + turn) % 2 = 1), ',')"
        )
        shift = "bigint(conv(left(sha2(concat(message, ':', at), 256), 15), 16, 10))"
        shifted_symbol = (
            f"int(pmod(symbol {'-' if self.backwards else '+'} {shift}, bases[at]))"
        )
        round_sql = let(
            f"transform(state, (symbol, at) -> if((at + turn) % 2 = 1, symbol, {shifted_symbol}))",
            message=f"concat_ws(':', '{key_digest}', domain, turn, {other_half})",
        )
        return let(
            f"aggregate({rounds}, cast({symbols} AS array<int>), (state, turn) -> {round_sql})",
            bases=radices,
            domain=f"concat({tweak}, '/', array_join(bases, ','))",
        )

    def digits(self, digits: str, tweak: str) -> str:
        """Build SQL that applies `permuted` to a string of decimal digits."""
        permuted = self.permuted(
            "split(plain, '')", "array_repeat(10, length(plain))", tweak
        )
        return let(f"array_join({permuted}, '')", plain=digits)


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _replace_digits(template: str, digits: str) -> str:
    """Build SQL that replaces the digits in `template` with `digits`, in order."""
    return let(
        "array_join(zip_with(gaps, fill, (gap, digit) -> concat_ws('', gap, digit)), '')",
        gaps=f"split({template}, '[0-9]')",
        fill=f"split({digits}, '')",
    )


def _luhn_remainder(digits: str) -> str:
    weighted_digits = f"""transform(split(reverse({digits}), ''), (digit, at) ->
        if(at % 2 = 0, int(digit), 2 * int(digit) - if(digit >= '5', 9, 0)))"""
    return f"aggregate({weighted_digits}, 0, (total, term) -> (total + term) % 10)"


def _permute_card(cipher: FeistelCipher) -> str:
    """Build SQL to permute a card number, preserving the first digit (the card network)."""
    account = cipher.digits(
        "substr(number, 2, length(number) - 2)", "'card' || left(number, 1)"
    )
    return let(
        _replace_digits(
            "value", f"""body || (10 - {_luhn_remainder("body || '0'")}) % 10"""
        ),
        number=_extract_digits("value"),
        body=f"left(number, 1) || {account}",
    )


def _iban_remainder(prefix: str, account: str) -> str:
    return f"""aggregate(split(replace({account}, ' ') || {prefix}, ''), 0, (rest, sign) ->
        (rest * if(sign <= '9', 10, 100) + int(conv(sign, 36, 10))) % 97)"""


def _permute_iban(cipher: FeistelCipher) -> str:
    """Build SQL to permute an IBAN, preserving the country code and bank code letters."""
    check_digits = f"""98 - {_iban_remainder("left(value, 2) || '00'", "account")}"""
    digits = cipher.digits(
        _extract_digits("substr(value, 5)"), "'iban' || left(value, 2)"
    )
    return let(
        f"left(value, 2) || lpad({check_digits}, 2, '0') || account",
        account=_replace_digits("substr(value, 5)", digits),
    )


def _permute_ssn(cipher: FeistelCipher) -> str:
    """Build SQL to permute an SSN, keeping fields non-zero and the area below 900 and not 666."""
    return let(
        "format_string('%03d-%02d-%04d', new[0] + if(new[0] < 665, 1, 2), new[1] + 1, new[2] + 1)",
        old="cast(split(value, '-') AS array<int>)",
        new=cipher.permuted(
            "array(old[0] - if(old[0] < 666, 1, 2), old[1] - 1, old[2] - 1)",
            "array(898, 99, 9999)",
            "'ssn'",
        ),
    )


_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_DAY_BEFORE_MONTH = r"(?:1[3-9]|[23]\d)/\d\d/\d{4}"
# Maps regex patterns to date formats. The first matching pattern takes precedence.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    _DAY_BEFORE_MONTH: "dd/MM/yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    rf"\d\d {_MONTH} \d{{4}}": "dd MMM yyyy",
    rf"{_MONTH} \d\d, \d{{4}}": "MMM dd, yyyy",
}


def _matches_pattern(pattern: str) -> str:
    return f"value RLIKE {sql_string_literal(f'^(?:{pattern})$')}"


def _date_format_case_sql(build_sql: Callable[[str], str]) -> str:
    cases = (
        f"WHEN {_matches_pattern(pattern)} THEN {build_sql(fmt)}"
        for pattern, fmt in _DATE_FORMATS.items()
    )
    return f"CASE {' '.join(cases)} END"


_PARSED_DATE_SQL = _date_format_case_sql(lambda fmt: f"try_to_date(value, '{fmt}')")


def _permute_date(cipher: FeistelCipher) -> str:
    """Build SQL to permute a date within its century (92 x 397 days, or 75 x 487 from 2000).

    A slash-separated date is only recognised as day-first if its day is above 12. Such dates use
    cycle walking: they are permuted until the day is above 12 again, which is also reversible
    (Black and Rogaway, 2002).
    """
    permuted_date = let(
        "date_add(century, new[0] * grid[1] + new[1])",
        century="make_date(year(day) div 100 * 100, 1, 1)",
        grid="if(year(day) < 2000, array(92, 397), array(75, 487))",
        nth="datediff(day, century)",
        new=cipher.permuted("array(nth div grid[1], nth % grid[1])", "grid", "'date'"),
    )
    # Each attempt succeeds with probability about 3/5, so the chance of 100 failing is below 10^-40.
    attempts = f"sequence(1, if({_matches_pattern(_DAY_BEFORE_MONTH)}, 100, 1))"
    return let(
        _date_format_case_sql(lambda fmt: f"date_format(moved, '{fmt}')"),
        moved=f"""aggregate({attempts}, {_PARSED_DATE_SQL},
            (day, attempt) -> if(attempt > 1 AND dayofmonth(day) > 12, day, {permuted_date}))""",
    )


def _permute_ipv4(cipher: FeistelCipher) -> str:
    """Build SQL to permute an IPv4 address, preserving the number of digits in each octet."""
    return let(
        "array_join(zip_with(new, least, (step, base) -> base + step), '.')",
        octets="split(value, '[.]')",
        least="transform(octets, octet -> element_at(array(0, 10, 100), length(octet)))",
        new=cipher.permuted(
            "zip_with(octets, least, (octet, base) -> int(octet) - base)",
            "transform(octets, octet -> element_at(array(10, 90, 156), length(octet)))",
            "'ipv4'",
        ),
    )


def _permute_phone(cipher: FeistelCipher) -> str:
    """Build SQL to permute a phone number, except its first digit (world zone or trunk prefix)."""
    permuted_digits = cipher.digits("substr(number, 2)", "'phone' || left(number, 1)")
    return let(
        _replace_digits("value", f"left(number, 1) || {permuted_digits}"),
        number=_extract_digits("value"),
    )


# Email characters are substituted within their own alphabet. Other characters are unchanged.
_LATIN = "abcdefghijklmnopqrstuvwxyz"
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = ("0123456789", _LATIN, _LATIN.upper(), _ACCENTED, _ACCENTED.upper())


def _permute_email(cipher: FeistelCipher) -> str:
    """Build SQL to permute an email address, preserving punctuation, case and top-level domain."""
    matching_alphabets = (
        f"filter(array{_ALPHABETS}, alphabet -> contains(alphabet, sign))"
    )
    return let(
        "array_join(zip_with(alphabets, new, (own, at) -> substr(own, at + 1, 1)), '') || ending",
        ending="substring_index(value, '.', -1)",
        signs="split(left(value, length(value) - length(ending)), '')",
        alphabets=f"transform(signs, sign -> coalesce(get({matching_alphabets}, 0), sign))",
        new=cipher.permuted(
            "zip_with(alphabets, signs, (own, sign) -> instr(own, sign) - 1)",
            "transform(alphabets, own -> length(own))",
            "'email'",
        ),
    )


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: its regex pattern, SQL that validates a `value`, and SQL that permutes it.

    A pseudonym matches the same pattern as the original, so it is detected at the same position.
    """

    shape: str
    is_valid: str
    pseudonym: Callable[[FeistelCipher], str]


_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![.%+-])[\pL\pN._%+-]{1,64}+@(?:[\pL\pN-]{1,63}+\.){1,16}\pL{2,24}",
        "true",
        _permute_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,2}(?: \d{4}){1,6}(?: \d{1,3})?)",
        f"""substr(value, 3, 2) BETWEEN '02' AND '98' AND length({_extract_digits("value")}) > 5
            AND {_iban_remainder("left(value, 4)", "substr(value, 5)")} = 1""",
        _permute_iban,
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        f"{_luhn_remainder(_extract_digits('value'))} = 0",
        _permute_card,
    ),
    "ssn": PiiFormat(
        r"\d{3}-\d\d-\d{4}", "value NOT RLIKE '^(000|666|9)|-00-|-0000'", _permute_ssn
    ),
    "date": PiiFormat(
        "|".join(_DATE_FORMATS),
        f"year({_PARSED_DATE_SQL}) div 100 IN (19, 20)",
        _permute_date,
    ),
    "ipv4": PiiFormat(
        r"\d{1,3}(?:\.\d{1,3}){3}",
        "value RLIKE " + sql_string_literal(rf"^{_OCTET}(\.{_OCTET})+$"),
        _permute_ipv4,
    ),
    "phone": PiiFormat(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}(?:[ -]\d{1,8}){1,5}|\+\d{8,15}",
        f"length({_extract_digits('value')}) IN {tuple(range(8, 16))}",
        _permute_phone,
    ),
}


def pseudonymise_text(
    key: str, kinds: Sequence[str] = tuple(PII_FORMATS), backwards: bool = False
) -> Column:
    """Pseudonymise the `text` column, returning a struct of `text`, `n_values` and `kinds`."""
    if not key or not kinds:
        raise ValueError("Pseudonyms need a key and at least one kind of value.")
    cipher = FeistelCipher(key, backwards)
    formats = {kind: PII_FORMATS[kind] for kind in kinds}
    patterns = "|".join(pii_format.shape for pii_format in formats.values())
    # Don't match inside a longer word or decimal number, but allow a time to follow a date.
    candidate_regex = sql_string_literal(
        rf"(?<![\pL\pN_])(?<!\d\.)(?:{patterns})(?:(?=T\d\d:)|(?![\pL\pN_]|\.\d))"
    )
    kind_cases = " ".join(
        f"WHEN {_matches_pattern(pii_format.shape)} THEN if({pii_format.is_valid}, '{name}', NULL)"
        for name, pii_format in formats.items()
    )
    pseudonym_cases = " ".join(
        f"WHEN '{name}' THEN {pii_format.pseudonym(cipher)}"
        for name, pii_format in formats.items()
    )
    rewritten_text = f"""array_join(zip_with(
        split(text, {candidate_regex}),
        zip_with(candidates, kinds, (value, kind) -> CASE kind {pseudonym_cases} ELSE value END),
        (before, replacement) -> concat_ws('', before, replacement)), '')"""
    result = let(
        f"""named_struct('text', if(size(found) = 0, text, {rewritten_text}),
            'n_values', size(found), 'kinds', array_sort(array_distinct(found)))""",
        candidates=f"if(text RLIKE '[0-9@]', regexp_extract_all(text, {candidate_regex}, 0), array())",
        kinds=f"transform(candidates, value -> CASE {kind_cases} END)",
        found="filter(kinds, kind -> kind IS NOT NULL)",
    )
    return F.expr(result)


def _with_rewritten_text(documents: DataFrame, result: Column) -> DataFrame:
    base_df = documents.drop("n_pseudonyms", "pseudonym_kinds")
    return base_df.withColumn("text", result).withColumns(
        {
            "text": F.col("text.text"),
            "n_pseudonyms": F.col("text.n_values").cast("long"),
            "pseudonym_kinds": F.col("text.kinds"),
        }
    )


def pseudonymise_documents(
    documents: DataFrame, key: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Pseudonymise PII in `text`, adding `n_pseudonyms` and a sorted `pseudonym_kinds` array.

    No shuffle is required. Values that fail validation, such as a wrong Luhn check digit or
    30 February, are left unchanged, as are null and empty texts. Each input row, including
    duplicates, produces one output row with its other columns unchanged. Existing `n_pseudonyms`
    and `pseudonym_kinds` columns are overwritten.
    """
    return _with_rewritten_text(documents, pseudonymise_text(key, kinds))


def restore_documents(
    documents: DataFrame, key: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Reverse `pseudonymise_documents` exactly, given the same `key` and `kinds`."""
    return _with_rewritten_text(
        documents, pseudonymise_text(key, kinds, backwards=True)
    )
