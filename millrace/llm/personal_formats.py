"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each format function takes the matched text and a :class:`Cipher`. It returns a valid value with the same length and
layout, or None if the match fails validation. Values are normalized before being permuted, so a card number maps to
the same digits with or without spaces.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from math import prod
from string import ascii_lowercase, digits
from typing import NamedTuple

from millrace.llm.feistel import FeistelPermutation

DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
DATE_LAYOUTS = {
    "-": ("year", "month", "day"),
    ".": ("day", "month", "year"),
    "/": ("month", "day", "year"),
}
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# One- and two-digit country calling codes; all others have three digits.
CALLING_CODE = re.compile(
    r"1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]|..."
)
NORTH_AMERICAN_NUMBER = re.compile(r"[2-9]\d\d[2-9]\d{6}")
SOCIAL_SECURITY_NUMBER = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")


class Cipher(NamedTuple):
    """A keyed, format-preserving cipher. ``step`` is 1 to pseudonymize and -1 to restore the original values."""

    key: bytes
    step: int = 1

    def exchange(
        self,
        tweak: str,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        is_valid: Callable[[list], object] = bool,
    ) -> list:
        """Map ``symbols`` to another sequence, with one symbol per alphabet, that satisfies ``is_valid``."""
        rank = 0
        for symbol, alphabet in zip(reversed(symbols), reversed(alphabets)):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        candidate_ranks = FeistelPermutation(
            self.key, tweak, prod(map(len, alphabets))
        ).followers(rank, self.step)
        return next(
            filter(
                is_valid,
                (
                    _rank_to_symbols(candidate, alphabets)
                    for candidate in candidate_ranks
                ),
            )
        )

    def exchange_digits(
        self,
        tweak: str,
        written: str,
        prefix_len: int,
        is_valid: Callable[[str], object],
    ) -> str | None:
        """Replace all but the first ``prefix_len`` digits of ``written``, or return None if they fail ``is_valid``."""
        number = _extract_digits(written)
        prefix = number[:prefix_len]
        suffix = number[prefix_len:]
        if not is_valid(suffix):
            return None
        new_suffix = self.exchange(
            tweak,
            suffix,
            [digits] * len(suffix),
            lambda symbols: is_valid("".join(symbols)),
        )
        return _replace_digits(written, [*prefix, *new_suffix])


def email(written: str, cipher: Cipher) -> str | None:
    """Pseudonymize ASCII letters and digits in the local part, preserving case, other characters and the domain."""
    local_part, domain = written.split("@")
    symbols = [symbol.lower() for symbol in re.findall("[A-Za-z0-9]", local_part)]
    if not symbols:
        return None
    alphabets = [digits if symbol.isdigit() else ascii_lowercase for symbol in symbols]
    new_symbols = iter(cipher.exchange(f"email {domain.lower()}", symbols, alphabets))
    new_local_part = re.sub(
        "[A-Za-z0-9]",
        lambda m: next(new_symbols).upper() if m[0].isupper() else next(new_symbols),
        local_part,
    )
    return f"{new_local_part}@{domain}"


def iban(written: str, cipher: Cipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code, any letters and a valid mod-97 checksum."""
    normalized = written.replace(" ", "")

    def has_valid_checksum(number: str) -> bool:
        account = _replace_digits(normalized, number)
        return (
            int("".join(str(int(symbol, 36)) for symbol in account[4:] + account[:4]))
            % 97
            == 1
        )

    has_min_length = len(normalized) >= 15 and len(_extract_digits(normalized)) >= 8
    return (
        cipher.exchange_digits(f"iban {normalized[:2]}", written, 0, has_valid_checksum)
        if has_min_length
        else None
    )


def card(written: str, cipher: Cipher) -> str | None:
    """Pseudonymize a card number, preserving the leading network digit and a valid Luhn checksum."""
    network = written[0]

    def has_valid_checksum(suffix: str) -> bool:
        reversed_digits = enumerate(map(int, reversed(network + suffix)))
        return (
            sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in reversed_digits
            )
            % 10
            == 0
        )

    return (
        cipher.exchange_digits(f"card {network}", written, 1, has_valid_checksum)
        if network in "23456"
        else None
    )


def phone(written: str, cipher: Cipher) -> str | None:
    """Pseudonymize a phone number, preserving the country code. Numbers without one are treated as North American.

    A value that violates the North American Numbering Plan (NANP) but is clearly formatted as a phone number may be
    a mistyped real number, so it is mapped to another number outside the plan.
    """
    number = _extract_digits(written)
    country_code = CALLING_CODE.match(number)[0] if written.startswith("+") else "1"
    if country_code != "1":
        return cipher.exchange_digits(
            f"phone {country_code}", written, len(country_code), str.isdigit
        )

    def matches_nanp(national_number: str) -> bool:
        return bool(NORTH_AMERICAN_NUMBER.fullmatch(national_number))

    is_nanp = matches_nanp(number[-10:])
    if not (is_nanp or written.startswith("+") or "(" in written):
        return None
    return cipher.exchange_digits(
        "phone 1",
        written,
        len(number) - 10,
        lambda candidate: matches_nanp(candidate) == is_nanp,
    )


def social_security(written: str, cipher: Cipher) -> str | None:
    return cipher.exchange_digits(
        "social security", written, 0, SOCIAL_SECURITY_NUMBER.fullmatch
    )


def ipv4(written: str, cipher: Cipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = written.split(".")
    alphabets = [OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if not all(int(octet) in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(
        map(str, cipher.exchange("ipv4", list(map(int, octets)), alphabets))
    )


def calendar_date(written: str, cipher: Cipher) -> str | None:
    """Map a valid date from 1900 to 2099 to another in that range. The mapping is independent of the date format."""
    separator = written.strip(digits)[0]
    layout = DATE_LAYOUTS[separator]
    try:
        ordinal = date(
            **dict(zip(layout, map(int, written.split(separator))))
        ).toordinal()
    except ValueError:
        return None
    if ordinal not in DAYS:
        return None
    new_date = date.fromordinal(*cipher.exchange("date", [ordinal], [DAYS]))
    return separator.join(f"{getattr(new_date, part):02}" for part in layout)


class PiiFormat(NamedTuple):
    pattern: str
    replace: Callable[[str, Cipher], str | None]


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so it does not match inside a longer word or dotted number."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?![A-Za-z0-9]|\.\d)"


FORMATS = {
    "email": PiiFormat(
        r"(?<![\wÀ-ɏ.%+-])[\wÀ-ɏ.%+-]{1,64}+@(?:[\wÀ-ɏ-]{1,63}+\.){1,8}[A-Za-z]{2,63}",
        email,
    ),
    "iban": PiiFormat(
        _with_number_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        iban,
    ),
    "card": PiiFormat(
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        card,
    ),
    "phone": PiiFormat(
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ -]?\d){7,14}"
        ),
        phone,
    ),
    "social_security": PiiFormat(
        _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), social_security
    ),
    "ipv4": PiiFormat(_with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), ipv4),
    "date": PiiFormat(
        _with_number_boundaries(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"),
        calendar_date,
    ),
}


def _rank_to_symbols(rank: int, alphabets: Sequence[Sequence]) -> list:
    symbols = []
    for alphabet in alphabets:
        rank, index = divmod(rank, len(alphabet))
        symbols.append(alphabet[index])
    return symbols


def _extract_digits(written: str) -> str:
    return re.sub(r"\D", "", written)


def _replace_digits(written: str, new_digits: Iterable[str]) -> str:
    digit_iter = iter(new_digits)
    return re.sub(r"\d", lambda _: next(digit_iter), written)
