"""PII formats: how each is detected, validated, encoded as mixed-radix digits and decoded.

Every valid value encodes to digits within its radices, and any such digits decode to a valid value
of the same format. Permuting the digit space therefore permutes the valid values.
"""

from abc import ABC, abstractmethod
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase
from string import digits as decimal_digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.feistel import bind

_YEAR = r"(?:19|20)\d\d"
_NOT_PROSE_LOOKAHEAD = "(?![a-z ]{5})"


class PiiFormat(ABC):
    """Base class for PII formats. ``pattern`` is a Java regex that matches candidate values.

    ``opening`` is a cheap lookahead that every value satisfies. Adjacent formats with the same
    lookahead share it, so few patterns are tried against ordinary words.
    """

    kind: str
    pattern: str
    opening = ""

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    @abstractmethod
    def digits(self, value: Column) -> Column: ...

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.digits(value)))

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Decode ``digits`` into a string formatted like ``value``."""


class NumericFormat(PiiFormat):
    """Base class for numbers and dates, which never start with a lowercase word."""

    opening = _NOT_PROSE_LOOKAHEAD


class Card(NumericFormat):
    """Payment card numbers that pass the Luhn check. Preserves the leading network digit."""

    kind = "card"
    pattern = r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"

    def is_valid(self, value):
        return _luhn_sum(_extract_digits(value)) % 10 == 0

    def digits(self, value):
        return F.slice(_extract_digits(value), 2, F.size(_extract_digits(value)) - 2)

    def write(self, value, digits):
        payload = F.concat(F.slice(_extract_digits(value), 1, 1), digits)
        check_digit = F.pmod(-_luhn_sum(F.array_append(payload, 0)), F.lit(10))
        return _replace_digits(value, F.array_append(payload, check_digit))


class Iban(NumericFormat):
    """IBANs that pass the mod-97 check. Preserves the country code and any letters."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: [A-Z0-9]{4}){1,6}(?: \d{1,3})?)"

    def is_valid(self, value):
        return _iban_remainder(value) == 1

    def digits(self, value):
        return _extract_digits(F.substr(value, F.lit(5)))

    def write(self, value, digits):
        country = F.left(value, F.lit(2))
        account = _replace_digits(F.substr(value, F.lit(5)), digits)
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.format_string("%s%02d%s", country, check_digits, account)


class SocialSecurityNumber(NumericFormat):
    """Issuable US SSNs: no all-zero part, and the area number is neither 666 nor 900 or above."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"

    def digits(self, value):
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), serial - 1, group - 1)

    def radices(self, value):
        return F.lit([898, 9999, 99])

    def write(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[2] + 1, digits[1] + 1)


class Phone(NumericFormat):
    """North American and international phone numbers. Only the last seven digits are replaced."""

    kind = "phone"
    pattern = (
        r"(?:\+1[ .-]?|1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}"
    )

    def digits(self, value):
        return F.slice(_extract_digits(value), -7, 7)

    def write(self, value, digits):
        prefix = F.slice(_extract_digits(value), 1, F.size(_extract_digits(value)) - 7)
        return _replace_digits(value, F.concat(prefix, digits))


class IpAddress(NumericFormat):
    kind = "ipv4"
    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)

    def digits(self, value):
        return _extract_numbers(value)

    def radices(self, value):
        return F.lit([256] * 4)

    def write(self, value, digits):
        return F.array_join(digits.cast("array<string>"), ".")


class Date(NumericFormat):
    """Valid dates from 1900 to 2099 (17 * 4,297 days) in the datetime format ``layout``.

    Day and month are zero-padded if both have two digits in the input.
    """

    kind = "date"
    FIRST_DAY = date(1900, 1, 1)

    def __init__(self, pattern: str, layout: str, padded_layout: str):
        self.pattern = pattern
        self._layout = layout
        self._padded_layout = padded_layout

    def is_valid(self, value):
        return self._days(value).isNotNull()

    def digits(self, value):
        return bind(
            self._days(value), lambda days: F.array(days % 17, (days / 17).cast("int"))
        )

    def radices(self, value):
        return F.lit([17, 4297])

    def write(self, value, digits):
        day = F.date_add(F.lit(self.FIRST_DAY), digits[1] * 17 + digits[0]).cast(
            "timestamp_ntz"
        )
        unpadded = F.when(value.rlike(r"\b\d\b"), F.date_format(day, self._layout))
        return unpadded.otherwise(F.date_format(day, self._padded_layout))

    def _days(self, value: Column) -> Column:
        return F.datediff(F.try_to_date(value, self._layout), F.lit(self.FIRST_DAY))


class DayFirstDate(NumericFormat):
    """Unambiguous day-first dates such as 25/12/1990, where the day is greater than 12.

    Their pseudonyms also have a day above 12, so they never collide with month-first pseudonyms.
    Each year from 1900 to 2099 has 221 such days; the 49 leap days are permuted separately.
    """

    kind = "date"
    pattern = rf"(?:1[3-9]|[23]\d)(?:/\d\d?/|-\d\d?-){_YEAR}"

    def is_valid(self, value):
        return F.try_to_date(F.translate(value, "-", "/"), "d/M/yyyy").isNotNull()

    def digits(self, value):
        day, month, year = (_extract_numbers(value)[i] for i in range(3))
        leap_idx = F.shiftright(year - 1904, 2)
        leap_day = F.when(
            self._is_leap_day(value), F.array(leap_idx % 7, F.floor(leap_idx / 7))
        )
        day_idx = F.array_position(self._late_days(), 100 * month + day) - 1
        return leap_day.otherwise(F.array(year - 1900, day_idx)).cast("array<int>")

    def radices(self, value):
        return F.when(self._is_leap_day(value), F.lit([7, 7])).otherwise(
            F.lit([200, 221])
        )

    def write(self, value, digits):
        is_leap_day = self._is_leap_day(value)
        year = (
            F.when(is_leap_day, 4 + 4 * digits[0] + 28 * digits[1]).otherwise(digits[0])
            + 1900
        )
        month_day = F.when(is_leap_day, 229).otherwise(self._late_days()[digits[1]])
        parts = month_day % 100, F.floor(month_day / 100), year
        unpadded = F.when(value.rlike(r"\b\d\b"), F.format_string("%d/%d/%d", *parts))
        formatted = unpadded.otherwise(F.format_string("%d/%02d/%d", *parts))
        return F.replace(formatted, F.lit("/"), F.substring(value, 3, 1))

    @staticmethod
    def _is_leap_day(value: Column) -> Column:
        return value.rlike("^29[/-]0?2[/-]")

    @staticmethod
    def _late_days() -> Column:
        """Return the days after the 12th of each month in a non-leap year, as 100 * month + day."""
        days = (date(1900, 1, 1) + timedelta(offset) for offset in range(365))
        return F.expr(
            f"array{tuple(100 * day.month + day.day for day in days if day.day > 12)}"
        )


class AlphabetFormat(PiiFormat):
    """Text between a ``prefix`` and ``suffix``. Each character is replaced within its alphabet."""

    def __init__(
        self, kind: str, prefix: str, body: str, suffix: str, alphabets: list[str]
    ):
        self.kind = kind
        self.pattern = f"(?:{prefix}){body}{suffix}"
        self._parts = f"^({prefix})({body})({suffix})$"
        self._alphabets = alphabets

    def digits(self, value):
        return F.transform(
            self._body(value), lambda c: F.position(c, self._alphabet(c)) - 1
        )

    def radices(self, value):
        return F.transform(self._body(value), lambda c: F.length(self._alphabet(c)))

    def write(self, value, digits):
        body = F.zip_with(
            self._body(value),
            digits,
            lambda c, digit: F.substring(self._alphabet(c), digit + 1, 1),
        )
        return F.concat_ws("", self._part(value, 1), body, self._part(value, 3))

    def _part(self, value: Column, group_idx: int) -> Column:
        return F.regexp_extract(value, self._parts, group_idx)

    def _body(self, value: Column) -> Column:
        return F.split(self._part(value, 2), "")

    def _alphabet(self, char: Column) -> Column:
        """Return the alphabet containing ``char``, or ``char`` itself if there is none."""
        matches = (
            F.when(F.contains(F.lit(chars), char), chars) for chars in self._alphabets
        )
        return F.coalesce(*matches, char)


class HexAddress(AlphabetFormat):
    """Addresses made of short hexadecimal groups. Preserves the ``prefix``."""

    opening = _NOT_PROSE_LOOKAHEAD

    def __init__(self, kind: str, prefix: str, body: str):
        super().__init__(kind, prefix, body, "", [decimal_digits, "abcdef", "ABCDEF"])


class Email(AlphabetFormat):
    """Email addresses, normalized to lowercase. Preserves only the top-level domain."""

    # Digits, then lowercase English, Western European, Greek and Russian letters.
    ALPHABETS = [
        decimal_digits,
        ascii_lowercase,
        "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
        "αβγδεζηθικλμνξοπρστυφχψω",
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    ]

    def __init__(self):
        label = r"[\p{L}\p{N}-]{1,63}"
        body = rf"[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}._%+-]{{0,255}}+@{label}(?:\.{label}){{0,8}}"
        super().__init__("email", "", body, r"\.\p{L}{2,24}", self.ALPHABETS)

    def _part(self, value, group_idx):
        return F.lower(super()._part(value, group_idx))


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_SECRET_ASSIGNMENT = r"""(?i:[a-z_]{0,30}(?:password|passwd|secret|token|api[_-]?key))["']? ?[=:] ?["']?"""
_KEY_WITH_A_DIGIT = r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}"
_KEY_ALPHABETS = [
    decimal_digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase,
]

_HEX = "[0-9A-Fa-f]"
# The first group of a global or local IPv6 address, then the rest in full or compressed (::) form.
_IPV6_RANGE = f"(?:[23]{_HEX}|(?i:f[c-e])){_HEX}{{2}}:"
_GROUP = f"{_HEX}{{1,4}}"
_IPV6_REST = f"(?:(?:{_GROUP}:){{6}}{_GROUP}|(?:{_GROUP}:){{0,5}}(?::{_GROUP}){{1,6}})"
# A hyphenated MAC address must contain a letter to distinguish it from a list of numbers.
_MAC = rf"(?:(?:{_HEX}{{2}}:){{5}}|(?=[\d-]{{0,16}}[A-Fa-f])(?:{_HEX}{{2}}-){{5}}){_HEX}{{2}}"

# In priority order: if two formats match at the same position, the first one is used.
FORMATS = (
    Email(),
    Card(),
    Iban(),
    SocialSecurityNumber(),
    Phone(),
    IpAddress(),
    HexAddress("ipv6", _IPV6_RANGE, _IPV6_REST),
    HexAddress("mac", "", _MAC),
    Date(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd", "yyyy-MM-dd"),
    Date(rf"{_YEAR}/\d\d?/\d\d?", "yyyy/M/d", "yyyy/MM/dd"),
    Date(rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy", "MM/dd/yyyy"),
    Date(rf"\d\d?-\d\d?-{_YEAR}", "M-d-yyyy", "MM-dd-yyyy"),
    DayFirstDate(),
    Date(rf"\d\d?\.\d\d?\.{_YEAR}", "d.M.yyyy", "dd.MM.yyyy"),
    Date(rf"{_MONTH} \d\d?, {_YEAR}", "MMMM d, yyyy", "MMMM d, yyyy"),
    Date(rf"\d\d? {_MONTH} {_YEAR}", "d MMMM yyyy", "d MMMM yyyy"),
    Date(rf"{_SHORT_MONTH} \d\d?, {_YEAR}", "MMM d, yyyy", "MMM d, yyyy"),
    Date(rf"\d\d? {_SHORT_MONTH} {_YEAR}", "d MMM yyyy", "d MMM yyyy"),
    AlphabetFormat("secret", "AKIA|ASIA", "[A-Z0-9]{16}", "", _KEY_ALPHABETS),
    AlphabetFormat(
        "secret",
        f"gh[pousr]_|{_SECRET_ASSIGNMENT}",
        _KEY_WITH_A_DIGIT,
        "",
        _KEY_ALPHABETS,
    ),
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    separators = F.split(value, r"\d")
    return F.array_join(
        F.zip_with(separators, digits, lambda sep, d: F.concat_ws("", sep, d)), ""
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def _iban_remainder(value: Column) -> Column:
    rearranged = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    chars = F.regexp_extract_all(rearranged, F.lit(r"\w"), 0)
    numbers = F.transform(chars, lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
