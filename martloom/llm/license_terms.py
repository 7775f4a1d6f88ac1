"""Licence categories, and parsing and evaluation of SPDX licence expressions using the shunting-yard algorithm."""

import re
import sys
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple


class Terms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


# Lowercase, unversioned SPDX identifiers by category; "reserved" means that no licence is granted.
LICENSES = {
    Terms.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    Terms.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "odc-by",
        "psf",
        "python",
        "zlib",
    ),
    Terms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    Terms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    Terms.RESTRICTED: (
        "busl",
        "cc-by-nc",
        "cc-by-nc-nd",
        "cc-by-nc-sa",
        "cc-by-nd",
        "reserved",
        "sspl",
    ),
}
# Unversioned SPDX exceptions that stop copyleft from extending to works that use the licensed work.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_TERMS = {label: terms for terms, labels in LICENSES.items() for label in labels}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE | re.ASCII
)
_VERSION = re.compile(r"(-\d[\d.]*(-clause|-only|-or-later)?)?\+?$")


class Expression(NamedTuple):
    """An evaluated expression: its fully parenthesized text, its licence labels and the resulting terms."""

    text: str
    labels: frozenset[str]
    terms: Terms


@dataclass
class _Operand:
    """An identifier, its preceding operator, and the number of parentheses that open before it and close after it."""

    name: str
    operator: str = ""
    opens: int = 0
    closes: int = 0

    @property
    def label(self) -> str:
        return _VERSION.sub("", self.name, count=1)

    def __str__(self) -> str:
        return f"{self.operator.upper()} {'(' * self.opens}{self.name}{')' * self.closes}".lstrip()


def get_license_terms(label: str) -> Terms:
    return _TERMS.get(label, Terms.UNKNOWN)


def _is_prose(word: str) -> bool:
    """Return whether the word is purely alphabetic and not a known licence identifier."""
    return word.isalpha() and word.lower() not in _TERMS


def to_postfix(
    text: str, position: int = 0, stop: int = sys.maxsize
) -> tuple[list[str], int]:
    """Parse the expression at ``position`` into postfix tokens and an end offset. Raise ValueError if it is malformed.

    Operators are case-insensitive, with precedence WITH > AND > OR. Parsing ends at the end of the line, at ``stop``,
    or at the first token that cannot continue the expression, such as a comment terminator or a non-operator word.
    To avoid parsing prose as licences, it also ends at an unknown lowercase word, and at an "and" or "or" that is
    followed by an unknown word.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while token_match := _TOKEN.match(text, position, stop):
        token = token_match[1].lower()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            if token_match[1].islower() and _is_prose(token):
                break
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            next_match = _TOKEN.match(text, token_match.end(), stop)
            if next_match and not token_match[1].isupper() and _is_prose(next_match[1]):
                break
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        position = token_match.end()
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + operator_stack[::-1], position


def evaluate(postfix: list[str]) -> Expression:
    """Evaluate a licence expression given in postfix order.

    OR takes the less restrictive terms and AND the more restrictive. WITH a linking exception reduces copyleft to weak
    copyleft. The text and labels are built once at the end, so the running time is linear in the expression length.
    """
    operands: list[_Operand] = []
    stack: list[tuple[_Operand, _Operand, Terms]] = (
        []
    )  # (first operand, last operand, terms) per subexpression
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(operand := _Operand(token))
            stack.append((operand, operand, get_license_terms(operand.label)))
            continue
        (right_start, last, right), (first, left_end, left) = stack.pop(), stack.pop()
        if token != "with":
            terms = min(left, right) if token == "or" else max(left, right)
        elif first is not left_end or right_start is not last:
            raise ValueError("WITH joins one licence and one exception")
        else:
            terms = (
                Terms.WEAK_COPYLEFT
                if left == Terms.COPYLEFT and last.label in LINKING_EXCEPTIONS
                else left
            )
        right_start.operator = token
        first.opens += 1
        last.closes += 1
        stack.append((first, last, terms))
    labels = frozenset(
        operand.label for operand in operands if operand.operator != "with"
    )
    *_, terms = stack.pop()
    return Expression(" ".join(map(str, operands)), labels, terms)
