"""Classify licences by restrictiveness and evaluate SPDX expressions with AND, OR and WITH."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Licence categories, ordered from most to least restrictive.
TERMS = (
    "proprietary unknown restricted copyleft weak-copyleft permissive public".split()
)

# Label prefixes of the licence families in each category; the longest matching prefix is used.
_FAMILIES = {
    "proprietary": "all-rights-reserved",
    "restricted": "busl cc-by-nc cc-by-nd sspl",
    "copyleft": "agpl cc-by-sa eupl gfdl gpl odbl",
    "weak-copyleft": "cddl epl lgpl mpl",
    "permissive": "0bsd apache bsd bsl cc-by isc mit psf zlib",
    "public": "cc0 public-domain unlicense",
}
_FAMILY_TERMS = {
    family: terms for terms, names in _FAMILIES.items() for family in names.split()
}
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)
_VERSION_SUFFIX_PATTERN = re.compile(r"(\.0)?(-only|-or-later|\+)?$")
_CC_VERSION_PATTERN = re.compile(r"^(cc0|cc-[a-z-]+?)-[\d.]+$")


class LicenseExpression(NamedTuple):
    """A valid expression with its normalized text, licence labels and effective category."""

    text: str
    labels: list[str]
    terms: str


def get_license_label(identifier: str) -> str:
    """Normalize an SPDX identifier to a short label, e.g. ``GPL-3.0-or-later`` to ``gpl-3``."""
    return _VERSION_SUFFIX_PATTERN.sub(
        "", _CC_VERSION_PATTERN.sub(r"\1", identifier.lower())
    )


def get_license_terms(label: str) -> str:
    """Return the category of a single licence."""
    families = [
        family for family in _FAMILY_TERMS if f"{label}-".startswith(f"{family}-")
    ]
    return _FAMILY_TERMS[max(families, key=len)] if families else "unknown"


def parse_expression(text: bytes, start: int = 0) -> LicenseExpression | None:
    """Parse the expression at ``start``, ignoring trailing text. Return ``None`` if malformed.

    WITH binds tighter than AND, and AND tighter than OR. OR takes the less restrictive category,
    AND takes the more restrictive one, and a WITH exception turns copyleft into weak copyleft.
    """
    tokens = list(_tokens(text, start))
    postfix = _to_postfix(tokens)
    if postfix is None:
        return None
    operands, labels = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(get_license_terms(token))
            labels.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token == "WITH":
            labels.pop()
            operands.append("weak-copyleft" if left == "copyleft" else left)
        else:
            operands.append(
                (max if token == "OR" else min)(left, right, key=TERMS.index)
            )
    return LicenseExpression(
        " ".join(tokens).replace("( ", "(").replace(" )", ")"), labels, operands[0]
    )


def _tokens(text: bytes, start: int) -> Iterator[str]:
    """Yield labels, operators and parentheses for as long as operands and operators alternate."""
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1].decode().upper()
        start = match.end()
        depth += (token == "(") - (token == ")")
        if expects_operand == (token in _PRECEDENCE or token == ")") or depth < 0:
            return
        expects_operand = token in _PRECEDENCE or token == "("
        yield token if expects_operand or token == ")" else get_license_label(token)


def _to_postfix(tokens: Sequence[str]) -> list[str] | None:
    """Convert tokens to postfix notation using the shunting-yard algorithm.

    Return ``None`` if the expression is incomplete or has a misplaced WITH.
    """
    if not tokens or tokens[-1] in _PRECEDENCE:
        return None
    output, stack = [], []
    for index, token in enumerate(tokens):
        if token == "(":
            stack.append(token)
        elif token == ")":
            while (operator := stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            has_simple_operands = tokens[index - 1] != ")" and tokens[index + 1] != "("
            if token == "WITH" and (not has_simple_operands or stack[-1:] == ["WITH"]):
                return None
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
        else:
            output.append(token)
    return None if "(" in stack else output + stack[::-1]
