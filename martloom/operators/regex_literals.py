"""Extract required literals from a regular expression: every match must contain at least one of them.

Only characters, character classes, groups, alternation and quantifiers are parsed. Other syntax, such as a flag or
lookaround, yields the empty string, which every string contains. The result may therefore be unselective as a
prefilter, but it never causes false negatives.
"""

import re
from collections import deque

MATCH_ANY = frozenset([""])

_MAX_LITERAL_VARIANTS = 32
_TOKEN = re.compile(
    r"\\.|\[\^?+(?:\\.|[^][\\])+]|\(\?:?|(?:[*+?]|\{[0-9]+(?:,[0-9]*)?})[?+]?|.",
    re.DOTALL,
)
_PLAIN_CLASS = re.compile(r"\[(?:[^\\^&-](?:-[^\\^&-])?)+]")
_CLASS_ITEM = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_OPTIONAL_QUANTIFIER = re.compile(r"[*?]|\{0+[,}]")
_UNKNOWN_ESCAPE = re.compile(r"\\(?![dDsSwWbBAzZnrt])[0-9A-Za-z]")


def _expand_token(token: str) -> frozenset[str] | None:
    """Return the characters a token can match, or None if they are too many or unknown, or the token is zero-width."""
    if token == r"\d":
        token = "[0-9]"
    if _PLAIN_CLASS.fullmatch(token):
        spans = [
            range(ord(first), ord(last or first) + 1)
            for first, last in _CLASS_ITEM.findall(token[1:-1])
        ]
        is_expandable = all(spans) and sum(map(len, spans)) <= _MAX_LITERAL_VARIANTS
        return (
            frozenset(chr(code) for span in spans for code in span)
            if is_expandable
            else None
        )
    if token in ("[", "(?", "\\") or token[0] in "*+?{":
        raise ValueError(token)
    if token[0] in "[.^$" or token[0] == "\\" and token[1].isalnum():
        return None
    return frozenset(token[-1])


def _extract_sequence_literals(tokens: deque[str]) -> frozenset[str]:
    """Parse a sequence and return the set of required literals likely to be the most selective."""
    required, current_run = [], MATCH_ANY
    while tokens and tokens[0] not in ("|", ")"):
        token, group_literals, chars = tokens.popleft(), MATCH_ANY, None
        if token in ("(", "(?:"):
            group_literals = _extract_alternation_literals(tokens)
            tokens.popleft()
        else:
            chars = _expand_token(token)
        quantifier = tokens.popleft() if tokens and tokens[0][0] in "*+?{" else ""
        if quantifier == "{":
            raise ValueError(quantifier)
        if _OPTIONAL_QUANTIFIER.match(quantifier):
            group_literals, chars = MATCH_ANY, None
        if not chars or len(current_run) * len(chars) > _MAX_LITERAL_VARIANTS:
            required, current_run = [*required, current_run, group_literals], MATCH_ANY
        if chars:
            current_run = frozenset(
                prefix + char for prefix in current_run for char in chars
            )
            # Start a new run: the next token follows the last repetition, which may not be the first.
            if quantifier:
                required, current_run = [*required, current_run], chars
    return max(
        [*required, current_run],
        key=lambda literals: (min(map(len, literals)), -len(literals)),
    )


def _extract_alternation_literals(tokens: deque[str]) -> frozenset[str]:
    literals = _extract_sequence_literals(tokens)
    while tokens and tokens[0] == "|":
        tokens.popleft()
        literals |= _extract_sequence_literals(tokens)
    return MATCH_ANY if "" in literals else literals


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals such that every match of the Java regex ``pattern`` contains at least one of them."""
    tokens = deque(_TOKEN.findall(pattern))
    try:
        literals = _extract_alternation_literals(tokens)
    except (ValueError, IndexError, RecursionError):
        literals = MATCH_ANY
    return sorted(MATCH_ANY if tokens or _UNKNOWN_ESCAPE.search(pattern) else literals)
