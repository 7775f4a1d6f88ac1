"""Detection of selling themes (appeals) in ad copy."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col

from martloom.sources.lookups import Rule


def theme_matches(
    text_col: str, rules: Sequence[Rule], ignore_case: bool = False
) -> dict[str, Column]:
    """Return a boolean column per theme, in sorted order, that is true if any of its patterns matches ``text_col``.

    Ad copy is expected to be lowercase and patterns are used as written, so uppercase letters in a pattern only match
    with ``ignore_case``.
    """
    flags = "(?iu)" if ignore_case else ""
    return {
        theme: reduce(
            or_,
            (
                col(text_col).rlike(flags + rule.pattern)
                for rule in rules
                if rule.label == theme
            ),
        )
        for theme in sorted({rule.label for rule in rules})
    }
