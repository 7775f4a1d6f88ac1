"""Manually maintained lookups: selling themes, referrers, campaign names, competitors, search terms and holidays."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

THEME_SETS = ("own_appeal", "competitor_appeal", "market_appeal")
# Every literal pattern is evaluated against every ad, so a join is cheaper for larger rule sets.
MAX_LITERAL_THEME_RULES = 200


class Rule(NamedTuple):
    pattern: str
    label: str


# Selling-theme rules, either in memory or as a DataFrame of (pattern, label).
Dictionary = Sequence[Rule] | DataFrame


def load_dictionary(
    lookup_df: DataFrame, rule_set: str, max_literals: int = MAX_LITERAL_THEME_RULES
) -> Dictionary:
    """Load a theme rule set as a list, or as a DataFrame if it exceeds ``max_literals``. Its rules have no precedence."""
    rules_df = lookup_df.filter(col("rule_set") == rule_set).select("pattern", "label")
    rows = rules_df.limit(max_literals + 1).collect()
    return rules_df if len(rows) > max_literals else sorted(Rule(*row) for row in rows)


def load_rule_sets(
    lookup_df: DataFrame, max_rules: int
) -> defaultdict[str, list[Rule]]:
    """Collect the rules of each set in order of precedence. Unknown sets map to an empty list.

    Operators turn rules into literal expressions, so each pattern is compiled once per task and no fact table needs
    a lookup join. This suits a small, manually maintained table, so exceeding ``max_rules`` raises a ``ValueError``.
    """
    rows = lookup_df.orderBy("rule_id").limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(
            f"lookup_rules holds more than {max_rules} rules; raise max_rules if that is intended"
        )
    rule_sets = defaultdict(list)
    for row in rows:
        rule_sets[row.rule_set].append(Rule(row.pattern, row.label))
    return rule_sets
