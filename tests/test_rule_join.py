"""Tests for joining text to substring and regex rules. All rules and ad copy are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.operators.regex_literals import extract_required_literals
from martloom.operators.rule_join import find_candidate_pairs, join_on_rules
from tests.builders import make_dataframe, rows, rules

RULE_SCHEMA = "pattern string, is_regex boolean"
TEXT_SCHEMA = "text_id long, text string"

_ATOMS = st.sampled_from([*"aab.", r"\.", r"\d", "[ab]", "[a-c]", "[^a]"])
_QUANTIFIERS = st.sampled_from(["", "", "", "*", "+", "?", "+?", "{2}", "{0,2}"])


def _alternation_strategy(atoms: st.SearchStrategy) -> st.SearchStrategy:
    sequences = st.lists(st.builds(str.__add__, atoms, _QUANTIFIERS), max_size=4).map(
        "".join
    )
    return st.lists(sequences, min_size=1, max_size=2).map("|".join)


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        ("free (shipping|delivery)", ["delivery", "shipping"]),
        ("[0-9]+% ?off|sale", ["off", "sale"]),
        (r"gr[ae]y\.", ["gray.", "grey."]),
        ("co+l|숙면😀", ["co", "숙면😀"]),
        *(
            (pattern, [""])
            for pattern in [
                "",
                "a|",
                r"\w+",
                "(?i)abc",
                "ab(?!c)",
                r"\Qa*\E",
                "[a[b]]cd",
                r"\x41b",
            ]
        ),
        *(
            (invalid_pattern, [""])
            for invalid_pattern in ["(ab", "ab)", "ab{", "ab\\", "*ab", "(" * 5000]
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_required_literals(pattern, literals):
    assert extract_required_literals(pattern) == literals


@settings(deadline=None, max_examples=300)
@given(
    _alternation_strategy(_ATOMS | _alternation_strategy(_ATOMS).map("({})".format)),
    st.lists(st.text("aab.c1", max_size=6)),
)
def test_every_match_contains_a_required_literal(pattern, texts):
    literals = extract_required_literals(pattern)
    for match in filter(None, (re.search(pattern, text) for text in texts)):
        assert any(literal in match[0] for literal in literals)


def test_large_rule_set_matches_brute_force_and_prunes_candidates(spark):
    rng = random.Random(0)

    def make_random_word() -> str:
        return "".join(rng.choices("abcdefghé한😀", k=rng.randint(3, 6)))

    words = [make_random_word() for _ in range(3000)]
    texts = list(enumerate(" ".join(rng.choices(words, k=12)) for _ in range(300)))
    substrings = {
        f"{rng.choice(words)} {rng.choice(words)}"[: rng.randint(4, 13)]
        for _ in range(110_000)
    }
    regexes = {
        f"({make_random_word()}|{make_random_word()}) +[a-d]" for _ in range(500)
    }
    assert len(substrings) > 50_000
    rules_df = make_dataframe(
        spark,
        RULE_SCHEMA,
        [(pattern, pattern in regexes) for pattern in substrings | regexes],
    )

    expected = [
        (text_id, pattern)
        for pattern in regexes
        for text_id, text in texts
        if re.search(pattern, text)
    ]
    for text_id, text in texts:
        text_substrings = {
            text[start : start + length]
            for start in range(len(text))
            for length in range(14)
        }
        expected += [(text_id, pattern) for pattern in text_substrings & substrings]
    joined_df = join_on_rules(
        make_dataframe(spark, TEXT_SCHEMA, texts), "text", rules_df
    )
    assert rows(joined_df, "text_id pattern") == sorted(expected)
    assert not re.search(
        "CartesianProduct|NestedLoop",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert find_candidate_pairs(
        make_dataframe(spark, TEXT_SCHEMA, texts), rules_df
    ).count() < 0.01 * len(substrings) * len(texts)


def test_join_handles_rules_without_literals_and_null_empty_or_long_text(spark):
    texts_df = make_dataframe(
        spark,
        TEXT_SCHEMA,
        [(1, None), (2, "a.\nb"), (2, "a.\nb"), (3, "é" * 300_000 + "needle")],
    )
    rule_rows = [
        ("", False),
        ("^$", True),
        (r"\s", True),
        ("a.", False),
        ("a.b", False),
        ("éneedle", None),
        (None, True),
    ]
    assert rows(
        join_on_rules(
            texts_df, "text", make_dataframe(spark, RULE_SCHEMA, rule_rows * 2)
        ),
        "text_id pattern",
    ) == sorted(
        [
            (1, ""),
            (1, "^$"),
            *[(2, ""), (2, r"\s"), (2, "a.")] * 2,
            (3, ""),
            (3, "éneedle"),
        ]
    )


def test_market_counts_are_distinct_and_winners_are_active_and_long_running_in_same_row(
    report,
):
    def make_market_ad(
        ad_id: str | None,
        page_name: str | None,
        body: str | None,
        is_active: bool | None,
        running_days: int | None,
    ) -> dict:
        return {
            "ad_id": ad_id,
            "page_name": page_name,
            "body_text": body,
            "is_active": is_active,
            "running_days": running_days,
        }

    ads = [
        make_market_ad("1", "P", "Soft PILLOWS", True, 29),
        make_market_ad("1", "p", "pillow 20% off", False, 90),
    ] * 2
    ads += [
        make_market_ad("2", "", "my pillow", True, 30),
        make_market_ad("3", None, None, None, None),
        make_market_ad(None, "x", "pillow", True, 999),
    ]
    entities = [
        {"entity_type": "keyword", "name": name}
        for name in (" Pillow ", "pillow", "soft  pillow", " ", None)
    ]
    entities.append({"entity_type": "campaign", "name": "soft"})
    columns = (
        "rule_kind pattern ads advertisers active_ads winner_ads longest_running_days"
    )
    appeal_rules = rules("market_appeal", {"[0-9]+%": "discount"}) + rules(
        "own_appeal", {"soft": "feel"}
    )
    assert report(
        "market_rule_matches",
        columns,
        market_ads=ads,
        search_entities=entities,
        lookup_rules=appeal_rules,
    ) == [
        ("appeal", "[0-9]+%", 1, 1, 0, 0, 90),
        ("keyword", "pillow", 2, 2, 2, 1, 90),
        ("keyword", "soft  pillow", 0, 0, 0, 0, None),
    ]


def test_case_insensitive_join_still_prunes_candidates(spark):
    texts_df = make_dataframe(
        spark, TEXT_SCHEMA, [(1, "Große Kissen"), (2, "FREE shipping"), (3, "nothing")]
    )
    rules_df = make_dataframe(
        spark, RULE_SCHEMA, [("GROSSE", False), ("free +SHIPPING", True)]
    )
    assert rows(
        join_on_rules(texts_df, "text", rules_df, ignore_case=True), "text_id"
    ) == [1, 2]
    assert rows(
        find_candidate_pairs(texts_df, rules_df, ignore_case=True), "text_id"
    ) == [1, 2]
