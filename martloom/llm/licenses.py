"""Licence detection: find all notice phrases and SPDX identifier tags in one Aho-Corasick pass over each text.

Phrases match whole, consecutive words, ignoring ASCII case and any ASCII punctuation or whitespace between the words.
The expression after a tag is parsed and evaluated by ``license_terms``.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    get,
    lit,
    sort_array,
)

from martloom.llm.frames import pack_rows, unpack_rows
from martloom.llm.license_terms import Terms, evaluate, get_license_terms, to_postfix
from martloom.llm.tasks import apply_text_udf

TAG = "spdx license identifier"
MALFORMED = "malformed-tag"

# Licence notice phrases mapped to their licence labels.
CORE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = CORE_NOTICES | {
    "affero general public license": "agpl",
    "alle rechte vorbehalten": "reserved",
    "apache licence": "apache",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "business source license": "busl",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
}
# Spellings of the Creative Commons conditions that follow "Attribution", mapped to their label suffixes.
_CC_COMMERCIAL_SUFFIXES = {"": "", " noncommercial": "-nc", " non commercial": "-nc"}
_CC_DERIVATIVE_SUFFIXES = {
    "": "",
    " sharealike": "-sa",
    " share alike": "-sa",
} | dict.fromkeys(
    [
        " noderivatives",
        " no derivatives",
        " noderivs",
        " no derivs",
        " no derivative works",
    ],
    "-nd",
)
NOTICES |= {
    f"creative commons attribution{commercial}{derivative}": f"cc-by{_CC_COMMERCIAL_SUFFIXES[commercial]}{_CC_DERIVATIVE_SUFFIXES[derivative]}"
    for commercial in _CC_COMMERCIAL_SUFFIXES
    for derivative in _CC_DERIVATIVE_SUFFIXES
}

_FINDINGS_SCHEMA = """array<struct<phrase string, word long, start long, end long, labels array<string>,
                            expression string, terms int, counts boolean>>"""
_TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t:="']*""")
_WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


class Finding(NamedTuple):
    """A matched phrase with its zero-based word index and byte span. A tag's span includes its expression.

    ``counts`` says whether the finding contributes to the text's terms. It is false for a match contained in a longer
    one, such as "CC BY" in "CC BY-NC", and for "all rights reserved" when the text also has a licence that grants
    rights, as in the usual BSD header.
    """

    phrase: str
    word: int
    start: int
    end: int
    labels: list[str]
    expression: str | None
    terms: int
    counts: bool = True


def _normalize_spacing(data: bytes) -> str:
    """Separate and surround the words with single spaces, decoding each byte as one character."""
    return b" ".join([b"", *data.split(), b""]).decode("latin-1")


class LicenseScanner:
    def __init__(self, notices: Mapping[str, str] = NOTICES) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, TAG: MALFORMED}.items():
            key = _normalize_spacing(phrase.encode().translate(_WORD_BYTES))
            if key.isspace():
                raise ValueError(f"the phrase {phrase!r} has no word")
            self._automaton.add_word(key, (phrase, label, key.count(" ") - 1))
        self._automaton.make_automaton()

    def findings(self, data: bytes) -> list[Finding]:
        """Return all phrase matches in text order, including overlapping ones."""
        normalized = data.translate(_WORD_BYTES)
        text = _normalize_spacing(normalized)
        if not (matches := list(self._automaton.iter(text))):
            return []
        in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != 32
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        findings, word_count, prev_end = [], 0, 0
        for match_end, (phrase, label, length) in matches:
            word_count = word_count + text.count(" ", prev_end, match_end)
            prev_end = match_end
            span = int(starts[word_count - length]), int(ends[word_count - 1])
            findings.append(
                Finding(
                    phrase,
                    word_count - length,
                    *span,
                    [label],
                    None,
                    get_license_terms(label),
                )
            )

        findings = sorted(
            _with_expressions(findings, data),
            key=lambda finding: (finding.start, -finding.end),
        )
        results = []
        max_end = 0
        grants_rights = any(finding.terms < Terms.UNKNOWN for finding in findings)
        for finding in findings:
            is_overridden = grants_rights and finding.labels == ["reserved"]
            results.append(
                finding._replace(counts=finding.end > max_end and not is_overridden)
            )
            max_end = max(max_end, finding.end)
        return results


def _with_expressions(findings: list[Finding], data: bytes) -> Iterator[Finding]:
    """Yield findings in reverse, with tag expressions parsed. Each stops at the next tag to avoid reparsing text."""
    text, stop = data.decode("latin-1"), len(data)
    for finding in reversed(findings):
        if finding.phrase == TAG:
            finding, stop = _with_expression(finding, text, stop), finding.start
        yield finding


def _with_expression(tag: Finding, text: str, stop: int) -> Finding:
    """Attach the expression that follows a tag. If parsing fails, return the tag unchanged, labelled as malformed."""
    try:
        postfix, end = to_postfix(
            text, _TAG_SEPARATOR_PATTERN.match(text, tag.end).end(), stop
        )
        expression = evaluate(postfix)
    except ValueError:
        return tag
    return tag._replace(
        end=end,
        labels=sorted(expression.labels),
        expression=expression.text,
        terms=expression.terms,
    )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``findings``, their sorted distinct ``labels``, ``terms`` and ``score`` to every row.

    Separate notices all apply, so ``terms`` is the most restrictive category among the findings with ``counts`` set.
    ``score`` ranges from 1/6 (public domain) to 1 (restricted) in steps of 1/6. Unlisted licences and malformed tags
    have unknown terms. Only texts without findings, such as null or empty ones, have null terms and a score of 0. The
    results are evidence for a review, not legal advice.

    Texts are scanned in full and independently, without a shuffle, so duplicate rows get the same result. Other columns
    pass through, including nulls, and empty input gives empty output.
    """
    scanner = LicenseScanner(notices)

    def scan_text(data: bytes) -> tuple[int, list[Finding]]:
        in_word = np.frombuffer(b" " + data.translate(_WORD_BYTES), np.uint8) != 32
        return np.count_nonzero(in_word[1:] > in_word[:-1]), scanner.findings(data)

    scanned_df = pack_rows(
        docs,
        scan=apply_text_udf(
            docs, scan_text, f"n_words long, findings {_FINDINGS_SCHEMA}"
        ),
    )
    strictest_terms = array_max(
        F.filter("scan.findings", lambda finding: finding["counts"])["terms"]
    )
    return unpack_rows(
        scanned_df,
        n_words=col("scan.n_words"),
        findings=col("scan.findings"),
        labels=sort_array(array_distinct(flatten("scan.findings.labels"))),
        terms=get(lit([terms.name.lower() for terms in Terms]), strictest_terms),
        score=coalesce((strictest_terms + 1) / len(Terms), lit(0.0)),
    )
