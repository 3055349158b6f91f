"""Secret detection with a character-level convolutional network.

Regex rules generate candidates, and the network scores each one with its surrounding context. Scores are calibrated
into probabilities on held-out findings, and each kind of candidate gets a threshold that meets a target recall. The
corpus is read once and never shuffled.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from readingpacks.llm import convnet
from readingpacks.llm.arrays import apply_text_udf
from readingpacks.llm.columns import text_or_empty

MAX_FINDINGS = 20_000
MIN_RECALL = 0.98


class DetectionRule(NamedTuple):
    """A rule for one kind of candidate. The value is the last capture group of ``pattern`` and must pass ``admits``.

    Base rules always report the full match. Other rules report only the value, and only if the network accepts it.
    ``is_part`` rules extract substrings of a longer token, such as a path, whose benign remainder would mask a key.
    """

    kind: str
    pattern: str
    admits: Callable[[str], bool] = bool
    is_base: bool = False
    is_part: bool = False


def _is_not_plain_word(value: str) -> bool:
    return not (
        value.isalpha() and (value.islower() or value.isupper() or value.istitle())
    )


# Patterns use only regex syntax supported by both Python and Arrow.
RULES = (
    DetectionRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
        is_base=True,
    ),
    DetectionRule("access", r"(AKIA[A-Z0-9]{12,})", is_base=True),
    DetectionRule("hex", r"([0-9a-f]{32,})", is_base=True),
    DetectionRule(
        "key_block",
        r"-----BEGIN [A-Z ]{3,40}-----\r?\n?([A-Za-z0-9+/=\r\n]{31,}[A-Za-z0-9+/=])",
    ),
    DetectionRule("url_password", r"://[^\s/:@]+:([^\s/@]{4,})@"),
    DetectionRule(
        "value", r"""[A-Za-z"']\x20?[:=]\x20?["']?([^\s"',;<>/=][^\s"',;<>]{7,})"""
    ),
    DetectionRule(
        "token",
        r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
        _is_not_plain_word,
    ),
    DetectionRule("segment", r"([A-Za-z0-9_-]{20,})", _is_not_plain_word, is_part=True),
    DetectionRule(
        "stretch",
        r"((?:[a-z]{2,5}[_-]){0,2}[A-Za-z0-9]{20,})",
        _is_not_plain_word,
        is_part=True,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.is_base)
PART_KINDS = tuple(rule.kind for rule in RULES if rule.is_part)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "value": pa.string(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"probability": pa.float64()}))


class Candidate(NamedTuple):
    """The span of a potential secret, with its value and surrounding context."""

    kind: str
    start: int
    end: int
    in_context: convnet.StringWithContext


def _find_rule_candidates(rule: DetectionRule, text: str) -> Iterable[Candidate]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        start, end = match.span(match.re.groups)
        if rule.admits(value := text[start:end]):
            before = text[max(start - convnet.CHARS_BEFORE, 0) : start]
            after = text[end : end + convnet.CHARS_AFTER]
            yield Candidate(
                rule.kind,
                match.start() if rule.is_base else start,
                end,
                (before, value, after),
            )


def candidates(text: str, rules: Iterable[DetectionRule] = RULES) -> list[Candidate]:
    """Return all candidates in ``text``, ordered by start and then by rule. Matches of different rules may overlap.

    Only the header distinguishes a private key block from a public one, so candidates inside a block inherit its
    context. Base rule candidates always keep their own. ``PART_KINDS`` candidates are skipped if they are inside a key
    block or have the same span as an earlier token or substring candidate.
    """
    results, key_block, seen_spans = [], None, set()
    for candidate in sorted(
        (c for rule in rules for c in _find_rule_candidates(rule, text)),
        key=lambda c: c.start,
    ):
        is_in_block = key_block is not None and candidate.end <= key_block.end
        if candidate.kind in PART_KINDS and (
            is_in_block or (candidate.start, candidate.end) in seen_spans
        ):
            continue
        if candidate.kind in ("token", *PART_KINDS):
            seen_spans.add((candidate.start, candidate.end))
        if candidate.kind == "key_block":
            key_block = candidate
        elif is_in_block and candidate.kind not in BASE_KINDS:
            before, _, after = key_block.in_context
            candidate = candidate._replace(
                in_context=(before, text[candidate.start : candidate.end], after)
            )
        results.append(candidate)
    return results


def drop_overlapping_candidates(matches: Collection[Candidate]) -> list[Candidate]:
    """Drop non-base candidates that overlap one kept for an earlier rule. Return the rest sorted by start, then rule."""
    selected: list[Candidate] = []
    for rule in RULES:
        starts, max_ends = [c.start for c in selected], [
            0,
            *accumulate((c.end for c in selected), max),
        ]
        rule_matches = (c for c in matches if c.kind == rule.kind)
        selected += [
            c
            for c in rule_matches
            if rule.is_base or max_ends[bisect_left(starts, c.end)] <= c.start
        ]
        selected.sort(key=lambda c: c.start)
    return selected


@dataclass(frozen=True)
class SecretModel:
    """A trained network, a linear ``calibration`` from its logits to log-odds, and a decision threshold per kind."""

    weights: convnet.Weights
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, values: Sequence[convnet.StringWithContext]) -> np.ndarray:
        """Return the calibrated probability that each value is a secret."""
        return convnet.sigmoid(
            np.polyval(self.calibration, convnet.logits(self.weights, values))
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the detected spans for each text.

        Candidates are scored before overlaps are resolved, so a rejected candidate never suppresses another.
        """
        # Prefilter with Arrow, which checks whether a text matches a pattern much faster than Python.
        has_match = np.stack(
            [pc.match_substring_regex(texts, rule.pattern) for rule in RULES], axis=1
        )
        row_candidates = [
            (row, candidate)
            for row in np.flatnonzero(has_match.any(axis=1))
            for candidate in candidates(
                texts[row].as_py(), compress(RULES, has_match[row])
            )
        ]
        probabilities = self.probabilities(
            [candidate.in_context for _, candidate in row_candidates]
        )
        accepted = defaultdict(dict)
        for (row, candidate), probability in zip(row_candidates, probabilities):
            if (
                candidate.kind in BASE_KINDS
                or probability >= self.thresholds[candidate.kind]
            ):
                accepted[row][candidate] = probability
        spans = [[] for _ in range(len(texts))]
        for row, scores in accepted.items():
            for candidate in drop_overlapping_candidates(scores):
                kind, start, end, (_, value, _) = candidate
                spans[row].append((kind, start, end, value, scores[candidate]))
        return pa.array(spans, _SPANS_TYPE)


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the slope and intercept of a logistic regression of labels on logits, using Platt's smoothed targets."""
    n_positive = np.count_nonzero(labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.stack([logits, np.ones_like(logits)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = convnet.sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (fitted * (1 - fitted))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (fitted - targets))
    return coefficients


def compute_recall_threshold(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that an unseen secret passes with probability >= ``min_recall``.

    This is the conformal quantile of the held-out secrets' probabilities, or 0 if there are too few for the guarantee.
    """
    rank = floor((1 - min_recall) * (len(positive_probs) + 1))
    return min(float(np.sort(positive_probs)[rank - 1]), 0.5) if rank else 0.0


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_findings: int = MAX_FINDINGS,
    n_steps: int = 1500,
) -> SecretModel:
    """Train a model on labelled findings: ``kind``, ``value``, its ``before`` and ``after`` context, and ``is_secret``.

    At most ``max_findings`` distinct findings are sampled by hash. Two thirds of the values are used for training, and
    the rest are held out for calibration and threshold selection. Unlabelled findings are ignored, and null strings
    are treated as empty.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("min_recall must be above 0 and at most 1")
    text_cols = ["kind", "before", "value", "after"]
    labelled = (
        findings.select(
            *(text_or_empty(name).alias(name) for name in text_cols), "is_secret"
        )
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    table = sample.withColumn(
        "held_out", pmod(xxhash64("value"), lit(3)) == 0
    ).toArrow()
    values = list(zip(*(table[name].to_pylist() for name in text_cols[1:])))
    kinds, labels, held_out = (
        table[name].to_numpy() for name in ("kind", "is_secret", "held_out")
    )
    if len(set(labels[~held_out])) < 2:
        raise ValueError("training needs both true and false findings")

    weights = convnet.train(
        list(compress(values, ~held_out)), labels[~held_out], n_steps, seed=0
    )
    logits, kinds, labels = (
        convnet.logits(weights, list(compress(values, held_out))),
        kinds[held_out],
        labels[held_out],
    )
    calibration = fit_platt_scaling(logits, labels)
    probabilities = convnet.sigmoid(np.polyval(calibration, logits))
    positive_probs = {
        rule.kind: probabilities[labels & (kinds == rule.kind)] for rule in RULES
    }
    return SecretModel(
        weights,
        calibration,
        {
            kind: compute_recall_threshold(positive_probs[kind], min_recall)
            for kind in positive_probs
        },
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``, ``value``, ``probability``) per row.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``RULES`` order. ``BASE_KINDS`` spans are reported regardless of probability, and an ``assign`` span starts at the
    name being assigned to. Other spans are dropped if they overlap a reported span of an earlier kind.

    Null or empty text yields no spans. Rows are processed independently, so null and duplicate ids are preserved, and
    empty input yields empty output. Each text, however long, is scanned in full by a single task in linear time.
    """
    span_schema = "kind string, start long, end long, value string, probability double"
    return docs.select(
        "doc_id",
        apply_text_udf(model.spans, f"array<struct<{span_schema}>>").alias("spans"),
    )
