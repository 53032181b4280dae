"""Weak supervision labeling functions for candidate PII spans, and their reliability estimation."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.pii_candidates import KINDS

# Common given names and surnames in English, French, German and Spanish.
_GIVEN_NAMES = """
    alice ana andrew anna anne antonio barbara bob carlos carmen charles claire daniel david
    elizabeth emily emma francisco george hans helen isabel james jane javier jean jennifer jessica
    john jose josé joseph juan julia karen klaus laura linda lisa lucas luis manuel maria marie mark
    mary maría matthew michael michel miguel nancy nicolas olivia patricia paul peter pierre richard
    robert sabine sarah sophie stefan steven susan thomas ursula william wolfgang
""".split()
_SURNAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fernández fischer
    garcia garcía gonzalez gonzález harris hernandez jackson johnson jones lee lewis lopez lópez
    martin martinez martínez meyer miller moore moreau müller perez petit pérez robinson rodriguez
    rodríguez sanchez schmidt schneider smith sánchez taylor thompson wagner walker weber white
    williams wilson
""".split()
# Street suffixes, and words found in the names of places, organizations and documents.
_STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road st street way".split()
)
_INSTITUTION_WORDS = """
    avenue bank city college commons company county foundation inc institute license ltd road
    school software states street university
""".split()
# Well-known API key prefixes, card issuer prefixes and e-mail top-level domains.
_KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
_ISSUER_PREFIXES = "22 27 30 34 35 36 37 38 4 51 52 53 54 55 60 62 65".split()
_TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()

# Context keywords that precede each kind of PII, and those that precede non-PII numbers or codes.
_CUES = {
    "email": "contact|e-?mail|mail|write to",
    "ip": "address|client|host|ip|ipv6",
    "card": "amex|card|carte|karte|mastercard|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
    "national_id": "social security|ssn|tax id",
    "iban": "account|compte|cuenta|iban|konto",
    "birth_date": "birth|birthday|born|dob|geboren|nacido",
    "address": "address|lives at|resides at|ship to",
    "secret": "api_?key|bearer|key|passwd|password|secret|token",
}
_NAME_CUES = (
    "dear|dr|frau|herr|mme|mr|mrs|ms|name|name is|prof|regards|signed|sincerely|sr|sra"
)
_NON_PII_CUES = (
    "build|checksum|commit|invoice|isbn|md5|order|serial|sha[0-9]*|sku|tracking|version"
)

_PRIOR_VOTES = 50
_RELIABILITY_RANGE = (0.51, 0.995)
_EM_ITERATIONS = 1000


class Labeler(NamedTuple):
    """A labeling function that emits ``vote`` (1 for PII, -1 for non-PII) where ``fires`` is true.

    ``prior`` is its assumed accuracy before any data is seen.
    """

    name: str
    vote: int
    prior: float
    fires: Callable[[Column], Column]


def _any_of(alternatives: Sequence[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


def _value_matches(kind: str, regex: str) -> Callable[[Column], Column]:
    return lambda span: (span["kind"] == kind) & span["value"].rlike(regex)


def _follows_cue(span: Column, cues: str, max_gap_words: int) -> Column:
    gap = rf"(?:[^\p{{L}}0-9]+\p{{L}}+){{0,{max_gap_words}}}[^\p{{L}}0-9]*$"
    return span["before"].rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){gap}")


def _has_kind_cue(span: Column) -> Column:
    has_cue = F.when(span["kind"] == "name", _follows_cue(span, _NAME_CUES, 0))
    for kind, cues in _CUES.items():
        has_cue = has_cue.when(span["kind"] == kind, _follows_cue(span, cues, 2))
    return has_cue


_GIVEN = f"^{_any_of(_GIVEN_NAMES)} "
_FAMILY = f"(?:^| ){_any_of(_SURNAMES)}$"

REGEX_LABELERS = (
    Labeler("decisive_pattern", 1, 0.98, lambda span: span["certain"]),
    Labeler("passes_check", 1, 0.88, lambda span: span["checks_out"]),
    Labeler("fails_check", -1, 0.8, lambda span: ~span["checks_out"]),
    Labeler("filler", -1, 0.95, lambda span: span["value"].rlike(r"(\w)\1{7}")),
    Labeler(
        "digest_or_slug",
        -1,
        0.7,
        _value_matches("secret", r"^[\p{XDigit}-]+$|^([a-z]+[-_]){3}"),
    ),
)
GAZETTEER_LABELERS = (
    Labeler(
        "full_name", 1, 0.9, _value_matches("name", f"(?iu)(?={_GIVEN}).*{_FAMILY}")
    ),
    Labeler(
        "given_name_only",
        1,
        0.55,
        _value_matches("name", f"(?iu)(?={_GIVEN})(?!.*{_FAMILY})"),
    ),
    Labeler(
        "unknown_name",
        -1,
        0.65,
        _value_matches("name", f"(?iu)^(?!{_GIVEN}|.*{_FAMILY})"),
    ),
    Labeler(
        "institution",
        -1,
        0.9,
        _value_matches("name", rf"(?i)\b{_any_of(_INSTITUTION_WORDS)}\b"),
    ),
    Labeler(
        "street",
        1,
        0.9,
        _value_matches("address", rf"(?i) \S+ {_any_of(_STREET_WORDS)}\b"),
    ),
    Labeler(
        "key_prefix", 1, 0.95, _value_matches("secret", f"^{_any_of(_KEY_PREFIXES)}")
    ),
    Labeler(
        "unknown_issuer",
        -1,
        0.85,
        _value_matches("card", f"^(?!{_any_of(_ISSUER_PREFIXES)})"),
    ),
    Labeler(
        "mail_domain",
        1,
        0.9,
        _value_matches("email", rf"(?i)\b{_any_of(_TOP_LEVEL_DOMAINS)}$"),
    ),
)
CONTEXT_LABELERS = (
    Labeler("announced", 1, 0.96, _has_kind_cue),
    Labeler(
        "announced_as_other",
        -1,
        0.93,
        lambda span: _follows_cue(span, _NON_PII_CUES, 1),
    ),
)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def apply_labelers(span: Column) -> Column:
    """Return a candidate's votes in ``LABELERS`` order, with 0 where a labeler abstains."""
    return F.array(
        *[
            F.when(labeler.fires(span), labeler.vote).otherwise(0)
            for labeler in LABELERS
        ]
    )


def estimate_reliabilities(votes_df: DataFrame) -> np.ndarray:
    """Estimate each labeler's accuracy from the ``kind`` and ``votes`` of unlabeled candidates.

    Uses expectation-maximization on a model based on Ratner et al., "Data Programming" (2016).
    Each labeler evaluates a fraction of a kind's candidates (its propensity), classifies them
    correctly with probability equal to its reliability, and fires if the result equals its vote.
    Spark counts the distinct vote combinations, at most ``2 ** len(LABELERS)`` per kind, and the
    iterations run on those counts. A labeler with little evidence stays close to its prior.
    """
    combinations = sorted(votes_df.groupBy("kind", "votes").count().collect())
    fired = (
        np.array([row["votes"] for row in combinations]).reshape(-1, len(LABELERS)) != 0
    )
    kinds = np.array([KINDS.index(row["kind"]) for row in combinations], int)
    counts = np.array([row["count"] for row in combinations], float)
    counts_by_kind = np.eye(len(KINDS))[:, kinds] * counts

    def mean_by_kind(values: np.ndarray) -> np.ndarray:
        return (
            (counts_by_kind @ values + 0.5) / (counts_by_kind.sum(1, keepdims=True) + 1)
        )[kinds]

    is_positive = np.array([labeler.vote > 0 for labeler in LABELERS])
    reliabilities = priors = np.array([labeler.prior for labeler in LABELERS])
    propensity = np.full(fired.shape, 0.5)
    prevalence = np.full((len(fired), 1), 0.5)
    for _ in range(_EM_ITERATIONS):
        tpr = propensity * reliabilities
        fpr = propensity * (1 - reliabilities)
        log_ratios = np.log(np.where(fired, tpr / fpr, (1 - tpr) / (1 - fpr)))
        total_log_ratio = np.where(is_positive, log_ratios, -log_ratios).sum(
            1, keepdims=True
        )
        pii_prob = 1 / (1 + np.exp(-total_log_ratio - log_odds(prevalence)))
        label_prob = np.where(is_positive, pii_prob, 1 - pii_prob)
        correct = np.where(fired, label_prob, (1 - label_prob) * tpr / (1 - fpr))
        incorrect = np.where(fired, 1 - label_prob, label_prob * fpr / (1 - tpr))
        propensity = mean_by_kind(correct + incorrect)
        prevalence = mean_by_kind(pii_prob)
        n_evaluated = counts @ (correct + incorrect)
        estimates = (counts @ correct + _PRIOR_VOTES * priors) / (
            n_evaluated + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimates.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-6):
            break
    return reliabilities


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
