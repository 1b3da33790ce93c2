"""Training data generation for the PII tagger.

A real corpus contains few format variants and few hard negatives, so its labelled passages are
augmented with synthetic values: labelled PII in other formats, and unlabelled non-PII look-alikes.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import numpy as np

from dutylens.llm.pii_rules import CARD, EMAIL, IP, PHONE, Span
from dutylens.llm.tagger import symbols_of

WINDOW_LENGTH = 80

# Format templates for each PII kind; the None key holds hard negatives that only resemble PII.
# Placeholders: N = digit, B = number up to 255, W = word, T = top-level domain, H = hex string.
_VALUE_TEMPLATES = {
    EMAIL: (
        "W@W.T",
        "W.W@W.T",
        "W.NN@WN.W.T",
        "W_WN@W-W.T",
        "W[at]W[dot]T",
        "W.W(at)W.T",
        "W [at] W [dot] T",
    ),
    IP: ("B.B.B.B", "B.B.N.NN", "NN.N.B.B", "B[.]B[.]B[.]B", "B.B.B[.]B"),
    CARD: (
        "NNNNNNNNNNNNNNNN",
        "NNNN NNNN NNNN NNNN",
        "NNNN-NNNN-NNNN-NNNN",
        "NNNN.NNNN.NNNN.NNNN",
    ),
    PHONE: (
        "+N (NNN) NNN-NNNN",
        "+NN NN NNNN NNNN",
        "+NNNNNNNNNNN",
        "(NNN) NNN-NNNN",
        "NNN-NNN-NNNN",
        "NNN.NNN.NNNN",
    ),
    None: (
        "N.N.",
        "N.NN.N",
        "NNNN-NN-NN",
        "NN:NN",
        "N,NNN,NNN",
        "(NNNN)",
        "NNNNNN",
        "W.W.T",
        "@W",
        "W=H",
        '"HH"',
        "H",
    ),
}
_DOMAINS = ("com", "org", "net", "de", "fr", "co.uk")
_UNAUGMENTED_SHARE = 0.25
_TEXT_END_SHARE = 0.15


def build_training_windows(
    passages: Sequence[tuple[str, Sequence[Span]]], num_windows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample and augment ``num_windows`` windows from ``passages``, returning their symbols and tags."""
    rng = random.Random(seed)
    encoded_passages = [
        _encode_passage(text, spans) for text, spans in passages or [("", [])]
    ]
    windows = np.empty((2, num_windows, WINDOW_LENGTH), np.uint8)
    padding = _encode_passage(" " * WINDOW_LENGTH, [])
    for row in range(num_windows):
        passage = rng.choice(encoded_passages)
        start = rng.randint(0, max(0, passage.shape[1] - WINDOW_LENGTH))
        passage = np.hstack([passage[:, start : start + WINDOW_LENGTH], padding])
        if rng.random() > _UNAUGMENTED_SHARE:
            passage = _insert_synthetic_values(passage, rng)
        # The tagger pads both ends of a text with spaces, so train on some spans adjacent to padding.
        if (
            len(tagged_positions := np.flatnonzero(passage[1]))
            and rng.random() < _TEXT_END_SHARE
        ):
            passage[
                0,
                rng.choice(
                    [slice(tagged_positions[0]), slice(tagged_positions[-1] + 1, None)]
                ),
            ] = ord(" ")
        windows[:, row] = passage[:, :WINDOW_LENGTH]
    return windows[0], windows[1]


def _encode_passage(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Encode a passage as an array with symbols in row 0 and BIO tags in row 1."""
    tags = np.zeros(len(text), np.uint8)
    for span in spans:
        tags[max(0, span.start) : max(0, span.end)] = 2 * span.kind + 2
        if 0 <= span.start < len(text):
            tags[span.start] = 2 * span.kind + 1
    return np.stack([symbols_of(text), tags])


def _insert_synthetic_values(passage: np.ndarray, rng: random.Random) -> np.ndarray:
    """Return the passage with up to two synthetic values inserted at spaces outside existing spans."""
    insert_limit = WINDOW_LENGTH
    for kind in rng.choices(list(_VALUE_TEMPLATES), k=2):
        value = re.sub(
            "[NBWTH]",
            lambda match: _fill_placeholder(match[0], rng),
            rng.choice(_VALUE_TEMPLATES[kind]),
        )
        value = value.upper() if rng.random() < 0.1 else value
        spans = [] if kind is None else [Span(1, kind, len(value) + 1)]
        encoded_value = _encode_passage(
            rng.choice("    \n") + value + rng.choice(["", "", "", ".", ","]), spans
        )
        insert_limit = max(0, insert_limit - encoded_value.shape[1])
        insert_positions = np.flatnonzero(
            (passage[0, :insert_limit] == ord(" ")) & (passage[1, :insert_limit] == 0)
        )
        if len(insert_positions):
            insert_limit = rng.choice(insert_positions.tolist())
            passage = np.hstack(
                [passage[:, :insert_limit], encoded_value, passage[:, insert_limit:]]
            )
    return passage


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    match placeholder:
        case "N":
            return rng.choice(string.digits)
        case "B":
            return str(rng.randrange(256))
        case "W":
            return "".join(
                rng.choices(string.ascii_lowercase + "aeinorst", k=rng.randint(2, 8))
            )
        case "T":
            return rng.choice(_DOMAINS)
        case _:
            return rng.randbytes(rng.randint(6, 10)).hex()
