"""A small, awkward corpus. All its text is made up for the tests."""

from __future__ import annotations

import random

# These extra columns deliberately collide with column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "text_hash",
    "fingerprint",
    "size",
    "kept",
    "shard",
    "score",
    "_salt",
    "_key_0",
    "odd.name",
)
SCHEMA = "doc_id long, text string, source string, " + ", ".join(
    f"`{name}` string" for name in COLLIDING_COLUMNS
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es ou ble tion é ñ".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with NULLs, empty and very long texts, duplicate rows and IDs, and skew (a third in one group)."""
    common_text = generate_text("common", 120)
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 170_000)
    base_text = generate_text("near", 3000)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "one",
        "One",
        "two words",
        "a  b\x0b\r\nc",
        "a b c",
        " a b c",
        "a b c",
    ]
    texts += [
        "東京 \U0001f4e6 ▁x <s> nul\x00",
        "x" * 3000,
        base_text,
        base_text + " more",
        base_text.upper(),
        f"{long_text} {passage}",
    ]
    texts += [generate_text(seed, 20 + 7 * seed) for seed in range(20)]
    texts += [
        f"{generate_text(-seed, seed)} {passage} {generate_text(seed / 7, 30)}"
        for seed in range(1, 21)
    ]
    texts += [common_text] * 30
    ids = random.Random(0).sample(range(-5, 500), len(texts))
    sources = ["hot", "b", "hot", None, "Z", "hot", "é", ""]
    rows = [
        (doc_id, text, sources[i % len(sources)])
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    rows += [(2**62, generate_text("again", 100), "b")] * 3
    rows += [
        (None, common_text, "b"),
        (None, "no id", None),
        (None, "no id", None),
        (ids[4], "same id", "Z"),
    ]
    return [(*row, *COLLIDING_COLUMNS) for row in rows]
