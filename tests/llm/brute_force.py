"""Naive single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            str(int(2 * "".join(hash_bits)[bit_index::64].count("1") > len(hash_bits)))
            for bit_index in range(64)
        ),
        2,
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_components(values: Iterable[int], max_distance: int = 3) -> dict[int, int]:
    values = set(values)
    return connected_components(
        values,
        (
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def remove_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> Iterator[tuple[list[tuple[int, int]], bytes]]:
    """Yield each text's removed spans and remaining bytes after dropping repeated ``length``-byte substrings."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[offset : offset + length])
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if hash_counts[hash(data[offset : offset + length])] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], remaining


def water_filling_targets(
    sizes: Mapping[str | None, int], max_epochs: int = 3
) -> dict[str | None, float]:
    """Compute each source's target size by water-filling, assigning the weights 1, 2 and 3 round-robin."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del weights[source]


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            map(
                int,
                digits[::-2] + "".join(str(2 * int(digit)) for digit in digits[-2::-2]),
            )
        )
        % 10
        == 0
    )


def find_reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find PII spans with unoptimized regular expressions, sorted by start offset and then kind."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: max(map(int, value.split("."))) <= 255,
        "card": lambda value, digits: 12 <= len(digits) <= 19 and _passes_luhn(digits),
        "phone": lambda value, digits: 9 <= len(digits) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
