"""Brute-force reference implementations of the exact operators, over dicts of document id to text."""

import re
from collections import Counter
from itertools import combinations, groupby

Corpus = dict[int, str | None]


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def normalized_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngrams(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def repeated_bytes(corpus: Corpus, length: int) -> dict[int, tuple[int, int, bytes]]:
    """Return each document's removed byte count, removed span count and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(corpus.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            remaining,
        )
    return results


def repeated_phrases(corpus: Corpus, window: int) -> dict[int, list[bytes]]:
    """Return each document's remaining words after removing repeated n-grams."""
    counts = Counter(
        ngram
        for text in corpus.values()
        for ngram in ngrams(split_on_whitespace(text), window)
    )
    results = {}
    for doc_id, text in corpus.items():
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams(words, window))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return results


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = [word.lower() for word in split_on_whitespace(text)]
    return set(ngrams(words, min(size, len(words)))) if words else set()


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(corpus: Corpus, percent: int) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component id."""
    sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in corpus.items()}

    def is_similar(left: set, right: set) -> bool:
        sizes = sorted((len(left), len(right)))
        overlap = len(left & right) if 100 * sizes[0] >= percent * sizes[1] else 0
        return overlap > 0 and 100 * overlap >= percent * (sum(sizes) - overlap)

    component_ids = components(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )
    return {doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in corpus}


def contamination(
    corpus: Corpus, items: list[tuple], window: int
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, matched word count and matched benchmark item ids."""
    patterns = {}
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in ngrams(words, min(window, len(words))) if words else ():
            patterns.setdefault(ngram, set()).add(item_id)
    results, sizes = {}, set(map(len, patterns))
    for doc_id, text in corpus.items():
        words = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in patterns:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= patterns[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def classify_urls(
    urls: list[str | None], rules: list[tuple], aliases: list[tuple[str, str]]
) -> list[tuple]:
    """Return the host, path, matching rule and verdict for each URL. Aliases must match the URLs exactly."""

    def match_rule(url: str | None) -> tuple:
        host, slash, rest = (
            (url or "").partition("://")[2].split("#")[0].split("?")[0].partition("/")
        )
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (-len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = min(matching_rules, default=(0, None, None))
        return host, path, rule, verdict

    alias_groups = {}
    for pair in aliases:
        merged = set(pair).union(*(alias_groups.get(url, ()) for url in pair))
        alias_groups |= dict.fromkeys(merged, merged)

    def get_alias_verdict(url: str | None) -> str:
        return (
            "block"
            if {match_rule(alias)[3] for alias in alias_groups.get(url, ())} - {None}
            == {"block"}
            else "allow"
        )

    return [
        (*match_rule(url)[:3], match_rule(url)[3] or get_alias_verdict(url))
        for url in urls
    ]
