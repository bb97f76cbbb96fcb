"""Brute-force reference implementations that compute expected operator results from a mapping of ids to texts."""

import re
from collections import Counter
from itertools import combinations


def split(text):
    return (text or "").encode().lower().split()


def runs(positions):
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans


def find_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def near_duplicates(texts, width):
    """Return each document's shingle count and the smallest id in its connected component."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split(text)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    roots = find_components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles}


def find_repeated_bytes(texts, length):
    """Return each document's repeated byte spans and the bytes left after removing them."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed, span_end = set(), 0
        for i in range(len(data)):
            span_end = i + length if counts[data[i : i + length]] > 1 else span_end
            if i < span_end:
                removed.add(i)
        result[doc_id] = (
            runs(removed),
            bytes(byte for i, byte in enumerate(data) if i not in removed),
        )
    return result


def find_repeated_words(texts, length):
    """Return each document's word positions covered by an exact repeat of an earlier `length`-word passage."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, result[doc_id] = split(texts[doc_id]), set()
        for i in range(len(words) - length + 1):
            passage = b" ".join(words[i : i + length])
            if passage in seen:
                result[doc_id].update(range(i, i + length))
            seen.add(passage)
    return result


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_contamination(texts, benchmark_items, width=13):
    """Return each document's word count, matched spans and matching benchmark item ids."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = terms(text)
        for i in range(max(len(words) - width + 1, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[i : i + width]), set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids - {None}
        result[doc_id] = (len(words), runs(matched_positions), sorted(matched_item_ids))
    return result
