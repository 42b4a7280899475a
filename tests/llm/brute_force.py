"""Brute-force Python reference implementations of the operators, for comparison on small inputs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import exp, log, log10
from statistics import median

import numpy as np

START, END = b"\xfe", b"\xff"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def mark_repeated_windows(sequences: list, width: int) -> list[list[bool]]:
    """Return a mask per sequence, flagging the items covered by a previously seen window."""
    seen, masks = set(), []
    for sequence in sequences:
        masks.append([False] * len(sequence))
        for start, window in enumerate(windows(sequence, width)):
            if window in seen:
                masks[-1][start : start + width] = [True] * width
            seen.add(window)
    return masks


def drop_marked(items, mask: list[bool]) -> list:
    return [item for item, marked in zip(items, mask, strict=True) if not marked]


def find_marked_runs(mask: list[bool]) -> list[tuple[int, int]]:
    return [run.span() for run in re.finditer(b"\x01+", bytes(mask))]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = tuple(split_words(lowered(text)))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            members[a] |= members[b]
            members.update(dict.fromkeys(members[b], members[a]))
    return {node: min(component) for node, component in members.items()}


def near_duplicate_roots(texts: list, threshold: str) -> list[int]:
    """For each text, return the smallest index in its near-duplicate cluster."""
    shingle_sets = [shingles(text) for text in texts]
    min_jaccard = Fraction(threshold)
    candidates = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidates
        if len(shingle_sets[a] & shingle_sets[b])
        >= min_jaccard * len(shingle_sets[a] | shingle_sets[b])
    ]
    return list(components(range(len(shingle_sets)), edges).values())


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def grams(text: str | None, length: int) -> list[bytes]:
    return windows(START * (length - 1) + (text or "").encode() + END, length)


class PPMModel:
    """Prediction by partial matching (PPM) model using escape method C with exclusion."""

    def __init__(self, texts: list, order: int) -> None:
        self.length = order + 1
        self.followers = defaultdict(Counter)
        for ngram, count in Counter(
            ngram for text in texts for ngram in grams(text, self.length)
        ).items():
            for start in range(self.length):
                self.followers[ngram[start:-1]][ngram[-1]] += count

    def probability(self, ngram: bytes) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.length):
            remaining = {
                byte: count
                for byte, count in self.followers[ngram[start:-1]].items()
                if byte not in excluded
            }
            if remaining:
                probability *= remaining.get(ngram[-1], len(remaining)) / (
                    sum(remaining.values()) + len(remaining)
                )
                if ngram[-1] in remaining:
                    return probability
                excluded |= set(remaining)
        return probability / (256 - len(excluded))


class KneserNey:
    """Interpolated Kneser-Ney model with three discounts per order. Singleton n-grams (n > 2) are fully discounted."""

    def __init__(self, texts: list, length: int) -> None:
        self.length = length
        self.followers = defaultdict(Counter)
        self.discounts = {}
        ngram_counts = Counter(ngram for text in texts for ngram in grams(text, length))
        for order in range(length, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]
            if order > 2:
                self.discounts[order][1] = 1
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3)]
            for byte, count in counts.items()
        }
        return (
            counts[ngram[-1]]
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / counts.total()


def log_probability(model: PPMModel | KneserNey, text: str | None) -> float:
    return sum(
        count * log10(model.probability(ngram))
        for ngram, count in Counter(grams(text, model.length)).items()
    )


def compute_outlier_bounds(
    log_values: list[float], mad_multiplier: float, min_factor: float
) -> tuple[float, float]:
    """Return median absolute deviation (MAD) bounds from 201 evenly spaced quantiles of the values rounded to 0.05%."""
    sorted_values = sorted(
        exp(round(log(value) / 0.0005) * 0.0005) for value in log_values
    )
    positions = (
        divmod((n + 0.5) / 201 * (len(sorted_values) - 1), 1) for n in range(201)
    )
    quantiles = [
        sorted_values[int(index)] * (1 - fraction)
        + sorted_values[int(index) + (fraction > 0)] * fraction
        for index, fraction in positions
    ]
    center = median(quantiles)
    margin = max(
        mad_multiplier * median(abs(value - center) for value in quantiles),
        log10(min_factor),
    )
    return center - margin, center + margin


def periodic_runs(
    items, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each maximal periodic run, found by trying every period."""
    item_ids = np.unique(np.array(items, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(items) // min_repeats + 1):
        min_matches = max(min_words, min_repeats * period) - period
        for run in re.finditer(
            b"(?<!\x01)\x01{%d,}" % min_matches,
            (item_ids[period:] == item_ids[:-period]).tobytes(),
        ):
            period_by_span.setdefault((run.start(), len(run[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(items, runs) -> list:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [item for index, item in enumerate(items) if index not in dropped_indices]


def normalize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))


def contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[list[bool], list[str]]:
    """Return a mask of the words covered by an n-gram from any item, and the ids of the matching items."""
    tokens = normalize_words(text)
    mask, matched_ids = [False] * len(tokens), set()
    for item_id, item in (
        (item_id, normalize_words(item))
        for item_id, item in items
        if normalize_words(item)
    ):
        size = min(width, len(item))
        item_ngrams = set(windows(item, size))
        for start in (
            start
            for start, window in enumerate(windows(tokens, size))
            if window in item_ngrams
        ):
            mask[start : start + size] = [True] * size
            matched_ids.add(item_id)
    return mask, sorted(map(str, matched_ids - {None}))


def term_shares(
    rows: list[tuple], min_documents: int, smoothing: int
) -> dict[tuple, dict[str, tuple[int, int]]]:
    """Return each vocabulary term's count and share per (language, source). Source None holds the language totals."""
    counts_by_group = defaultdict(Counter)
    doc_freqs = Counter()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        doc_freqs.update((lang or "", term) for term in set(terms))
        for group in (source or "", None):
            counts_by_group[lang or "", group].update(terms)
    shares = {}
    for (lang, source), term_counts in counts_by_group.items():
        vocabulary = [
            term
            for (term_lang, term), doc_freq in doc_freqs.items()
            if term_lang == lang and doc_freq >= min_documents
        ]
        total = sum(term_counts[term] + smoothing for term in vocabulary)
        shares[lang, source] = {
            term: (
                term_counts[term],
                1 + 10**9 * (term_counts[term] + smoothing) // total,
            )
            for term in vocabulary
        }
    return shares


def _mix_bits(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def sample_pivotal_extras(sizes: dict[int, int], inclusion_prob: float) -> set[int]:
    """Return the signed leaf ids of a source's documents that get an extra copy, using recursive pivotal sampling."""
    sorted_leaves = sorted(sizes, key=lambda leaf: (sizes[leaf], leaf))
    reserve = [
        leaf
        for i, leaf in enumerate(sorted_leaves)
        if sum(map(sizes.get, sorted_leaves[:i])) < max(sizes.values())
    ]
    probs = dict.fromkeys(sizes, inclusion_prob)

    def reduce_subtree(leaves: list[int], bit: int) -> list[int]:
        if len(leaves) > 1:
            subtrees = (
                [leaf for leaf in leaves if leaf >> bit & 1 == side] for side in (0, 1)
            )
            leaves = [
                leaf
                for subtree in subtrees
                for leaf in reduce_subtree(subtree, bit - 1)
            ]
        if len(leaves) == 2:
            a, b = leaves
            total = probs[a] * sizes[a] + probs[b] * sizes[b]
            upper = min(total, sizes[a])
            lower = max(total - sizes[b], 0)
            a_first = (
                _mix_bits(_mix_bits(a) + b) / 2**64 * (upper - lower)
                < probs[a] * sizes[a] - lower
            )
            first, second = (a, b) if a_first else (b, a)
            probs[first], probs[second] = (
                min(total / sizes[first], 1),
                max(total - sizes[first], 0) / sizes[second],
            )
        return [leaf for leaf in leaves if 0 < probs[leaf] < 1]

    queue = reduce_subtree(sorted_leaves[len(reserve) :], 63) + reserve[::-1]
    while queue:
        total = sum(probs[leaf] * sizes[leaf] for leaf in queue)
        leaf, *queue = queue
        remaining_size = sum(map(sizes.get, queue))
        error_if_selected = max(sizes[leaf] - total, 0)
        error_if_skipped = max(total - remaining_size, 0)
        is_unconstrained = error_if_selected == error_if_skipped == 0
        probs[leaf] = (
            _mix_bits(leaf) / 2**64 < probs[leaf]
            if is_unconstrained
            else error_if_selected <= error_if_skipped
        )
        probs |= {
            other: (total - probs[leaf] * sizes[leaf]) / remaining_size
            for other in queue
        }
    return {leaf for leaf in sizes if probs[leaf] >= 1}
