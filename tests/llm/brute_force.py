"""Plain Python reference implementations of the operators. Documents are (doc_id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD_PATTERN.findall(text or "")


def place(doc_id):
    return math.inf if doc_id is None else doc_id


def windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def meets_jaccard_threshold(left, right, threshold):
    min_similarity = Fraction(str(threshold))
    overlap = len(left & right)
    return (
        overlap * min_similarity.denominator
        >= (len(left) + len(right) - overlap) * min_similarity.numerator
    )


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated = {
        start + i
        for start, ngram in enumerate(windows(tokens, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def without_similar_lines(docs, threshold):
    """Map each distinct document to its text with near-duplicate lines removed. Different texts must not share an id."""
    seen_by_size, cleaned = defaultdict(set), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: place(doc[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(words(line))
            sizes = range(
                int(len(tokens) * threshold), int(len(tokens) / threshold) + 2
            )
            candidates = (
                other
                for size in sizes
                for other in seen_by_size[size]
                if len(tokens & other) >= sizes.start
            )
            if not tokens or not any(
                meets_jaccard_threshold(tokens, other, threshold)
                for other in candidates
            ):
                retained_lines.append(line)
            seen_by_size[len(tokens)].add(tokens)
        cleaned[doc_id, text] = None if text is None else "\n".join(retained_lines)
    return cleaned


def remove_repeated_spans(docs, width):
    """Return each document's words after removing spans seen in an earlier document, in the order of `docs`."""
    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: place(doc[0])):
        for ngram in windows(words(text), width):
            first_seen.setdefault(ngram, place(doc_id))
    retained_words = []
    for doc_id, text in docs:
        starts = [
            start
            for start, ngram in enumerate(windows(words(text), width))
            if first_seen[ngram] < place(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        retained_words.append(
            [
                word
                for position, word in enumerate(words(text))
                if position not in removed
            ]
        )
    return retained_words


def cluster_near_duplicates(docs, threshold=0.8, width=5):
    """Cluster documents by shingle Jaccard similarity and return (doc_id, class_id, n_links) for each."""
    shingle_sets = [
        set(windows(words(text), width)) or {tuple(words(text))} for _, text in docs
    ]
    adjacency = [[] for _ in docs]
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            if not shingles.isdisjoint(shingle_sets[j]) and meets_jaccard_threshold(
                shingles, shingle_sets[j], threshold
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)
    cluster_ids = {}
    for root in sorted(range(len(docs)), key=lambda node: place(docs[node][0])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = docs[root][0]
                stack.extend(adjacency[node])
    return [
        (doc_id, cluster_ids[node], len(adjacency[node]))
        for node, (doc_id, _) in enumerate(docs)
    ]


def find_basic_secrets(text):
    """Return (kind, start, end) for each match of the three basic secret patterns."""
    text = text or ""
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_inner_products(queries, candidates, k):
    """Return the top k (query_id, rank, vec_id, score) rows per query, given (vec_id, integer vector) pairs."""
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return results
