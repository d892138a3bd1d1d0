"""Plain Python reference implementations that follow the corpus operators' definitions directly."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


def find_strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_terms = (
            digit * (1 + idx % 2)
            for idx, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_duplicate_window_starts(
    sequences: Mapping[int, Sequence], width: int
) -> dict[int, set[int]]:
    """Return, for each sequence, the start offsets of windows already seen earlier in the corpus."""
    seen = set()
    duplicate_starts = {doc_id: set() for doc_id in sequences}
    for doc_id in sorted(sequences):
        for start, window in enumerate(sliding_windows(sequences[doc_id], width)):
            if window in seen:
                duplicate_starts[doc_id].add(start)
            seen.add(window)
    return duplicate_starts


def remove_duplicate_word_spans(texts: Texts, width: int) -> dict[int, list[str]]:
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    deduplicated = {}
    for doc_id, starts in find_duplicate_window_starts(words, width).items():
        removed = {start + offset for start in starts for offset in range(width)}
        deduplicated[doc_id] = [
            word for idx, word in enumerate(words[doc_id]) if idx not in removed
        ]
    return deduplicated


def remove_duplicate_line_spans(
    texts: Texts, width: int, close_gaps: bool = False
) -> dict[int, str]:
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    nonblank_indices = {
        doc_id: [idx for idx, line in enumerate(doc_lines) if split_words(line)]
        for doc_id, doc_lines in lines.items()
    }
    stripped_lines = {
        doc_id: [lines[doc_id][idx].strip(" \t\v\f\r") for idx in doc_indices]
        for doc_id, doc_indices in nonblank_indices.items()
    }
    deduplicated = {}
    for doc_id, starts in find_duplicate_window_starts(stripped_lines, width).items():
        indices = nonblank_indices[doc_id]
        removed = {
            idx
            for start in starts
            for idx in range(indices[start], indices[start + width - 1] + 1)
        }
        if close_gaps:
            removed |= {
                idx
                for pair in sliding_windows(indices, 2)
                if removed.issuperset(pair)
                for idx in range(*pair)
            }
        deduplicated[doc_id] = "\n".join(
            line for idx, line in enumerate(lines[doc_id]) if idx not in removed
        )
    return deduplicated


def cluster_near_duplicates(
    texts: Texts, width: int = 5, threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Cluster by Jaccard similarity and return each document's id, cluster id and degree, sorted by id."""
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    shingle_sets = {
        doc_id: set(sliding_windows(doc_words, min(width, len(doc_words))))
        for doc_id, doc_words in words.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    neighbours = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        similarities = {
            other_id: n / (len(shingles) + len(shingle_sets[other_id]) - n)
            for other_id, n in overlaps.items()
        }
        neighbours[doc_id] = [
            other_id
            for other_id, similarity in similarities.items()
            if similarity >= threshold
        ]

    cluster_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(texts)
    ]


def extract_alphabetic_tokens(text: str | None) -> list[str]:
    return re.findall(
        "[a-z\u00c0-\u00ff]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def spelling_groups(
    tokens: Sequence[str], min_letters: int = 7, dominance: int = 10
) -> list[tuple]:
    """Group spelling variants by enumerating every single-character edit.

    Return each word with its canonical form, root, count, number of neighbours and canonical form's count.
    """
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if n >= 2 and len(word) >= min_letters
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    canonical = {}
    for word in counts:
        positions = range(len(word) + 1)
        edits = {
            word[:pos] + letter + word[pos + n_deleted :]
            for pos in positions
            for letter in alphabet
            for n_deleted in (0, 1)
        }
        neighbours[word] = sorted(
            (edits & counts.keys()) - {word}, key=lambda other: (-counts[other], other)
        )
        if neighbours[word] and counts[neighbours[word][0]] >= dominance * counts[word]:
            canonical[word] = neighbours[word][0]

    def find_root(word: str) -> str:
        return find_root(canonical[word]) if word in canonical else word

    return [
        (
            word,
            canonical.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(canonical.get(word)),
        )
        for word in sorted(counts)
    ]


def compute_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Compute trie node statistics for every conversation prefix. Conversations are ordered (role, text) turns."""
    conv_ids_by_prefix = defaultdict(list)
    n_children = Counter()
    n_leaves = Counter()
    saved_words = Counter()
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = conv_ids_by_prefix[prefix], prefix[:-1]
        n_leaves[prefix] += not n_children[prefix]
        saved_words[prefix] += (
            (len(conv_ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(conv_ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_words[prefix],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                conv_ids_by_prefix[parent][0] if prefix else None,
                *stats,
            )
        )
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[prefix]
        saved_words[parent] += saved_words[prefix]
    return sorted(rows)


def compute_leak_overlaps(
    text: str, question: str, answer: str
) -> list[float | None] | None:
    """Return a leaked item's question and answer overlaps, scanning all spans for the first with maximum coverage."""
    words, parts, best_coverage = text.split(), [question.split(), answer.split()], None
    n_words = sum(map(len, parts))
    for span_start in range(len(words)):
        coverage = []
        for part in parts:
            width = min(4, len(part))
            ngrams = set(
                sliding_windows(
                    words[span_start : span_start + 2 * n_words + 16 + width - 1], width
                )
            )
            starts = [
                start
                for start, ngram in enumerate(sliding_windows(part, width))
                if ngram in ngrams
            ]
            coverage.append(
                len({start + offset for start in starts for offset in range(width)})
            )
        has_leaked_part = any(
            len(part) >= 4 and n_covered / len(part) >= 0.6
            for n_covered, part in zip(coverage, parts)
        )
        if (
            sum(coverage) == n_words or (sum(coverage) >= 10 and has_leaked_part)
        ) and sum(coverage) > sum(best_coverage or []):
            best_coverage = coverage
    return best_coverage and [
        n_covered / len(part) if part else None
        for n_covered, part in zip(best_coverage, parts)
    ]


def run_co_training(
    views: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_rounds: int,
    confidence: float,
) -> np.ndarray:
    """Run two-view co-training and return each row's predicted probability. NaN labels mark unlabelled rows."""

    def sigmoid(log_odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-log_odds))

    def fit(
        features: np.ndarray, targets: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        def build_design_matrix(samples: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [samples - features.mean(axis=0, dtype=float), np.ones(len(samples))]
            )

        x, weights = build_design_matrix(features), np.zeros(
            build_design_matrix(features).shape[1]
        )
        for _ in range(200):
            p = sigmoid(x @ weights)
            hessian = (x.T * p * (1 - p)) @ x + 0.3 * np.eye(len(weights))
            weights += 0.2 * np.linalg.solve(
                hessian, x.T @ (targets - p) - 0.3 * weights
            )
        return lambda samples: build_design_matrix(samples) @ weights

    is_labelled = ~np.isnan(labels)
    fold = np.where(is_labelled, (is_labelled.cumsum() - 1) % 3, -1)
    view_labels = {name: labels.copy() for name in views}
    is_assigned = is_labelled.copy()
    for _ in range(n_rounds + 1):
        margins, calibrated_oof = {}, []
        for name, features in views.items():
            train_masks = [
                ~np.isnan(view_labels[name]) & (fold != held_out_fold)
                for held_out_fold in range(4)
            ]
            *fold_logits, full_logits = (
                fit(features[mask], view_labels[name][mask])(features)
                for mask in train_masks
            )
            oof_logits = np.choose(
                fold[is_labelled], [logits[is_labelled] for logits in fold_logits]
            )
            calibrate = fit(oof_logits, labels[is_labelled])
            margins[name] = calibrate(full_logits)
            calibrated_oof.append(calibrate(oof_logits))
        is_unassigned = ~is_assigned
        for teacher, student in zip(views, reversed(views)):
            is_confident = is_unassigned & (
                sigmoid(np.abs(margins[teacher])) >= confidence
            )
            view_labels[student][is_confident] = margins[teacher][is_confident] > 0
            is_assigned |= is_confident
    return sigmoid(
        fit(np.column_stack(calibrated_oof), labels[is_labelled])(
            np.column_stack(list(margins.values()))
        )
    )
