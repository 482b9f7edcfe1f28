"""Brute-force reference implementations of the corpus operators. Input rows start with (doc_id, text)."""

import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def sliding_windows(items, size):
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def covered(starts, size):
    return {pos for start in starts for pos in range(start, start + size)}


def runs(positions):
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def collect_row_counts(df, *columns):
    """Collect a DataFrame into a multiset of row tuples, converting nested arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        to_hashable(row) for row in df.select(*columns or df.columns).collect()
    )


def simhash(text, shingle_words=3):
    words = split_words(lower(text))
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(fingerprints, radius):
    """Map each ID to the smallest ID in its component, linking fingerprints within Hamming distance `radius`."""
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in components
                    and (fingerprint ^ fingerprints[node]).bit_count() <= radius
                ):
                    components[candidate] = root
                    queue.append(candidate)
    return components


def remove_duplicate_passages(rows, window):
    """Yield (doc_id, deduplicated text, word count, removed word count, removed spans) for each row."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for passage in sliding_windows(words, window):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, words in tokenized:
        duplicate_starts = (
            start
            for start, ngram in enumerate(sliding_windows(words, window))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        )
        removed = covered(duplicate_starts, window)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed), tuple(runs(removed))


def remove_duplicate_bytes(rows, length):
    """Yield (doc_id, deduplicated bytes, byte count, removed byte count, removed spans) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    ngram_counts = Counter(
        ngram
        for doc_id, data in encoded
        if doc_id is not None
        for ngram in sliding_windows(data, length)
    )
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(sliding_windows(data, length)):
            if doc_id is not None and ngram_counts[ngram] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), len(data), sum(removal_mask), spans


def remove_duplicate_lines(rows, min_lines, dedup_single_lines=True):
    """Yield (doc_id, deduplicated text, line count, removed count, removed line numbers, count removed in runs).

    Document IDs must be unique.
    """
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        lines = [] if text is None else text.split("\n")
        nonblank = [
            (number, line.strip(" \t\v\f\r"))
            for number, line in enumerate(lines)
            if split_words(line)
        ]
        removed, removed_in_runs = set(), set()
        for run in sliding_windows(nonblank, min_lines) + (
            sliding_windows(nonblank, 1) if dedup_single_lines and min_lines > 1 else []
        ):
            if (content := tuple(line for _, line in run)) in seen:
                removed.update(line_numbers := range(run[0][0], run[-1][0] + 1))
                removed_in_runs.update(line_numbers if len(run) == min_lines else ())
            seen.add(content)
        deduped_text = text and "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
        yield doc_id, deduped_text, len(lines), len(removed), tuple(
            sorted(removed)
        ), len(removed_in_runs)


def find_base_secrets(text):
    """Return (kind, start, end) for each secret matched by the base rules, sorted by start and then kind."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return tuple(sorted(findings, key=lambda finding: finding[1]))


def compute_quality_metrics(text):
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag any base rule failure."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    n_repeated = len(
        covered(
            (
                start
                for start, ngram in enumerate(sliding_windows(words, 5))
                if ngram_counts[ngram] > 1
            ),
            5,
        )
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_base_rule = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        fails_base_rule,
    )


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def compute_contamination(rows, benchmark_items, window):
    """Yield (doc_id, word count, contaminated word count, matched item IDs) for each row."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(
            extract_terms(text), min(window, len(extract_terms(text))) or 1
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        terms = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(terms, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(terms), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def find_proximity_matches(terms, phrase, slop):
    """Return the positions covered by the shortest phrase match from each start, allowing `slop` extra words."""
    matched_positions = set()
    for start in (pos for pos, term in enumerate(terms) if term == phrase[0]):
        remaining = list(phrase)
        for pos in range(start, min(start + len(phrase) + slop, len(terms))):
            remaining = remaining[terms[pos] == remaining[0] :]
            if not remaining:
                matched_positions.update(range(start, pos + 1))
                break
    return matched_positions
