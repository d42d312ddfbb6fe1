"""Brute-force reference implementations of the text operators, without Spark."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable

from xxhash import xxh64_intdigest


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_word_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("".join(bits) or "0", 2)


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(list(fingerprints), edges)


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            window = content[start : start + min_length]
            if window in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(content, mask) if not removed))
        )
    return results


def leaks(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple[int, int, list[str]]:
    """Match benchmark n-grams and return the word count, matched word count and item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(ngram_size, len(item_words))
        ngrams = {
            item_words[i : i + n] for i in range(len(item_words) - n + 1) if item_words
        }
        for i in range(len(words) - n + 1):
            if words[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def divergence_report(rows: list[tuple], min_docs: int = 30) -> list[tuple]:
    """Compute L1 distances between sources and each source's distinctive terms, per language.

    Uses dense term distributions built from (lang, source, text) rows.
    """
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab}

    def rank_descending(values: dict[str, int]) -> list[tuple]:
        sorted_keys = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(sorted_keys, 1)]

    report = []
    for lang, by_source in counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= min_docs]
        overall = compute_distribution(sum(by_source.values(), Counter()), vocab)
        profiles = {
            source: compute_distribution(tf, vocab) for source, tf in by_source.items()
        }
        for source, profile in profiles.items():
            others = profiles.keys() - {source}
            distances = {
                s: sum(abs(profile[t] - profiles[s][t]) for t in vocab) for s in others
            }
            source_terms = (term for term in vocab if by_source[source][term])
            excess = {
                t: profile[t] - overall[t]
                for t in source_terms
                if profile[t] > overall[t]
            }
            report += [
                (lang, source, "pair", *row) for row in rank_descending(distances)
            ]
            report += [
                (lang, source, "term", *row) for row in rank_descending(excess)[:50]
            ]
    return report


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_paths = build_merkle_tree(
        [sha256("".join(group)) for group in groups], fanout
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *path]
        for group, path in zip(groups, parent_paths)
        for i in range(len(group))
    ]


def manifest_report(
    rows: list[dict], get_received_text: Callable, fanout: int = 16
) -> list[tuple]:
    """Compute Merkle digests from sorted rows and verify each received text against the root."""

    def hash_row(row: dict) -> str:
        values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
        return sha256(
            "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
        )

    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, hash_row(r))
    ):
        by_source[row["source"] is not None, (row["source"] or "").encode()].append(row)
    groups = [by_source[key] for key in sorted(by_source)]
    trees = [
        build_merkle_tree(list(map(hash_row, source_rows)), fanout)
        for source_rows in groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees], fanout)

    report = []
    for source_rows, (subroot, lower_paths), upper_path in zip(
        groups, trees, upper_paths
    ):
        for row, lower_path in zip(source_rows, lower_paths):
            digest = hash_row(row | {"text": get_received_text(row)})
            for left, right in lower_path + upper_path:
                digest = sha256(left + digest + right)
            proof = sha256(
                "".join(left + right for left, right in lower_path + upper_path)
            )
            report.append(
                (
                    row["doc_id"],
                    hash_row(row),
                    subroot,
                    root,
                    proof,
                    digest,
                    digest == root,
                )
            )
    return report
