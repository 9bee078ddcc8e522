"""Brute-force reference implementations of the operators. Documents are (id, text) pairs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def line_dedup(docs):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(WHITE_SPACE)] |= {doc_id} - {None}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [lower(line).strip(WHITE_SPACE) for line in lines]
        dropped_keys = {
            key
            for key in keys
            if len(key) >= 40
            and len(doc_ids_by_line[key]) >= 5
            and max(doc_ids_by_line[key]) != doc_id
        }
        retained_lines = [
            line for line, key in zip(lines, keys) if key not in dropped_keys
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), sha256(
            "\n".join(retained_lines)
        )


def quality_measures(docs):
    for doc_id, text in docs:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        counts = Counter(ngrams(words, 5))
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams(words, 5))
            if counts[ngram] > 1
            for n in range(5)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), len(repeated_positions), failed


def fingerprint(text):
    words = split_words(lower(text))
    shingles = [" ".join(ngram) for ngram in ngrams(words, min(4, len(words))) if ngram]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return sum(
        2 ** (63 - position)
        for position, bits in enumerate(bit_columns)
        if 2 * bits.count("1") > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within the given Hamming distance."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def simhash_groups(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = find_connected_components([value for _, value in fingerprints], 4)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if other in components[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def remove_repeated_substrings(docs, min_length):
    """Yield (id, removed spans, retained bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        hash(text[offset : offset + min_length])
        for text in texts
        for offset in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            if counts[hash(text[offset : offset + min_length])] > 1:
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def substring_dedup(docs):
    for doc_id, spans, retained_bytes in remove_repeated_substrings(docs, 200):
        n_removed = sum(end - start for start, end in spans)
        yield doc_id, len(retained_bytes) + n_removed, n_removed, len(spans), sha256(
            retained_bytes
        )


def shaped_secrets(docs):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for doc_id, text in docs:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        yield doc_id, *(
            sum(span[0] == kind for span in spans) for kind in rules
        ), sha256(serialized_spans)


def compute_contamination(docs, benchmark_items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in filter(None, ngrams(tokenize(text), min(13, len(tokenize(text))))):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= set(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        ids_hash = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), ids_hash, len(
            hit_positions
        ) > 0 and 20 * len(hit_positions) >= len(words)
