"""The operators stated plainly, for comparison on small tables of (doc_id, text)."""

import re
from collections import defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(0x41, 0x5B)}


def lower(text):
    return (text or "").translate(LOWER)


def without_repeated_lines(rows, min_docs=2, min_chars=10):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or min(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def without_repeated_passages(rows, window=50):
    words = {doc_id: SPACED.findall(text or "") for doc_id, text in rows}
    earliest = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - window + 1):
            earliest.setdefault(tuple(words[doc_id][i:i + window]), doc_id)
    out = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if earliest[tuple(own[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out[doc_id] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    return out


def shingle_set(text, ngram):
    words = SPACED.findall(lower(text))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + ngram]) for i in range(max(1, len(words) - ngram + 1)))


def similar_groups(rows, ngram=3, percent=90):
    sets = {doc_id: shingle_set(text, ngram) for doc_id, text in rows}
    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for gram in own:
            holders[gram].append(doc_id)
    group = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for doc_id, own in sets.items():
        shared = defaultdict(int)
        for gram in own:
            for other in holders[gram]:
                shared[other] += 1
        for other, n in shared.items():
            if other != doc_id and 100 * n >= percent * (len(own) + len(sets[other]) - n):
                a, b = sorted((root(doc_id), root(other)))
                group[b] = a
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}


def benchmark_hits(rows, items, window=10):
    held = defaultdict(set)
    for item_id, text in items:
        words = PLAIN.findall(lower(text))
        for i in range(max(1, len(words) - window + 1)) if words else ():
            held[tuple(words[i:i + window])].add(str(item_id))
    sizes = {len(w) for w in held}
    out = {}
    for doc_id, text in rows:
        words, hit, found = PLAIN.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (here := tuple(words[i:i + size])) in held:
                    hit.update(range(i, i + size))
                    found |= held[here]
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def phrase_places(text, phrases):
    words = PLAIN.findall(lower(text))
    return len(words), sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def notice_blocks(text, notices, containment):
    """Joined runs of as many words as a notice has that hold enough of its words."""
    words, out = PLAIN.findall(lower(text)), set()
    for label, notice in notices.items():
        wanted = PLAIN.findall(lower(notice))
        reach = min(len(wanted), len(words))
        held = {i: len(set(words[i:i + reach]) & set(wanted)) for i in range(len(words) - reach + 1)}
        run = []
        for i in [*(i for i, n in held.items() if n >= containment * len(set(wanted)) - 1e-9), None]:
            if run and (i is None or i - run[-1] >= reach):
                out.add((label, run[0], run[-1] + reach, round(max(held[j] for j in run) / len(set(wanted)), 9)))
                run = []
            run.append(i)
    return out
