"""Plain-Python versions of the text operators, for small inputs."""

import re
from collections import Counter, defaultdict

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall((text or "").encode())


def near_components(rows):
    """Set size and component of each identifier, by comparing all pairs that share a shingle."""
    sets, root = {}, {}
    for i, text in rows:
        w = [x.lower() for x in words(text)]
        sets[i] = frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
        root[i] = i

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


def without_passages(rows, width=35):
    texts = [words(t) for _, t in rows]
    seen = Counter(tuple(w[k : k + width]) for w in texts for k in range(len(w) - width + 1))
    out = []
    for (i, _), w in zip(rows, texts):
        gone = {p for k in range(len(w) - width + 1) if seen[tuple(w[k : k + width])] > 1 for p in range(k, k + width)}
        out.append((i, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
    return out


def passes_luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(digits(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
]


def personal_spans(text):
    found = [
        (m.start(), k, m.end(), name)
        for k, (name, pattern, valid) in enumerate(KINDS)
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def quality(text):
    w = words(text)
    grams = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
    seen = Counter(grams)
    repeated = len({k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(3)})
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(w), sum(len(x.decode()) for x in w), symbols, len(lines) - len(set(lines)), repeated
