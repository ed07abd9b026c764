"""Plain single-machine versions of the operators' results, to compare with on small tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeats(docs, window):
    """(n_words, n_removed, kept, repeats) by key."""
    words = {k: WORD.findall(t or "") for k, t in docs}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - window + 1):
            first.setdefault(tuple(words[k][i:i + window]), k)
    out = {}
    for k, w in words.items():
        spans = []
        for i in range(len(w) - window + 1):
            source = first[tuple(w[i:i + window])]
            if source < k and spans and spans[-1][1:] == (i + window - 1, source):
                spans[-1] = spans[-1][0], i + window, source
            elif source < k:
                spans.append((i, i + window, source))
        copied = min(j for j in words if words[j] == w)
        if copied < k and len(w) >= window:
            spans = [(0, len(w), copied)]
        gone = {i for start, end, _ in spans for i in range(start, end)}
        out[k] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone), spans
    return out


def leaks(docs, items, window):
    """(n_words, hit word numbers, items) by key."""
    def split(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(str(item))
    sizes = {len(x) for x in windows}
    out = {}
    for k, text in docs:
        w, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if these := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= these
        out[k] = len(w), sorted(hit), sorted(found)
    return out


def base_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words, seen, lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    twice = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(twice))


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def personal_data(text):
    """(start, kind number, end) of the four checked kinds."""
    kinds = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+",
             r"\+[0-9][\x20().0-9-]+[0-9]")
    out = []
    for kind, pattern in enumerate(kinds):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def longest_matches(text, items, window):
    """(item, start, end, item_start) of every match that no word on either side extends."""
    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    words, found = split(text), []
    for item, other in ((i, split(t)) for i, t in items):
        least = min(window, len(other))
        for a in range(len(words)):
            for b in range(len(other)):
                if words[a] != other[b] or (a and b and words[a - 1] == other[b - 1]):
                    continue
                n = 0
                while a + n < len(words) and b + n < len(other) and words[a + n] == other[b + n]:
                    n += 1
                if n >= least:
                    found.append((None if item is None else str(item), a, a + n, b))
    return sorted(found, key=repr)


def quality(docs, n_common=20):
    """Distances of each (key, text, lang) from the texts of its language that pass the base rules."""
    stops, rows, texts_with = ".,;:?'\"-()", {}, {}
    for key, text, lang in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        bare = [re.sub("[A-Z]", lambda m: m[0].lower(), w).strip(".,;:!?") for w in words]
        if lang:
            texts_with.setdefault(lang, Counter()).update(set(bare) - {""})
        classes = Counter("lower" if "a" <= c <= "z" else "upper" if "A" <= c <= "Z" else "digit" if "0" <= c <= "9"
                          else "stop" if c in stops else "mark" if c < "\x80" else "other" for c in "".join(words))
        counts = base_counts(text)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        rows[key] = lang or "", len(words), bare, classes, failed
    common = {lang: [w for w, _ in sorted(n.items(), key=lambda x: (-x[1], x[0].encode()))[:n_common]]
              for lang, n in texts_with.items()}

    def share(counts):
        return {k: n / sum(counts.values()) for k, n in counts.items()}

    histograms = {key: (share(classes), share(Counter(w if w in common[lang] else None for w in bare)) if lang else {})
                  for key, (lang, _, bare, classes, _) in rows.items()}

    def distance(p, q):
        return math.sqrt(max(0.0, sum(a * math.log2(2 * a / (a + b)) for x, y in ((p, q), (q, p)) for k in x
                                      if (a := x[k]) > 0 for b in [y.get(k, 0.0)]) / 2))

    out = {}
    for key, (lang, n, _, _, failed) in rows.items():
        alike = [histograms[k] for k, r in rows.items() if r[0] == lang and r[1] >= 20 and not r[4]]
        far = [distance(mine, {k: sum(h[i].get(k, 0) for h in alike) / len(alike) for k in set().union(*(h[i] for h in alike))})
               if alike else None for i, mine in enumerate(histograms[key])]
        bad = bool(alike) and ((n >= 10 and far[0] > 0.2 + 1 / math.sqrt(n)) or (n >= 20 and far[1] > 0.2 + 1.2 / math.sqrt(n)))
        out[key] = far[0], far[1], not failed and not bad
    return out
