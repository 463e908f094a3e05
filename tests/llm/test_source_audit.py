"""The audit of sources against a plain computation, on documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tidemark.llm.source_audit import audit_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, share string"


def _plain(rows, least_docs, ranks):
    """The same result by comparing all terms of all pairs of sources."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            whole = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (whole + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in names}
        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(own[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found, last in (("pair", pairs, len(pairs)), ("term", terms, ranks)):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:last])}
    return out


def _rows(draws, n):
    words = [f"{a}{b}" for a in "aeiouäßñ" for b in ("Lor", "ta", "", "ÉN", "K", "\U0001F600x")]
    for i in range(n):
        source = draws.choice(["hot"] * 4 + ["b", "c", "d", None])
        pool = words if source == "hot" else words[:draws.randrange(5, 40)]
        text = " ".join(draws.choice(pool) + draws.choice(["", ",", "-x", "3\n", "\x00"]) for _ in range(draws.randrange(60)))
        yield i, text, draws.choice(["en", "de", None]), source, "own", None


def test_matches_a_plain_computation(spark):
    rows = [*_rows(random.Random(5), 250), (900, None, "en", "silent", None, None), (901, "", "fr", "one", None, None),
            (902, " ".join(f"rare{chr(97 + i % 26)}" for i in range(3000)), "xx", "long", None, None), (903, "12 !", "xx", "other", None, None)]
    rows += rows[:20]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least_docs, ranks in ((10, 7), (1, 50)):
        found = [tuple(r) for r in audit_sources(frame, least_docs).ranked(ranks).collect()]
        assert len(found) == len(set(found)) and set(found) == _plain(rows, least_docs, ranks)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).ranked().count() == 0
