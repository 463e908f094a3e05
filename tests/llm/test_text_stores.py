"""Encodings, indexes and extraction: exact round trips and plain searches to compare with."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.contamination import benchmark_passages, build_index, contamination
from tidemark.llm.neighbours import build_graphs, nearest_neighbours
from tidemark.llm.page_text import extract_text, main_text
from tidemark.llm.pieces import Pieces, decode_pieces, encode_pieces
from tidemark.llm.token_records import CachedEncoder, TokenFile, frame, read_token_records, unframe, write_token_records
from tidemark.llm.word_codes import WordCodes

ODD = ["a", "B", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "1", "!", "▁", "word", "日", "\r\n", "👍", "<s>",
       "<|endoftext|>", "\x00"]


def _odd_texts(n):
    draws = random.Random(9)
    return [None, ""] + ["".join(draws.choices(ODD, k=draws.randrange(12))) for _ in range(n)]


def test_pieces_decode_to_the_same_text(spark):
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = _odd_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs, pieces), pieces).collect()}
    assert out == dict(enumerate(texts))


def _new_words(n):
    draws = random.Random(5)
    return ["".join(draws.choices("etaoinshrdluéç", k=draws.randrange(1, 20))) for _ in range(n)]


def test_words_in_use_are_not_learned_again():
    learned = []

    def learn(words):
        learned.extend(words)
        return [w.upper() for w in words]

    codes = WordCodes(learn, bytes.upper, b"\n", size=100)
    for word in _new_words(1000):
        text = f"the {word}, of\nall".encode()
        assert codes.encode([text, b"two  spaces", b""], [False] * 3) == [text.upper(), b"TWO  SPACES", b""]
    assert learned.count(b"the") == learned.count(b" of") == learned.count(b"all") == 1
    assert len(codes.recent) + len(codes.older) < 120


def test_known_words_cost_little():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = CachedEncoder(source.read())
    words, draws = _new_words(50_000), random.Random(3)
    texts = [" ".join(draws.choices(words, k=500)) for _ in range(1000)]
    data = [t.encode() for t in texts]
    encoder.encode(data)
    begin = time.process_time()
    codes = encoder.encode(data)
    middle = time.process_time()
    plain = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    end = time.process_time()
    assert codes == [np.array(p.ids, encoder.kind).tobytes() for p in plain]
    assert middle - begin < (end - middle) / 10


def test_token_records_equal_the_plain_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = _odd_texts(400)
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(texts)] + [(None, "x")], "doc_id bigint, text string")
    written = write_token_records(docs, path, end_id=2)
    rows = sorted(read_token_records(written).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(1 - len(texts), 1)]
    start = 0
    for row in rows:
        text = "x" if row.doc_id is None else texts[-row.doc_id] or ""
        expected = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)
    first = written.where("n_tokens > 0").first()
    file = TokenFile(first.folder, first.shard)
    in_order = [ids for _, run in file.runs() for ids in run]
    assert all((file[k] == in_order[k]).all() for k in reversed(range(len(file))))


def test_damaged_records_are_refused():
    data = bytearray(frame(b"payload"))
    assert bytes(unframe(memoryview(bytes(data)), 0)[0]) == b"payload"
    for at in (0, 14):
        broken = bytearray(data)
        broken[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            unframe(memoryview(bytes(broken)), 0)


def test_benchmark_windows_equal_a_plain_search(spark):
    draws = random.Random(2)
    items = [(i, " ".join(draws.choices("abcdefgh", k=n))) for i, n in enumerate([15, 10, 12, 4, 1])]
    items += [(5, None), (6, "?!"), (None, "zz yy"), (0, "xx vv uu")]
    docs = []
    for i in range(60):
        words = draws.choices("klmnop", k=30)
        words[draws.randrange(30):0] = (draws.choice(items)[1] or "").split()
        words += (items[i % 9][1] or "").split()
        docs.append((i, ", ".join(words).upper()))
    docs += [(100, None), (101, ""), (7, "xx vv uu zz")]
    schema = "doc_id bigint, text string"
    out = contamination(spark.createDataFrame(docs, schema), spark.createDataFrame(items, "item_id int, text string"))
    expected = []
    for i, text in docs:
        words, hit, found = re.findall(r"\w+", (text or "").lower()), set(), set()
        for item, phrase in items:
            own = re.findall(r"\w+", phrase or "")
            size = min(10, len(own))
            for a in range(len(own) - size + 1 if own else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == own[a:a + size]:
                        hit.update(range(b, b + size))
                        found.add("" if item is None else str(item))
        expected.append((i, len(words), len(hit), sorted(found), bool(hit)))
    assert sorted(map(tuple, out.collect())) == sorted(expected)


def test_proximity_matches(spark):
    index = build_index(spark.createDataFrame([(1, "red and green and blue"), (2, "blue one two three red")], "doc_id bigint, text string"))
    item = spark.createDataFrame([("x", "red green blue")], "item_id string, text string")
    assert benchmark_passages(index, item).count() == 0
    assert [(r.document, r.item_id) for r in benchmark_passages(index, item, slack=2).collect()] == [(0, "x")]


def test_neighbours_equal_brute_force(spark):
    draws = np.random.default_rng(1)
    vectors = draws.normal(size=(600, 8)).round(1)
    vectors[200:400] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (None, [1.0] * 8), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    out = nearest_neighbours(build_graphs(table, shard_rows=150), table.where("vec_id % 20 = 0 or vec_id > 999")).collect()
    found = {}
    for r in out:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, ranks in found.items():
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort([np.arange(600), distances]) if i != q][:10]
        hits += len({v for v, _ in ranks.values()} & set(nearest))
        assert all(s == distances[v] for v, s in ranks.values()) and sorted(ranks) == list(range(1, 11))
    assert hits >= 0.95 * 10 * len(found)
    assert nearest_neighbours(build_graphs(table.limit(0)), table).count() == 0


PROSE = "This is the story, long enough to stand out from what surrounds it on the page, as articles do. " * 3


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>&lt;b&gt; &amp;\n ok", "<b> & ok"),
    (f"<body><header>Site</header><nav><a href=/>Home</a></nav><main><h1>Title</h1><p>{PROSE}<p>Short.</p>"
     f"<form>Name</form><div class='comments'><p>{PROSE}</div></main><aside>More</aside><footer>&copy;</footer>",
     f"Title\n{PROSE.strip()}\nShort."),
    (f"<div id=top><a href=/a>Menu one</a></div><div id=content><h2>News</h2><p>{PROSE}</p><p>End.</p></div>"
     f"<div class='cookie-notice'>{PROSE}</div><script>'<p>no</p>'</script>", f"News\n{PROSE.strip()}\nEnd."),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<article class='post category-cookies'><p>{0}</article>",
    "<div class='content has-sidebar'><p>{0}</div><div class=sidebar>Side</div>",
    "<div class='has-sidebar'><article><p>{0}</article><div class=sidebar>Side</div></div>",
    "<div class='content has-sidebar'><p>{0}</div><div id=comments><p>{0}<p>{0}</div>",
])
def test_a_marked_word_does_not_hide_the_article(page):
    assert main_text(page.format(PROSE)) == PROSE.strip()


def test_text_beside_the_longest_part_stays():
    links = "".join(f"<li><a href=/{i}>A long title of the work that is cited here, part {i}</a></li>" for i in range(3))
    menu = "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(4))
    page = f"<header><h1>Title</h1></header><div><ul>{menu}</ul><p>Intro.</p><section><p>{PROSE * 5}</p></section><p>End.</p><ul>{links}</ul></div>"
    lines = main_text(page).split("\n")
    assert [lines[0], lines[2]] == ["Intro.", "End."] and len(lines) == 6 and lines[3].startswith("A long title")


@pytest.mark.parametrize("part, lines", [
    ("<h2 id='related-work'>Related work</h2><p>Others.</p>", ["Related work", "Others."]),
    ("<h2 id='share'>Share</h2><p>Half.</p>", ["Share", "Half."]),
    ("<section id='related-work'><p>Others.</p></section>", ["Others."]),
    ("<p>Open the <span class='menu'>File</span> menu.</p>", ["Open the File menu."]),
    ("<div class='related-posts'><p>More to read.</p></div>", []),
    ("<section id='comments'><article class='comment-body'><p>{0}{0}{0}{0}{0}{0}</p></article></section>", []),
])
def test_only_whole_names_hide_a_part_of_an_article(part, lines):
    page = f"<article><h1>Title</h1><p>{PROSE}</p>{part.format(PROSE)}<p>End.</p></article>"
    assert main_text(page).split("\n") == ["Title", PROSE.strip(), *lines, "End."]


def test_links_between_paragraphs_stay():
    links = "".join(f"<li><a href=/{i}>Part {i}</a></li>" for i in range(3))
    assert main_text(f"<div><ul>{links}</ul><p>{PROSE}</p><ul>{links}</ul><p>{PROSE}</p><ul>{links}</ul></div>").split("\n") == [
        PROSE.strip(), "Part 0", "Part 1", "Part 2", PROSE.strip()]


def test_a_form_around_the_page_does_not_hide_it():
    assert main_text(f"<form id=page><main><p>{PROSE}</p><form>Name</form></main></form>").startswith(PROSE.strip())
    assert main_text("<form><p>Name</p></form>") == ""


def test_deep_nesting_takes_time_in_proportion():
    begun = time.process_time()
    assert main_text("<div>word" * 8000).count("word") == 8000
    assert time.process_time() - begun < 3


def test_extraction_keeps_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a<br>b</p>", "old"), (2, None, None, "old")], "page_id int, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages, ["page_id", "url"]).collect())) == [(1, "u", "a b"), (2, None, "")]
    named = pages.withColumnRenamed("url", "main_text")
    assert sorted(extract_text(named).columns) == ["html", "main_text", "page_id", "text"]
