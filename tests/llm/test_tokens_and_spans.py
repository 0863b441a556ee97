"""Tokens against the tokenizer libraries, spans against plain patterns, page texts."""

import itertools
import random
import re
import struct
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplake.llm import (
    block_lstm, page_text, personal_data, piece_lattice, secret_scan, token_counts, token_files)
from shoplake.llm.chunks import ChunkCache
from shoplake.session import new_run_folder
from tests.llm.conftest import ODD_TEXTS, PROSE

STRANGE = [*filter(None, ODD_TEXTS), "a\x1cb c  d\t e", "it's <|endoftext|> we'll", "Σίσυφος İx. क़.", "漢字 😀!"]


def test_token_counts(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library, counter = Tokenizer.from_file(path), token_counts.MergeCounter(open(path).read())
    for text in STRANGE:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    for row in token_counts.count_tokens(odd_docs, path, limit=5).collect():
        assert row.over_limit == (row.n_tokens > 5)


def test_token_files_round_trip(spark, odd_docs, tokenizer_dir):
    path, folder = f"{tokenizer_dir}/word_bpe_49k.json", new_run_folder(spark, "tokens")
    library = Tokenizer.from_file(path)
    encoder = token_files.WordEncoder(library)
    for text in STRANGE:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    token_files.write_tokens(odd_docs, path, folder)
    tokens = token_files.read_tokens(spark, folder)
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in odd_docs.collect())
    assert all(r.ids[-1] == 1 and len(r.ids) == r.n_tokens for r in rows)
    sums = {(r.start, r.ids_crc32) for r in token_files.token_checksums(tokens).collect()}
    assert sums == {(r.start, zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids))) for r in rows}
    plan = tokens.select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan


def test_a_word_is_remembered_once_however_it_is_written(tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    encoder = token_files.WordEncoder(library)
    # The last h has a line below, which only the small letter joins with.
    for text in ("Harbour HARBOUR harbour", "ΟΔΟΣ οδοσ", "H\u0331", "a\x1cb", "<|ENDOFTEXT|> <|endoftext|>"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert set(encoder.cache) == {"harbour", "οδοσ"}


#: Plain English, unlike the made-up texts of the samples.
ENGLISH = (PROSE + " Engineers who build distributed systems learn early that every machine fails in the end. "
           "They keep several copies of each record, compare them from time to time, and repair whatever "
           "has been lost before anybody notices. It is patient work, and most of it happens at night.")


@pytest.fixture(scope="module")
def lattice(tokenizer_dir):
    return piece_lattice.PieceLattice(SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model"), n_best=4)


def every_way(lattice, text):
    """(score, ids) of all ways to cut a short text."""
    if not text:
        return [(0.0, [])]
    heads = [([lattice.pieces[text[:end]][0]], end) for end in range(1, len(text) + 1) if text[:end] in lattice.pieces]
    if text[0] not in lattice.pieces:
        heads.append(([lattice.byte_ids[b] for b in text[0].encode()], 1))
    return [(lattice.score(ids) + score, ids + rest) for ids, end in heads
            for score, rest in every_way(lattice, text[end:])]


def test_n_best_ways_against_all_ways(lattice):
    rng = random.Random(1)
    for _ in range(80):
        text = "".join(rng.choices("thea nd é漢\n.", k=rng.randint(1, 9)))
        normal, own = lattice.model.normalize(text), lattice.model.encode(text)
        ways = every_way(lattice, normal)
        assert np.allclose([score for score, _ in lattice.paths(normal, 4)], sorted((w[0] for w in ways), reverse=True)[:4])
        ids, others = lattice.encode(text)
        assert ids == own and lattice.decode(ids) == text
        found = [piece_lattice.with_changes(ids, changes) for _, changes in others]
        assert len({*map(tuple, found), tuple(own)}) == len(found) + 1 == min(4, len(ways))
        assert all(way in [w[1] for w in ways] for way in found)
        if max(ways)[1] == own:
            lost = sorted(lattice.score(own) - w[0] for w in ways)[1:4]
            assert np.allclose([loss for loss, _ in others], lost)


@pytest.mark.parametrize("n_best", [2, 4])
def test_other_ways_are_the_likeliest_of_all(lattice, n_best):
    """Also where the first words can be cut otherwise without loss, and where the model's way isn't the best."""
    lattice, rng = piece_lattice.PieceLattice(lattice.model, n_best), random.Random(2)
    better = 0
    for _ in range(60):
        text = " ".join("".join(rng.choices("theandr", k=rng.randint(1, 4))) for _ in range(3))
        own, others = lattice.encode(text)
        ways = sorted((-score, ids) for score, ids in every_way(lattice, lattice.model.normalize(text)) if ids != own)
        assert np.allclose([loss for loss, _ in others], [lattice.score(own) + way[0] for way in ways[:n_best - 1]])
        for loss, changes in others:
            assert np.isclose(loss, lattice.score(own) - lattice.score(piece_lattice.with_changes(own, changes)))
        better += others[0][0] < 0
    assert 0 < better < 60


def test_cache_keeps_what_was_used_lately():
    computed = []
    cache = ChunkCache(lambda chunk: computed.append(chunk) or len(chunk), max_chunks=10)
    for i in range(100):
        assert cache["often"] == 5 and cache[f"{i}"] == len(f"{i}")
        assert len(cache) + len(cache.older) <= 10
    assert computed.count("often") == 1


def test_best_way_is_mostly_the_models_own(lattice):
    """Both cut at least 95 in 100 words of plain English alike."""
    words = [word[0] for word in lattice.words(lattice.model.normalize(ENGLISH))]
    alike = sum(lattice.paths(word, 1)[0][1] == lattice.own_ids(word) for word in words)
    assert alike >= 0.95 * len(words)


def test_segmented_documents(odd_docs, lattice, tokenizer_dir):
    texts = {r.text or "" for r in odd_docs.collect()}
    rows = piece_lattice.segment_documents(odd_docs, f"{tokenizer_dir}/piece_bpe_32k.model", n_best=4).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.restored and row.n_pieces == len(row.ids) and row.losses == sorted(row.losses)
        ways = [row.ids, *(piece_lattice.with_changes(row.ids, changes) for changes in row.changes)]
        assert len(row.losses) == len(ways) - 1 and len(set(map(tuple, ways))) == len(ways)
        assert len(ways) == 4 or row.doc_id != 0  # the prose can be cut in more than four ways
        for loss, ids in zip([0, *row.losses], ways):
            text = lattice.decode(ids)
            assert text in texts and (loss or ids != row.ids or ids == lattice.model.encode(text))
            assert loss >= row.score - lattice.score(ids) - 1e-6 * max(1, abs(row.score))


#: Parts of made-up credentials and personal data, joined at random.
PARTS = ["a", "b@", "@", ".", "+", "1", "23", "255", "4.", "5", " ", "-", "(", ")", "@x.y", "é", "٣", "+1 ",
         "4111111111111111", "token", "=", ":", '"', "AKIA", "ABCDEFGHIJKLMNOPQ", "abcdef012345", "secret",
         "API_KEY", "0000", "256", "://", "u:p@h.c", "_", "iban ", "\n"]


def personal_spans(text):
    found = [("email", *m.span()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) <= 255 for n in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def secret_spans(text):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.A) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_spans_match_plain_patterns(odd_docs, tokenizer_dir):
    vocabulary = secret_scan.load_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 14)))
        found = personal_data.find_personal_data(text)
        assert [s for s in found if s[0] in personal_data.BASE_KINDS] == personal_spans(text)
        found = secret_scan.find_secrets(text, vocabulary)
        assert [s for s in found if s[0] != "random"] == secret_spans(text)
    assert personal_data.scan_personal_data(odd_docs).count() == odd_docs.count()
    assert secret_scan.scan_secrets(odd_docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").count() == odd_docs.count()


def test_random_strings(tokenizer_dir):
    vocabulary = secret_scan.load_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    # Made up for the test: a random key, then a digest, a UUID, a word and an identifier.
    text = ("zX9qLw3Tg7Vb2Nk8Rj5Yp1 da39a3ee5e6b4b0d3255bfef95601890afd80709 "
            "123e4567-e89b-12d3-a456-426614174000 internationalization getUserAccountSettings")
    found = secret_scan.find_secrets(text, vocabulary)
    assert [s for s in found if s[0] == "random"] == [("random", 0, 22)]


def test_random_strings_among_names(tokenizer_dir):
    vocabulary = secret_scan.load_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    rng = random.Random(7)
    # Random strings made up for the test.
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet, size, least in ((letters + letters.upper() + digits, 24, 0.98), (letters.upper(), 24, 0.98),
                                  (letters, 24, 0.85), (letters + letters.upper() + digits, 16, 0.98)):
        for before, after in (("", ""), ("connection_string_production=", ""),
                              ("/services/notifications/incoming/", "/settings")):
            found = 0
            for _ in range(300):
                key = "".join(rng.choices(alphabet, k=size))
                spans = secret_scan.find_secrets(f"see {before}{key}{after}", vocabulary)
                found += any(kind == "random" and start <= 4 + len(before) and end >= 4 + len(before) + size
                             for kind, start, end in spans)
            assert found >= least * 300
    text = ("/services/notifications/incoming/123e4567-e89b-12d3-a456-426614174000 2024-01-15-10-30 "
            "https://example.com/documentation/getting-started/installation_guide counterrevolutionaries")
    assert secret_scan.find_secrets(text, vocabulary) == []


def test_masking(odd_docs):
    # Made-up contact data; the account number is a published example.
    text = "mail a.b@c.de or +49 (0)30 1234567, IBAN: GB82 WEST 1234 5698 7654 32."
    assert personal_data.masked(text) == "mail <email> or <phone>, IBAN: <account>."
    masked = personal_data.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns and masked.count() == odd_docs.count()


def test_account_numbers_before_words():
    # Published example account numbers, and one made up for a country code that no list has.
    for number in ("DE89 3704 0044 0532 0130 00", "de89370400440532013000", "CH93 0076 2011 6238 5295 7",
                   "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "ZZ12 1234 5678 90"):
        for after in (" by Friday", " EUR 20 or so", " 12", ", thanks", ""):
            assert personal_data.masked(f"IBAN {number}{after}") == f"IBAN <account>{after}"
    wrong = "IBAN DE88 3704 0044 0532 0130 00 not account 12345678"
    assert personal_data.masked(wrong) == wrong.replace("12345678", "<account>")


def test_network_gradients():
    rng, lengths = np.random.default_rng(0), np.array([6, 3, 1, 5])
    model = block_lstm.BlockLstm(5, 3)
    x, y = rng.normal(size=(6, 4, 5)), rng.integers(0, 2, (6, 4)).astype(float)
    _, found = model.gradients(x, lengths, y)
    for name, weights in model.weights.items():
        for at in list(np.ndindex(weights.shape))[:5]:
            weights[at] += 1e-5
            above = model.gradients(x, lengths, y)[0]
            weights[at] -= 2e-5
            below = model.gradients(x, lengths, y)[0]
            weights[at] += 1e-5
            assert abs((above - below) / 2e-5 - found[name][at]) < 1e-6


def test_only_tags_hide_text():
    # Invented pages: class names that are also names of unseen tags, and heads without an end tag.
    shown = '<p>Shown</p><style>p {}</style><svg><text>Hidden</text></svg><p class="select math">Also shown</p>'
    for start in ('<head><title>t</title></head><body class="post-template-default object">',
                  '<head><title>t</title><body id="head">', "<head><meta charset=utf-8><title>t</title>"):
        assert [text for _, text in page_text.page_blocks(f"<html>{start}{shown}")] == ["Shown", "Also shown"]
    assert [text for _, text in page_text.page_blocks("<head><title>t</title> Bare text")] == ["Bare text"]


def test_omitted_end_tags():
    # Invented pages: containers that close after hundreds of elements without end tags.
    for some in ("<ul>" + "<li><b>Item" * 300 + "</ul>", "<b>Item" * 300, "<p>Item" * 300,
                 "<table>" + "<tr><td>Item<td><p>Item" * 150 + "</table>"):
        *menu, (path, text) = page_text.page_blocks(f"<body><nav>{some}</nav><article>Text</article>")
        assert text == "Text" and path == {"body", "article"}
        assert all("nav" in path for path, _ in menu)
    blocks = page_text.page_blocks(
        '<ul><li class="ad">A<ul><li>B</ul>C<li>D</ul><p class="ad">E<div>F</div></p>G'
        '<div><p class="q">H<table><tr class="ad"><td>I</p>J<tr><td>K</table></div>L')
    assert "".join(text for path, text in blocks if "ad" in path) == "ABCEIJ"


def test_article_texts(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    # An invented page with another layout than the table's.
    page = """<html><head><title>t</title></head><body><header class="top">Site name</header>
        <ul class="menu"><li>Home</li><li>About us</li></ul><main><h1>Real title</h1><p>This is the
        <i>first</i> paragraph of a story that goes on for a while.</p><div class="advert">Buy now!</div>
        <p>And a second paragraph &amp; more of it.</p></main><div class="comments"><p>I liked this a
        lot, thanks.</p></div><script>var a = "<p>";</script><footer>(c) 2024</footer></body></html>"""
    extra = spark.createDataFrame([(-1, "u", page), (-2, None, None), (-3, "u", "")], pages.schema)
    rows = {r.page_id: r for r in page_text.extract_texts(pages.unionByName(extra)).collect()}
    assert rows[-1].text == ("Real title This is the first paragraph of a story that goes on for a while. "
                             "And a second paragraph & more of it.")
    assert rows[-2].text == rows[-3].text == ""
    for row in pages.collect():
        blocks = page_text.page_blocks(row.html)
        article = [text for (_, text), yes in zip(blocks, page_text.container_labels(blocks)) if yes]
        assert rows[row.page_id].text == " ".join(article)
        assert rows[row.page_id].n_chars == len(rows[row.page_id].text)


def test_articles_on_ordinary_pages(spark, data_dir):
    """Theme classes, links in paragraphs and unnamed containers; the pages are made up."""
    sample = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    model = page_text.train_labeller([row.html for row in sample.select("html").collect()])
    story = [ENGLISH[:len(PROSE)], ENGLISH[len(PROSE) + 1:], *(PROSE.replace("boats", name) for name in ("ships", "crews"))]
    linked = "".join(f'<p>{text} The <b>banks</b> <a class="related" href="/x">said so</a> today.</p>' for text in story)
    expected = " ".join(f"{text} The banks said so today." for text in story)
    for body in ("single-post no-sidebar", "social-share comments-open", "post-template-default single", ""):
        for container in ('<div class="x1">', "<article>", "<div>", '<div class="entry-content no-comments">'):
            end = container[:8].strip("<> ").split()[0]
            page = (f'<html><body class="{body}"><div class="nav"><a>Home</a> <a>News</a></div>{container}{linked}'
                    f'</{end}><div class="footer">Copyright 2024</div></body></html>')
            assert page_text.main_texts([page], model) == [expected], (body, container)
