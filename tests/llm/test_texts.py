"""Token files, page extraction and decontamination on small made-up rows."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridloss.llm.decontamination import find_contamination
from gridloss.llm.extraction import extract_text, induce_wrappers, main_text
from gridloss.llm.token_files import IdRuns, RecentIds, WordTokenizer, read_token_files, write_token_files
from gridloss.llm.wavelet import WaveletMatrix, build_planes
from tests.llm.conftest import prose

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("n, top", [(1, 1), (64, 2), (1000, 300), (4097, 70_000)])
def test_wavelet_matrix_finds_what_it_holds(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    matrix = WaveletMatrix(build_planes(ids, 17), n)
    assert (matrix.decode() == ids).all() and (matrix.access(np.arange(n)) == ids).all()
    for token in {int(ids[0]), int(ids[-1]), top, 1 << 20}:
        at = np.flatnonzero(ids == token)
        assert matrix.locate(token).tolist() == at.tolist() and matrix.count(token) == len(at)
        assert matrix.count(token, n // 2) == (at < n // 2).sum()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_files_hold_every_text(spark, documents, odd_texts, scratch, name):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [*odd_texts, (20, "İstanbul <|endoftext|> don't... stop"), (21, "é a b ΑΣ. x1y2")]
    write_token_files(documents(rows), f"{scratch}/tokens", file, shard_tokens=500)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, f"{scratch}/tokens").collect())) == expected


def test_token_files_of_no_documents(spark, documents, scratch):
    write_token_files(documents([]), f"{scratch}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[0]))
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0


@pytest.mark.parametrize("name", TOKENIZERS)
def test_each_distinct_word_is_looked_up_once(name):
    from tokenizers import Tokenizer

    class Counted(RecentIds):
        asked = 0

        def find(self, strings):
            self.asked += len(strings)
            return super().find(strings)

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(file, encoding="utf-8") as f:
        words = WordTokenizer(f.read())
    recent = words._words = Counted(1000, words._learn_words)
    texts = ["They'll stop... 'tis 12th, \u00c9t\u00e9! it's' x_y a1b2 caf\u00e9's ?! \u00aa\u00b2\u00bd \u4e2d\u6587. (don't) rock'n'roll\n" * 50, None, "", " stop..."]
    plain = Tokenizer.from_file(file)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, words.kind).tolist() for ids in words.encode(pa.array(texts))] == expected
    assert recent.asked <= (2 * len(set(" ".join(t or "" for t in texts).replace("\n", " ").split(" "))) if words.by_word else 0)
    assert (recent.asked > 0) == words.by_word


def test_remembered_words_take_little_memory():
    # Made-up words, each another one.
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(5)) for i in range(50_000))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[0]), encoding="utf-8") as f:
        words = WordTokenizer(f.read())
    words.encode(pa.array(["a few words to begin with"]))
    in_arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        words.encode(pa.array([text]))
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - in_arrow
    finally:
        tracemalloc.stop()
    assert held < 100 * 50_000


def test_strings_met_last_are_remembered():
    learned = []

    def learn(strings):
        learned.extend(strings)
        return IdRuns(np.array([ord(c) for s in strings for c in s], "<u2"), np.array([len(s) for s in strings], np.int32))

    recent = RecentIds(3, learn)
    for some in (["ab", "", "c"], ["c", "d"], ["ab", "e", "c", "fgh"], ["e", "d"], []):
        ids, sizes = recent.find(pa.array(some, pa.large_string()))
        assert (ids.tolist(), sizes.tolist()) == ([ord(c) for s in some for c in s], [len(s) for s in some])
        assert len(recent) == 3
    assert learned == ["ab", "", "c", "d", "e", "fgh", "d"]


# A made-up page layout: everything but the middle is the same on each page.
PAGE = (
    "<html><head><title>x</title><script>var a='</p>';</script></head><body><div class='top menu'>Home</div>"
    "<div id=wrap><div class='side-bar'>Latest</div><div class=story><h2>{0}</h2><p>Tea &amp;\n <b>milk</b> {1}<p>Same last line"
    "<div class=comments>{1}</div></div></div><footer>&copy; site</footer></body></html>"
)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_wrapper_finds_the_part_that_varies(spark):
    rows = [(i, f"http://Site.example/{i}", PAGE.format(f"Title {i}", prose(i, 20))) for i in range(6)]
    rows += [(10, "http://site.example/n", None), (11, None, ""), (12, "http://alone.example", "<p>Only  text")]
    pages = _pages(spark, rows)
    assert {r[0]: r[1] for r in induce_wrappers(pages).collect()}["site.example"].endswith("/div.story")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found[2] == f"Title 2\n\nTea & milk {prose(2, 20)}\n\nSame last line"
    assert (found[10], found[11], found[12]) == ("", "", "Only text")
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_are_found_without_a_wrapper():
    page = "<body><nav>a</nav><article><header>b</header><p>One<br>two</p>three<aside>c</aside></article>d"
    assert main_text(page) == "One two\n\nthree"
    assert main_text("<p>a<!-- b --><table><tr><td>c<td>d</table>") == "a\n\nc\n\nd"


def test_articles_with_names_of_their_own_are_aligned(spark):
    page = (
        "<body class='page-{0}'><div class='by'>By author {0} on day 33</div><article id='post-{0}' class='post-{0} tag-{1}'>"
        "<h1>Title {0}</h1><p>{2}</p><section id='related-work'><p class='notice-period'>Earlier {2}</p></section>"
        "<figure><figcaption>Mill {0}</figcaption></figure><div class='related-posts'>More</div></article></body>"
    )
    rows = [(i, f"http://blog.example/{i}", page.format(i, "abc"[i % 3], prose(i, 30))) for i in range(6)]
    found = {r.page_id: r.text for r in extract_text(_pages(spark, rows)).collect()}
    assert found == {i: f"Title {i}\n\n{prose(i, 30)}\n\nEarlier {prose(i, 30)}\n\nMill {i}" for i in range(6)}


def test_title_and_lead_stay_without_an_article_element(spark):
    page = (
        "<body><ul class='site-menu'><li>Home</li></ul><div class='content'><h1>Title {0}</h1><p class='lead'>Lead {0}</p>"
        "<div class='text'><p>{1}</p></div></div><div class='foot'>Imprint</div></body>"
    )
    rows = [(i, f"http://news.example/{i}", page.format(i, prose(i, 60))) for i in range(5)]
    found = {r.page_id: r.text for r in extract_text(_pages(spark, rows)).collect()}
    assert found == {i: f"Title {i}\n\nLead {i}\n\n{prose(i, 60)}" for i in range(5)}


def test_deeply_nested_pages_are_read(spark):
    deep = lambda tag, i: f"<body><article>{f'<{tag}>' * 5000}{prose(i, 20)}</article></body>"
    rows = [(i, f"http://deep.example/{i}", deep("div" if i < 3 else "b", i)) for i in range(6)]
    found = {r.page_id: r.text for r in extract_text(_pages(spark, rows)).collect()}
    assert found == {i: prose(i, 20) for i in range(6)}


QUESTION = "A train with 40 cars leaves the yard at noon and Maria counts 40 cars while it rolls past 3 km of fence"


def test_questions_with_other_values_are_caught(spark, documents):
    other = QUESTION.replace("40", "25").replace("Maria", "Jonas").replace("3 km", "7 miles")
    mixed = QUESTION.replace("40", "25", 1)  # one value becomes two: not the same question
    docs = documents([
        (1, f"{prose(1, 50)} {QUESTION} {prose(2, 50)}"), (2, f"{prose(3, 9)} {other.upper().lower()}"), (3, other),
        (4, mixed), (5, prose(4, 400)), (6, None), (7, ""), (None, QUESTION), (3, other),
    ])
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (None, QUESTION)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.share, r.n_changed) for r in find_contamination(docs, items).collect()}
    assert found[1] == (7, 1.0, 0) and found[3][:2] == (7, 1.0) and found[3][2] > 0
    assert set(found) <= {1, 2, 3}
    assert find_contamination(docs.limit(0), items).count() == find_contamination(docs, items.limit(0)).count() == 0


def _found(spark, documents, texts, item):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id for r in find_contamination(documents(list(enumerate(texts))), items).collect()}


def test_names_that_open_sentences_are_slots(spark, documents):
    item = "Tom has 3 apples. Anna gives him 5 more. How many apples does Tom have now?"
    again = "{0} has 4 apples. {1} gives him 6 more. How many apples does {2} have now?"
    texts = [
        again.format("Ben", "Lena", "Ben"), again.format("Ben Miller", "Lena", "Ben"), again.format("Ben", "Lena", "Lena"),
        f"Question {item}", prose(1, 90),
    ]
    assert _found(spark, documents, texts, item) == {0, 1, 3}


def test_only_the_copied_part_of_an_item_is_compared(spark, documents):
    start = "A baker sells 12 loaves in the morning and walks past the old mill to the harbour where boats wait"
    item = f"{start} and sells another 12 loaves there before noon"
    texts = [f"{start} while rain falls on 7 grey roofs and nobody buys bread", item.replace("12", "15", 1)]
    assert _found(spark, documents, texts, item) == {0}


def test_short_items_and_unspaced_scripts_are_found(spark, documents):
    texts = [f"{prose(1, 20)}. What is the capital of France? {prose(2, 20)}", "What is the capital", prose(3, 60)]
    assert _found(spark, documents, texts, "What is the capital of France?") == {0}
    assert _found(spark, documents, ["She met Tom Miller.", "She met Anna."], "Tom Miller") == {0}
    texts = ["请回答法国的首都是哪一个城市谢谢", "法国的河流很多", "ฝรั่งเศส"]
    assert _found(spark, documents, texts, "法国的首都是哪一个城市") == {0}
    assert _found(spark, documents, texts, "法国的首都") == {0}


def test_copies_in_one_case_are_found(spark, documents):
    item = "Tom Miller has 3 apples and Anna gives him 5 more before Lena counts them all again"
    texts = [item.lower(), item.upper(), f"{prose(1, 30)} {item.lower()} {prose(2, 30)}", prose(3, 90), "tom may go"]
    assert _found(spark, documents, texts, item) == {0, 1, 2}
    assert _found(spark, documents, texts, "May") == set()


def test_very_long_runs_of_names_are_read(spark, documents):
    texts = ["Anna " * 100_000, "Anna" + "-Lena" * 100_000, f"{QUESTION} {'Tom Miller ' * 50_000}"]
    assert _found(spark, documents, texts, QUESTION) == {2}
