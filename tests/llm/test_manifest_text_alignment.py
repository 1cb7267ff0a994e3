"""Merkle manifest, main text of pages and token alignment against plain Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackspark.llm import alignment, main_text, merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the siblings before and after on every level."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            first = at // fanout * fanout
            proofs[leaf] += ["".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])]
            own[leaf] = at // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,block_levels", [(3, 1), (4, 2), (16, 3)])
def test_manifest(spark, fanout, block_levels):
    sizes = {None: 1, "a": 130, "Z": 2, "é": 27, "b": 10, "": 3}
    rows = [(i, source, f"text {i}", "kept") for i, source in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows = [(None, "b", None, None), (5000, "b", "again", ""), (5000, "b", "again", ""), *rows]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string")
    leaves = docs.select("doc_id", "source", "tree", merkle.row_digest("doc_id", "text").alias("leaf"))
    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups: dict = {}
    for doc_id, source, text, _ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha(part(doc_id) + part(text))))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[x])], fanout) for x in order]
    root, above = climb([x[0] for x in trees], fanout)
    want = []
    for source, (subroot, proofs), upper in zip(order, trees, above):
        want += [(source or "", leaf, subroot, root, own + upper) for (*_, leaf), own in zip(sorted(groups[source]), proofs)]
    proved = merkle.build_manifest(leaves, "source", "doc_id", fanout, block_levels)
    got = proved.select("*", merkle.fold("leaf", "proof").alias("folded"), merkle.fold(F.lit("0"), "proof").alias("wrong")).collect()
    assert sorted((x["source"] or "", x["leaf"], x["subroot"], x["root"], x["proof"]) for x in got) == sorted(want)
    assert all(x["folded"] == root != x["wrong"] for x in got)
    assert Counter(x["tree"] for x in got) == Counter(x[3] for x in rows)
    assert merkle.build_manifest(leaves.where("false"), "source", "doc_id").count() == 0
    alone = merkle.build_manifest(leaves.where("source IS NULL"), "source", "doc_id").first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []


def test_main_text(spark):
    menu = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    notice = "<div>This made up site may set a few small files on your machine <i>today</i></div>"
    html = [
        # An article with inline mark-up, references, an unclosed paragraph, a form and reader comments.
        "<html><head><title>T</title><style>p{}</style></head><body><nav>Menu<li>x<article class='no-sidebar'><header><h1>Big &amp;\n news</h1></header><p>One <b>two</b><br>th&#114;ee&nbsp;!"
        "<p>Four<script>var x='</p>'</script> five<form>Mail <input></form><aside>See also</aside><section class='post comments'><article>Nice!</article></section></article>after<footer>(c)</footer>",
        f"<body>{menu}{notice}<p>First own text</p><div class='cookie-banner'>Accept</div><!-- <p>no</p> -->{notice}<p>more &lt;text&gt;</p>",
        f"<body>{menu}<div class='with-sidebar'><p>Second\x1f own\ttext</p></div>{notice}",
        f"<body>{menu}<main><p>Third</p></main><p>outside</p>",
        None,
        "",
        "no tags < at all",
        "<article>" + "long word " * 50_000 + "</article>",
    ]
    want = ["Big & news\nOne two three !\nFour five", "First own text\nmore <text>", "Second own text", "Third", "", "", "no tags < at all", ("long word " * 50_000).strip()]
    pages = [(i, f"http://A.example/{i}", x, 0) for i, x in enumerate(html)]
    pages += [(50, "http://b.example/", html[2], 0), (50, "http://b.example/", html[2], 0), (51, None, html[2], 0), (None, None, html[0], 0)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, stream int")
    got = sorted(main_text.extract_main_text(table).collect(), key=lambda x: (x["page_id"] is None, x["page_id"]))
    whole = "Second own text\nThis made up site may set a few small files on your machine today"
    assert [x["text"] for x in got] == [*want, whole, whole, whole, want[0]]
    assert all(x["n_chars"] == len(x["text"]) for x in got)
    assert [x["n_repeated"] > 0 for x in got[:4]] == [False, True, True, False]
    assert main_text.extract_main_text(table.where("false")).count() == 0


def test_repeated_runs(spark):
    """Which words go from pages without mark-up, against a search for every run on every other page."""
    rng = random.Random(4)
    words = [[str(rng.randrange(3)) for _ in range(rng.randrange(40))] for _ in range(60)]
    pages = spark.createDataFrame([(i, f"http://{i % 2}/", "<p>" + " ".join(x)) for i, x in enumerate(words)], "page_id long, url string, html string")
    got = {x["page_id"]: x["text"] for x in main_text.extract_main_text(pages, run=5).collect()}
    for i, own in enumerate(words):
        others = {tuple(x[k : k + 5]) for j, x in enumerate(words) if j % 2 == i % 2 and x != own for k in range(len(x) - 4)}
        gone = {k + d for k in range(len(own) - 4) if tuple(own[k : k + 5]) in others for d in range(5)}
        assert got[i] == " ".join(x for k, x in enumerate(own) if k not in gone)


def test_boilerplate_inside_articles(spark):
    """A block that most articles of a host have goes; a passage that a few share stays, and so do copies."""
    rng = random.Random(6)
    notice = "This made up magazine lives from its readers and their kind letters"
    quote = "Two of these made up articles quote the very same long sentence here"
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(9)]
    blocks = [[x, *([notice] if i != 4 else []), *([quote] if i < 2 else []), "The end"] for i, x in enumerate(own[:7])]
    pages = [(i, f"http://a.example/{i}", x) for i, x in enumerate(blocks)]
    pages += [(10 + i, "http://b.example/", [own[7], own[8], f"Copy {i}"]) for i in range(5)] + [(20 + i, "http://c.example/", blocks[i]) for i in range(2)]
    html = [(i, url, f"<nav>Menu</nav><article>{''.join(f'<p>{x}</p>' for x in own)}</article>") for i, url, own in pages]
    got = {x["page_id"]: x for x in main_text.extract_main_text(spark.createDataFrame(html, "page_id long, url string, html string")).collect()}
    assert {i: x["text"] for i, x in got.items()} == {i: "\n".join(x for x in own if i > 6 or x != notice) for i, _, own in pages}
    assert [got[i]["n_repeated"] for i in (0, 4, 10, 20)] == [12, 0, 0, 0]


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment(spark, vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    rng = random.Random(2)
    bits = ["walking", " ", " ", "  ", "\n", " ", "überall", "它们", "🎈", "don't", "12345", "\t ", "...", "a", " ", "\x1f", "<s>", "<|endoftext|>", "</s> "]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", " ", "a ", " a", "a ▁ b", "fine ▁", "x" * 3000, " " * 500 + "end", texts[7], "river " * 2_000]
    counts, rows = Counter(), []
    byte = {v: k for k, v in _byte_letters().items()}
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spell = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if text and any(b"".join(x) != (" " + text).encode() for x in spell):
            ids = [[], []]
        ends = [dict(zip(np.cumsum([len(s) for s in x]).tolist(), own)) for x, own in zip(spell, ids)]
        cuts = sorted(ends[0].keys() & ends[1].keys()) if ids[0] else []
        pairs = [(ends[0][x], ends[1][x]) for x in cuts]
        groups = ";".join("|".join(",".join(str(i) for end, i in x.items() if lo < end <= hi) for x in ends) for lo, hi in zip([0, *cuts], cuts))
        counts.update(pairs)
        rows.append((len(ids[0]), len(ids[1]), len(cuts), pairs, groups))
    most = Counter()
    for (_, other), n in counts.items():
        most[other] = max(most[other], n)
    want = [(i, *x[:3], len(x[3]), sum(counts[p] == most[p[1]] for p in x[3]), sum(counts[p] for p in x[3]), x[4]) for i, x in enumerate(rows)]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, n_a int")
    assert sorted(map(tuple, alignment.align_documents(docs, *vocabularies).collect())) == want
    assert alignment.align_documents(docs.where("false"), *vocabularies).count() == 0


def _byte_letters() -> dict[int, str]:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {x: chr(x) for x in plain} | {x: chr(256 + k) for k, x in enumerate(sorted({*range(256)} - {*plain}))}


@pytest.mark.parametrize("kind", ["end", "overlap", "group"])
def test_links(kind):
    """The sparse products against a comparison of all pairs of tokens."""
    rng = random.Random(3)
    for _ in range(50):
        size = rng.randrange(1, 40)
        ends = [np.array(sorted({*rng.sample(range(1, size + 1), rng.randrange(size)), size})) for _ in range(2)]
        cuts = np.intersect1d(*ends)
        want = []
        for i, hi in enumerate(ends[0]):
            for j, other in enumerate(ends[1]):
                start, begin = (x[k - 1] if k else 0 for x, k in ((ends[0], i), (ends[1], j)))
                shared = {"end": int(hi == other), "overlap": min(hi, other) - max(start, begin), "group": int(np.searchsorted(cuts, hi) == np.searchsorted(cuts, other))}[kind]
                want += [(i, j, shared)] if shared > 0 else []
        assert list(zip(*(x.tolist() for x in alignment.link(*ends, kind)))) == want
