"""Page text, benchmark text, secrets, quality, packing and tool calls on small made-up rows."""

from __future__ import annotations

import base64
import json
import os
import random
import re
import string
import time
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import LOW, SCHEMA, frame, in_order, texts
from tidemark.llm.decontamination import find_benchmark_text
from tidemark.llm.html_text import extract_text, main_text
from tidemark.llm.packing import default_ranks, least_squares, pack_documents
from tidemark.llm.quality import fit, fit_quality, score_quality
from tidemark.llm.secret_spans import find_secrets, secret_spans
from tidemark.llm.tool_calls import link_tool_calls, schema_error

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><a href=/>Site name</a></header><nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav>
<div class="cookie-notice">We use cookies on this site and would like you to know about all of them.</div>
<div id=wrap><article><h1>A &amp; B</h1><p>First  paragraph, with <b>bold</b>\n and <a href=/x>linked</a> words.<p>Second one&nbsp;here,
left open. It goes on for a while.<script>var x = "</p>";</script><div class="share">Share this</div></article>
<aside>Other stories that may be of interest</aside><section class=comments><p>A reader says something long about the article here.</p></section></div>
<form><label>Sign up</label></form><footer>&copy; someone</footer></body>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "A & B\nFirst paragraph, with bold and linked words.\nSecond one here, left open. It goes on for a while."
    for odd in ("", "<", "<p", "</div></p>", "<!-- never closed", "<script>only"):
        assert isinstance(main_text(odd), str)
    assert main_text("<div>" * 3000 + "deep text" + "</div>" * 3000) == "deep text"


def test_short_sections_of_an_article_stay():
    long, short = "<p>" + "long text " * 30, "<p>" + "brief one " * 10
    parts = f"<h1>Title</h1><section>{long * 10}</section><section><h2>Part</h2>{short * 5}</section>"
    want = ["Title", *[("long text " * 30).strip()] * 10, "Part", *[("brief one " * 10).strip()] * 5]
    links = "<ul>" + "<li><a href=/x>Another story</a>" * 9 + "</ul>"
    for page in (f"<article>{parts}</article>", f"<main>{parts}</main>", f"<div><div>{parts}</div></div>", f"<main><div><article>{parts}</article></div></main>"):
        assert main_text(f"<body><nav>Menu</nav>{page}{links}<footer>End</footer></body>").split("\n") == want


def test_forms_and_heads_do_not_discard_the_article():
    text = "A sentence of the article that goes on for a while."
    search = "<form><label>Search this site</label><input></form>"
    for page in (f"<form id=aspnet>{search}<p>{text}<p>{text}</form>", f"<form><nav>Menu</nav><article><p>{text}<p>{text}</article></form>"):
        assert main_text(f"<html><body>{page}</body></html>").endswith(f"{text}\n{text}")
    assert main_text(f"<html><head><title>Site</title><body>{search}<article><p>{text}</article>{search}</body>") == text
    assert main_text(f"<html><head><meta charset=utf-8><p>{text}") == text
    assert main_text(f"<body><![foo[bar]]><![%foo]><article><p>{text}</article>") == text


@pytest.mark.parametrize("part", ["<a ", "<!--", "<!-- x >", "<![foo[", "<?", "</", '<a x="', '<a x=">"', "<a/", "<p><b>", "<", "&#", "<li><ul>"])
def test_broken_markup_takes_time_in_proportion(part):
    started = time.process_time()
    assert main_text("<article><p>First.</p></article>" + part * (1_000_000 // len(part))).startswith("First.")
    assert time.process_time() - started < 20


def test_names_do_not_discard_the_article():
    text = "A sentence of the article that goes on for a while."
    for name in ("site has-sidebar", "no-sidebar", "sidebar", "widget"):
        assert main_text(f'<body><div class="{name}"><nav>Menu</nav><article><p>{text}<p>{text}</article></div></body>') == f"{text}\n{text}"
        assert main_text(f'<body><div class="{name}"><p>{text}<p>{text}</div></body>') == f"{text}\n{text}"
    parts = f'<p>{text * 9}<section id="related-work"><h2 id="comments-on-the-method">Comments</h2><p>{text}</section><h2 id=notices>Notices</h2>'
    assert main_text(f'<body><div class="ad">{text}</div><article><p>Short.</article></body>') == "Short."
    assert main_text(f'<body><main><h1>Title</h1><div class="widget"><p>{text}</div></main></body>') == f"Title\n{text}"
    # Readers' comments, longer than the article and marked up as articles themselves.
    replies = f'<div class="comments-area"><article>{text * 20}</article></div><div class="share-buttons">Share</div>'
    for page in (f"<article>{parts}</article>{replies}", f"<main><article>{parts}{replies}</article></main>"):
        assert main_text(f"<body>{page}</body>").split("\n") == [text * 9, "Comments", text, "Notices"]


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "y"), (None, "u", "", "z")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.url, r.n_chars) for r in extract_text(pages).collect()}
    assert got == {1: ("u", len(main_text(PAGE))), 2: (None, 0), None: ("u", 0)}


def test_benchmark_text(spark):
    rows = texts()
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(1, rows[0][1]), (2, rows[4][1]), (3, "XI"), (4, " ., "), (5, None), (None, rows[8][1]), (3, "alpha beta GAMMA")]
    windows = defaultdict(set)
    for i, text in items:
        words = word.findall((text or "").translate(LOW))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[k : k + 10])].add(i)
    want = []
    for i, text in rows:
        words = word.findall((text or "").translate(LOW))
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (key := tuple(words[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[key]
        want.append((i, len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    got = find_benchmark_text(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert in_order(got.select("doc_id", "n_words", "n_hit", "item_ids").collect()) == in_order(want)
    text = "Ünd -- alpha, BETA gamma! xi."
    spans = find_benchmark_text(frame(spark, [(1, text)]), spark.createDataFrame(items[2:], "item_id long, text string")).first().spans
    assert [text[s.start : s.end] for s in spans] == ["alpha, BETA gamma! xi"]
    none = find_benchmark_text(frame(spark, rows), spark.createDataFrame([], "item_id long, text string"))
    assert none.where("n_hit > 0").count() == 0


def _tagged(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets(spark):
    # All credentials here are made up for the test.
    number = _tagged(2, b"\x01" * 20)
    key = base64.b64encode(_tagged(0x30, _tagged(2, b"\0") + number * 8)).decode()
    head = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    text = f'é password = "hunter2hunter" AKIA{"Z" * 12} token: short {"ab01" * 8} {key} {head}.e30.c2ln eyJub3Q.e30.x {"A" * 60}'
    found = [(kind, text[a:b]) for kind, a, b in find_secrets(text)]
    assert found == [
        ("assign", 'password = "hunter2hunter'),
        ("access", "AKIA" + "Z" * 12),
        ("hex", "ab01" * 8),
        ("private_key", key),
        ("signed_token", f"{head}.e30.c2ln"),
    ]
    got = secret_spans(frame(spark, [*texts(), (200, text)]))
    assert got.where("doc_id = 200").first().secrets[0].start == 2
    assert got.count() == len(texts()) + 1


@pytest.mark.parametrize("size", [32, 33, 34, 121, 122, 123, 1190, 1191, 1192])
def test_keys_end_by_their_own_length(size):
    # Keys made up for the test, with no, one and two padding characters.
    key = _tagged(0x30, _tagged(2, b"\0") + _tagged(0x30, _tagged(6, b"+ep")) + _tagged(4, b"\xfb\xef" * (size // 2) + b"k" * (size % 2)))
    for encode in (base64.b64encode, base64.urlsafe_b64encode):
        line = encode(key).decode()
        lines = "\n".join(line[i : i + 64] for i in range(0, len(line), 64))
        bare = line.rstrip("=")
        for before, body, after in [
            ("-----BEGIN PRIVATE KEY-----\n", lines, "\n-----END PRIVATE KEY-----\n"),
            ("-----BEGIN PRIVATE KEY-----\r\n", lines.replace("\n", "\r\n"), "\r\n-----END PRIVATE KEY-----"),
            ("key:\n", bare, "\nSome words follow"),
            ("x" * 50 + "\n", bare, "\nword\n"),
        ]:
            text = before + body + after
            assert [(k, text[a:b]) for k, a, b in find_secrets(text)] == [("private_key", body)]
        text = f"{bare}\n{bare}\n"
        assert [text[a:b] for _, a, b in find_secrets(text)] == [bare, bare]


def test_keys_are_parsed_to_their_end():
    # Keys made up for the test.
    def field(*parts):
        return b"".join(len(p).to_bytes(4, "big") + p for p in parts)

    rsa, ed = field(b"ssh-rsa", b"\1\0\1", b"\0" + b"\xa7" * 256), field(b"ssh-ed25519", b"\x11" * 32)
    private = b"openssh-key-v1\0" + field(b"none", b"none", b"") + b"\0\0\0\1" + field(ed, b"\x22" * 136)
    wrapped = _tagged(0x30, _tagged(2, b"\0") + _tagged(0x30, _tagged(6, b"+ep")) + _tagged(4, b"k" * 300))
    for kind, key in [("public_key", rsa), ("public_key", ed), ("private_key", private), ("private_key", wrapped)]:
        line = base64.b64encode(key).decode()
        lines = [line[i : i + 64] for i in range(0, len(line), 64)]
        for body, text in [
            (line, f"ssh {line} user@host"),
            ("\n".join(lines), "-----BEGIN KEY-----\n" + "\n".join(lines) + "\n-----END KEY-----"),
            *((end.join(lines), f'{{"key": "-----BEGIN KEY-----{end}{end.join(lines)}{end}-----END KEY-----{end}"}}') for end in (r"\n", r"\r\n")),
        ]:
            assert [(k, text[a:b]) for k, a, b in find_secrets(text)] == [(kind, body)]
        assert not [k for k, *_ in find_secrets(f"{line[: len(line) // 2]} cut off")]
    assert find_secrets("AAAAB3NzaC1yc2E" + "abcxyz" * 10) == []
    assert find_secrets(f"{wrapped.hex().upper()}ABCDEF") == [("private_key", 0, 2 * len(wrapped))]
    many = "\n".join([base64.b64encode(rsa).decode()] * 3000)
    started = time.process_time()
    assert len(find_secrets(many)) == 3000 and time.process_time() - started < 20


def test_base_spans_against_a_plain_scan():
    # Random text made of the parts of credentials.
    rng = random.Random(9)
    parts = ["password", "PassWD", "secret", "api_key", "apikey", "token", "AKIA", "ABCDEFGH0", "0123456789abcdef", "=", ":", " ", '"', "'", "é", "\n", "xyz-"]

    def run(text, at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    upper, digits = string.ascii_uppercase, string.digits
    for _ in range(3000):
        text, want = "".join(rng.choices(parts, k=rng.randint(1, 14))), []
        for kind in ("assign", "access", "hex"):
            at = 0
            while at < len(text):
                end = None
                if kind == "assign":
                    names = [n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n]
                    if names:
                        i = at + len(names[0])
                        i = run(text, i + (text[i : i + 1] in ("'", '"')), " ")
                        if text[i : i + 1] in (":", "="):
                            i = run(text, i + 1, " ")
                            value = i + (text[i : i + 1] in ("'", '"'))
                            end = run(text, value, string.ascii_letters + digits + "+/_.=-")
                            long, end = end - value >= 8, end if end > value else None
                elif kind == "access" and text.startswith("AKIA", at):
                    end = run(text, at + 4, upper + digits)
                    long, end = end - at >= 16, end if end > at + 4 else None
                elif kind == "hex" and text[at] in "0123456789abcdef":
                    end = run(text, at, "0123456789abcdef")
                    long = end - at >= 32
                if end and long:
                    want.append((kind, at, end))
                at = end or at + 1
        found = [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")]
        assert sorted(found) == sorted(want), text


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(int)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert 0 < fit(x, np.ones(4000)).score(x).min() <= 1


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels)
    scored = score_quality(docs, model).join(labels, "doc_id").where("crc32(cast(doc_id as string)) % 5 = 0").toPandas()
    assert ((scored.score >= 0.3) == (scored.quality == 1)).mean() > 0.9
    odd = score_quality(frame(spark, texts()), model)
    assert odd.where("score between 0 and 1").count() == len(texts())


def test_least_squares_stays_above_zero():
    a = np.random.default_rng(1).random((6, 12))
    x = np.maximum(0, np.random.default_rng(2).normal(size=12))
    found = least_squares(a, a @ x)
    assert found.min() >= 0 and np.abs(a @ found - a @ x).max() < 1e-6


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(i, t) for i, (_, t) in enumerate([*texts(), (0, "a  b   c \n\n d \t\n\n\ne  "), (0, "<|endoftext|> it's\0 we'll   x\n")])]
    pieces = pack_documents(frame(spark, rows), default_ranks(), window=256).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        ids[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(ids[i])) == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_schema_errors():
    schema = {"type": "object", "properties": {"n": {"type": "integer"}, "of": {"type": "array", "items": {"enum": ["a", "b"]}}}, "required": ["n"], "additionalProperties": False}
    assert schema_error({"n": 1, "of": ["a"]}, schema) is None
    assert schema_error({"n": {"$result": "x"}}, schema) is None
    for bad in ([], {}, {"n": True}, {"n": 1, "m": 2}, {"n": 1, "of": ["c"]}):
        assert schema_error(bad, schema)


def test_unusable_arguments_are_reported(spark):
    # Made-up calls whose arguments can't be written as JSON text.
    schema = {"properties": {"of": {"type": ["string", "null"]}}}
    arguments = {
        "null": '{"of": null}', "text": '{"of": "x"}', "number": '{"of": 1}', "half": r'{"of": "\ud83d"}', "whole": r'{"of": "\ud83d\ude00"}',
        "deep": '{"of": ' + "[" * 5000 + "]" * 5000 + "}", "nan": '{"of": NaN}', "huge": '{"of": 1e999}', "name": r'{"\udc00": 1}', "cut": '{"of',
    }
    rows = [(1, 1, "assistant", None, [(i, "f", a) for i, a in arguments.items()], None)] + [(1, 2, "tool", "r", None, i) for i in arguments]
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    got = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(rows, kind), {"f": schema}).collect()}
    assert {i: r.error for i, r in got.items()} == {
        "null": None, "text": None, "whole": None, "number": "arguments.of: not of type string or null", "half": "arguments: half a character",
        "name": "arguments: half a character", "deep": "arguments: nested too deeply", **dict.fromkeys(["nan", "huge", "cut"], "arguments: not JSON"),
    }
    assert json.loads(got["whole"].json)["arguments"] == {"of": "\U0001f600"} and json.loads(got["nan"].json)["arguments"] is None


def test_tool_calls_are_linked_and_ordered(spark):
    # Made-up chats. Call c uses b, which uses a; x and y wait for each other.
    def uses(i):
        return json.dumps({"of": {"$result": i}})

    calls = [("c", "f", uses("b")), ("b", "f", uses("a")), ("a", "f", '{"z": "é", "of": 1}'), ("x", "f", uses("y")), ("y", "f", uses("x")), ("bad", "f", "{"), ("new", "g", None), (None, "f", "{}")]
    rows = [(1, 1, "assistant", "", calls, None), (1, 5, "assistant", "", [("a", "f", '{"of": 9}')], None), (2, None, "assistant", None, None, None)]
    rows += [(1, 2, "tool", f"r{i}", None, i) for i in ("a", "b", "c", "x", "y", "bad", "new", "lost")] + [(1, 3, "tool", "again", None, "a")]
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    found = link_tool_calls(spark.createDataFrame(rows, kind), {"f": {"required": []}}).collect()
    got = {r.call_id: r for r in sorted(found, key=lambda r: -r.turn) if r.call_id}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "bad": 0, "new": 0, "lost": 0}
    assert got["a"].json == '{"arguments":{"of":1,"z":"é"},"id":"a","name":"f","result":"ra"}'
    errors = {k: r.error for k, r in got.items() if r.error}
    assert set(errors) == {"x", "y", "bad", "new", "lost"} and errors["new"] == "unknown tool"
    others = {(r.call_id, r.turn, r.error) for r in found if r not in got.values()}
    assert others == {("a", 3, "result without a call"), ("a", 5, "call without a result"), (None, 1, "call without an identifier")}


def test_identifiers_that_come_again(spark):
    # A made-up chat whose identifiers restart in each turn; the first call gets no answer.
    def call(i, of):
        return (i, "f", json.dumps({"of": of}))

    rows = [
        (1, 1, "assistant", None, [call("c0", 1)], None),
        (1, 3, "assistant", None, [call("c0", 3), call("c1", {"$result": "c0"})], None),
        (1, 4, "tool", "r3", None, "c0"),
        (1, 4, "tool", "r3b", None, "c1"),
        (1, 5, "assistant", None, [call("c0", {"$result": "c0"}), call("d", 1), call("d", 2)], None),
        (1, 6, "tool", "r5", None, "c0"),
        (1, 6, "tool", "d1", None, "d"),
        (1, 7, "tool", "d2", None, "d"),
        (1, 8, "tool", "r8", None, None),
        (1, None, "assistant", None, [call("e", 1)], None),
        (1, None, "tool", "re", None, "e"),
    ]
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    found = link_tool_calls(spark.createDataFrame(rows, kind), {"f": {}}).collect()
    got = sorted((r.turn or 0, r.call_id or "", json.loads(r.json)["result"] or "", r.step, r.error or "") for r in found)
    assert got == [
        (0, "e", "re", 0, ""),
        (1, "c0", "", 0, "call without a result"),
        (3, "c0", "r3", 0, ""),
        (3, "c1", "r3b", 1, ""),
        (5, "c0", "r5", 1, ""),
        (5, "d", "d1", 0, ""),
        (5, "d", "d2", 0, ""),
        (8, "", "r8", 0, "result without an identifier"),
    ]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty, default_ranks()).count() == 0
    assert secret_spans(empty).count() == 0
    model = fit_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(empty, model).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_pipeline_stages(spark, request, tables):
    import corpus_pipeline

    tables = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", "1 as score", "2 as rest", "3 as id_key", "4 as n_hit")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS
        assert 0 < docs.count() <= before
        before = docs.count()
    assert find_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).where("n_hit > 0").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
