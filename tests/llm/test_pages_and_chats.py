"""Archives, main text and chat formatting on small made-up rows."""

import base64
import hashlib
import json
import pathlib

import pytest

from tallybook.llm import chat_format, main_text, warc
from tallybook.llm.labelled_pages import labelled_pages


def test_archives_round_trip(spark, scratch_dir):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "x" * 70000, 6: "<p>é</p>", 7: "a\r\n\r\nb"}
    pages = spark.createDataFrame([(i, f"http://example.org/{i}\n" if i % 2 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/all")
    rows = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch_dir}/all", with_payload=True).collect()}
    assert rows.keys() == html.keys()
    for i, h in html.items():
        data = (h or "").encode()
        same = [k for k, other in html.items() if (other or "") == (h or "")]
        assert rows[i]["payload_bytes"] == len(data)
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i]["refers_to"] == (max(same) if i != max(same) else None)
        assert rows[i]["record_type"] == ("response" if i == max(same) else "revisit")
        assert i != max(same) or bytes(rows[i]["payload"]) == data
    warc.write_archives(pages, f"{scratch_dir}/large", least_shared_bytes=5)
    assert {r["page_id"] for r in warc.read_archives(spark, f"{scratch_dir}/large").filter("record_type = 'revisit'").collect()} == {1, 3}
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_archives_of_many_files_and_repeated_ids(spark, scratch_dir):
    rows = [(i // 2, "u", f"{i} " * (i % 50)) for i in range(400)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch_dir}/small", file_bytes=8000)
    files = list(pathlib.Path(scratch_dir, "small").glob("part-*"))
    assert len(files) > 10 and max(f.stat().st_size for f in files) <= 8000
    found = warc.read_archives(spark, f"{scratch_dir}/small").collect()
    assert sorted((r["page_id"], r["payload_bytes"]) for r in found) == sorted((i, len(h)) for i, _, h in rows)


def test_archives_of_other_writers(spark, scratch_dir):
    """A small archive made up for the test, with record types and ids as crawlers write them."""
    body = b"<p>hi</p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\n"
    records = [("warcinfo", "application/warc-fields", b"software: made-up\r\n", ""), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", ""),
               ("response", "application/http; msgtype=response", http + body, "sha1:" + hashlib.sha1(body).hexdigest()),
               ("response", "application/http", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\n" + body + b"\r\n0\r\n\r\n", "sha1:" + warc.payload_digest(body)),
               ("resource", "text/plain", b"a\r\n\r\nb", "md5:0123")]
    packed = b""
    for k, (kind, content, block, digest) in enumerate(records):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:0000-{k}>\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n"
        packed += warc.gzip_member((head + f"WARC-Payload-Digest: {digest}\r\n" * bool(digest) + "\r\n").encode() + block + b"\r\n\r\n")
    pathlib.Path(scratch_dir, "crawl.warc.gz").write_bytes(packed)
    rows = sorted(warc.read_archives(spark, f"{scratch_dir}/crawl.warc.gz", with_payload=True).collect(), key=lambda r: r["record_id"])
    assert [(r["record_type"], r["record_id"], r["page_id"]) for r in rows] == [(r[0], f"<urn:uuid:0000-{k}>", None) for k, r in enumerate(records)]
    assert [bytes(rows[k]["payload"]) for k in (0, 2, 4)] == [records[0][2], body, b"a\r\n\r\nb"]
    assert rows[2]["payload_bytes"] == len(body)


def test_damaged_records_are_reported():
    record = warc.make_record(1, "u", b"payload", warc.payload_digest(b"other"), None)
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record)
    with pytest.raises(ValueError, match="long"):
        warc.parse_record(record[:-6])
    packed = warc.gzip_member(b"one") + warc.gzip_member(b"two")
    assert list(warc.read_members(packed[i : i + 3] for i in range(0, len(packed), 3))) == [b"one", b"two"]
    with pytest.raises(ValueError, match="ends"):
        list(warc.read_members([packed[:-9]]))


@pytest.fixture(scope="module")
def model():
    return main_text.train()


def test_main_text_on_unseen_labelled_pages(model):
    right = total = 0
    for html in labelled_pages(150, seed=77):
        page = main_text.parse(html)
        truth, belief = main_text.labels_of(page), model.marginals(page)
        total += len(page.runs)
        right += sum((belief[node] >= 0.5) == bool(truth[node]) for node, _ in page.runs)
    assert right >= 0.96 * total


def test_marginals_equal_full_enumeration(model):
    page = main_text.parse('<body><nav><a>x</a></nav><article><h1>t</h1><p>some words</article>')
    n, total, one = len(page.parents), 0.0, [0.0] * len(page.parents)
    odds = [2.718281828459045 ** sum(model.weights.get(f, 0) for f in main_text.features(page, i)) for i in range(n)]
    for case in range(2**n):
        label = [case >> i & 1 for i in range(n)]
        weight = 1.0
        for i in range(n):
            weight *= odds[i] if label[i] else 1
            weight *= model.potentials[label[page.parents[i]]][label[i]] if i else 1
        total += weight
        one = [o + weight * x for o, x in zip(one, label, strict=True)]
    assert model.marginals(page) == pytest.approx([o / total for o in one], rel=1e-6)


def test_pages_of_odd_kinds(spark, model):
    pages = {1: None, 2: "", 3: "<script>var a = '</p>';</script>", 4: '<nav><a href="/">Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>fo<b>ur</b><div class=ad>Buy</div></article><footer>&copy; x</foot'}
    df = spark.createDataFrame([(i, h, "x") for i, h in pages.items()], "page_id long, html string, text string")
    found = {r["page_id"]: r for r in main_text.extract_pages(df, model).collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: "", 2: "", 3: "", 4: "A & B One two three four"}
    assert found[4]["n_chars"] == 24 and found[4]["url"] is None


@pytest.mark.parametrize(("inside", "text"), [
    ("<math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></math>", "x=2"),
    ("<math><mi>x</mi>", "x"),
    ("<svg><title>Chart</title><g><text>up</text><text>down</text></g></svg>", "up down"),
    ("<svg><path d='M0'><title>Chart", "Chart"),
    ("<object data=a.pdf>the paper</object>", "the paper"),
    ("<object data=a.pdf>", ""),
    ("<select><option>one<option>two</select>", "one two"),
    ("<select><option>one", "one"),
    ("<template>unseen</template>", ""),
    ("<template>", ""),
    ("<script>if (a < b) {}</script>", "")])
def test_embedded_elements_keep_their_text_and_the_rest_of_the_page(model, inside, text):
    page = f"<nav><a href='/'>Menu</a></nav><article><h1>Title</h1><p>We know that {inside} holds for every case.</p><p>The last words of a long enough paragraph.</p></article>"
    assert model.extract(page) == " ".join(f"Title We know that {text} holds for every case. The last words of a long enough paragraph.".split())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None), (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([  # made-up calls: a chain, a circle, and broken ones
        (1, 1, "c", "add", '{"x": 3}', ["b", "unknown"]), (1, 1, "b", "add", '{"x": 2}', ["a"]), (1, 1, "a", "add", '{ "y": 1, "x": 1 }', []), (1, 1, "a", "add", '{ "y": 1, "x": 1 }', []),
        (1, 1, "p", "add", '{"x": 1}', ["q"]), (1, 1, "q", "add", '{"x": 1}', ["p"]), (1, 1, "s", "add", '{"x": "1"}', None), (1, 1, "t", "sub", "{}", None), (1, 1, "u", "add", "{x", None)],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, i, "ok") for i in "abcpqstuz"], "conv_id long, call_id string, content string")
    rows = chat_format.format_chats(messages, calls, results, schemas).collect()
    by_call = {(r["call_id"], r["part"]): r for r in rows if r["call_id"]}
    assert [by_call[c, 0]["step"] for c in "abcpq"] == [0, 1, 2, None, None]
    assert json.loads(by_call["a", 0]["line"])["tool_call"]["arguments"] == {"x": 1, "y": 1}
    assert by_call["a", 0]["line"] == '{"role":"assistant","tool_call":{"arguments":{"x":1,"y":1},"id":"a","name":"add"}}'
    assert {c for (c, part), r in by_call.items() if part == 0 and r["error"]} == {"p", "q", "s", "t", "u"}
    assert by_call["z", 1]["error"] == "result without a call"
    assert sorted(r["line"] for r in rows if not r["call_id"]) == ['{"content":"","role":"assistant"}', '{"content":"hi","role":"user"}']
    assert chat_format.format_chats(messages.limit(0), calls.limit(0), results.limit(0), schemas).count() == 0


def test_calls_and_results_that_share_an_id_are_all_written(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([  # made-up calls: one id used in three turns, one call sent twice
        (1, 1, "a", "add", "1", []), (1, 1, "a", "add", "1", None), (1, 3, "a", "add", "2", ["b"]), (1, 3, "b", "add", "3", ["a"]), (1, 5, "a", "add", "1", [])],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", None), (1, "b", "z"), (1, "b", "z")], "conv_id long, call_id string, content string")
    rows = chat_format.format_chats(messages, calls, results, {"add": {"type": "integer"}}).collect()
    found = {(r["turn"], r["step"], r["call_id"], r["part"]): (json.loads(r["line"]), r["error"]) for r in rows}
    assert len(found) == len(rows) == 8
    assert {k: (x["tool_call"]["arguments"], e) for k, (x, e) in found.items() if x["role"] == "assistant"} == {
        (1, 0, "a", 0): (1, "more than one result"), (3, 2, "a", 1): (2, "an earlier call has the same id"),
        (3, 1, "b", 0): (3, None), (5, 0, "a", 2): (1, "an earlier call has the same id")}
    assert {k: (x["content"], e) for k, (x, e) in found.items() if x["role"] == "tool"} == {
        (1, 0, "a", 3): (None, "more than one result"), (1, 0, "a", 4): ("x", "more than one result"),
        (1, 0, "a", 5): ("y", "more than one result"), (3, 1, "b", 1): ("z", None)}


PARAGRAPH = "Many words make up this paragraph of an article about everyday things. " * 4
REMARK = "<li><p>I liked this one a lot, thanks.</p></li><li>Not so sure about that, are you?</li>"


@pytest.mark.parametrize("page", [
    "<body>{p}{p}{p}</body>", "<body>{t}<br><br>{t}{t}</body>",
    "<body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>{p}{p}{p}<footer><p>Copyright notice of the firm.</p></footer></body>",
    "<body><article>{p}{p}{p}</article><div id='comments'><ol>{r}</ol></div></body>",
    "<body><div class='entry-content'>{p}{p}{p}</div><div id='comments' class='comments-area'><ol class='comment-list'>{r}</ol></div></body>",
    "<body><div id='content'><div>{p}{p}{p}</div></div><div id='footer'><ul>{r}</ul></div></body>"])
def test_plain_pages_and_lists_of_comments(model, page):
    """Made-up pages: articles without an element of their own, comments and footers made of lists."""
    assert model.extract(page.format(p=f"<p>{PARAGRAPH}</p>", t=PARAGRAPH, r=REMARK)) == " ".join((PARAGRAPH * 3).split())
