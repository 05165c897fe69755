"""Main text of pages, archives that give every page back, and text quality."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from datetime import datetime, timedelta, timezone

import pytest

from regilake.llm.html_text import main_text, page_model, page_texts
from regilake.llm.quality import document_quality, label_model, quality_scores
from regilake.llm.warc import parse_records, read_archives, resolve_revisits, write_archives

#: Made-up pages: html and the article in it.
PAGES = [
    (None, ""),
    ("", ""),
    ("<p>Fish &amp; chips,\n <b>very</b> good.", "Fish & chips, very good."),
    (
        "<body><nav><ul><li><a href=/>Home</a></ul></nav><script>'<p>no</p>'</script><article><h1>On   tides</h1>"
        "<p>High water<br>comes twice.<p>Low too &lt;mostly&gt;.<div class='comments'><p>I liked this one.</p></div>"
        "</article><footer>&copy; us</footer></body>",
        "On tides High water comes twice. Low too <mostly>.",
    ),
    ("<article><p>" + "word " * 50_000 + "</p></article><aside>More</aside>", ("word " * 50_000).strip()),
]


def test_articles():
    assert [main_text(html or "", page_model()) for html, _ in PAGES] == [text for _, text in PAGES]


def test_articles_as_rows(spark):
    pages = spark.createDataFrame([(i, None, h) for i, (h, _) in enumerate(PAGES)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == {i: t for i, (_, t) in enumerate(PAGES)}


PAYLOADS = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "b", None, "b", "", "b", "x" * 200_000, "<p>é\r\n\r\nWARC/1.1\r\n</p>"]


@pytest.mark.parametrize("smallest", [0, 2])
def test_archives_give_pages_back(spark, tmp_path, smallest):
    rows = [(10 + i, None if i == 1 else f"http://x/{i} \n", h) for i, h in enumerate(PAYLOADS)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = str(tmp_path / "warc")
    write_archives(pages, path, smallest)
    records = read_archives(spark, path)
    got = {r.page_id: r for r in resolve_revisits(records).collect()}
    stored = {r.page_id: r.payload for r in records.collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or "")) if len(data) >= smallest else page_id
        row = got[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload_bytes == len(data)
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert stored[page_id] == (data if first == page_id else None)


def test_archive_files_are_bounded_and_large_pages_whole(spark, tmp_path):
    rows = [(i, "http://x", random.Random(i).randbytes(3_000_000).hex() if i % 10 == 0 else f"page {i}") for i in range(60)]
    path = str(tmp_path / "warc")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1), path, file_bytes=1 << 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.page_id: r.payload.decode() for r in read_archives(spark, path).collect()} == {i: h for i, _, h in rows}
    records = 0
    for file in (tmp_path / "warc").glob("*.warc.gz"):
        data, held = file.read_bytes(), 0
        size = len(data)
        while data:  # every record can be unpacked alone
            unpacker = zlib.decompressobj(wbits=31)
            (headers, _), = parse_records(unpacker.decompress(data))
            written = datetime.fromisoformat(headers["warc-date"])
            assert abs(datetime.now(timezone.utc) - written) < timedelta(minutes=10)
            data, held = unpacker.unused_data, held + 1
        assert size <= 1 << 20 or held == 1
        records += held
    assert records == len(rows)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0


def test_quality_agrees_with_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = document_quality(spark, medium_dir).join(labels, "doc_id").collect()
    good = [r.keep for r in rows if r.quality == 1]
    poor = [r.keep for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(poor) <= 0.1 * len(poor)


def test_short_texts_are_judged(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    short = docs.filter("size(split(trim(text), '\\\\s+')) < 10").join(labels, "doc_id").select("doc_id", "quality")
    rows = document_quality(spark, medium_dir).join(short, "doc_id").collect()
    assert {r.quality for r in rows} == {0, 1}
    assert all(r.keep == (r.quality == 1) for r in rows)


def test_texts_without_spaces_are_judged(spark, medium_dir):
    # Made up for the test: encoded bytes, packed code, Chinese prose, a table row and a greeting.
    texts = [
        (-1, base64.b64encode(b"".join(hashlib.sha256(bytes([k])).digest() for k in range(90))).decode(), False),
        (-2, "f=(a,b)=>{c[a]={x:1,y:[2,3]};d|=b&&a?{e:$}:{};};" * 40, False),
        (-3, "今天天气很好，我们去公园散步。孩子们在草地上玩耍。" * 20, True),
        (-4, "Home | About | Contact |", False),
        (-5, "Hello, world!", True),
    ]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([t[:2] for t in texts], "doc_id bigint, text string"))
    got = {r.doc_id: r.keep for r in quality_scores(docs).filter("doc_id < 0").collect()}
    assert got == {doc_id: keep for doc_id, _, keep in texts}


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id bigint, text string")
    assert all(r.keep for r in quality_scores(docs).collect())
    assert quality_scores(docs.limit(0)).count() == 0


#: Made-up texts that no document resembles, and whether they should be kept.
UNSEEN = [
    (" ".join(random.Random(1).choices("buy cheap shoes online now sale".split(), k=400)), False),
    ("Buy the best cheap shoes online today at our store. " * 200, False),
    ("%%% the *** harbour ### was $$$ rebuilt &&& after " * 10, False),
    ("In 1998 the firm sold 4,500 units for 12,300 dollars, and by 2004 it had reached 98,750 units a year. Revenue rose "
     "from 1,250,000 to 3,400,000 dollars between 2001 and 2003, while costs fell by 12.5 percent to 840,000.", True),
    ('def area(width, height):\n    """Area of a rectangle."""\n    if width < 0 or height < 0:\n        raise ValueError("size")\n'
     "    return width * height\n\nfor w, h in [(1, 2), (3, 4)]:\n    print(area(w, h))\n", True),
    ("The harbour was rebuilt after the storm, and within two years the market had returned. " * 2, True),
]


def test_wording_is_judged_beyond_the_texts_at_hand(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    unseen = spark.createDataFrame([(-i, text) for i, (text, _) in enumerate(UNSEEN, 1)], docs.schema)
    rows = quality_scores(docs.unionByName(unseen)).where("doc_id < 0").collect()
    assert {-r.doc_id: r.keep for r in rows} == {i: keep for i, (_, keep) in enumerate(UNSEEN, 1)}


def test_label_model_trusts_labellers_that_agree():
    labels = label_model({"+++": 900, "--+": 80, "+-+": 10, "---": 10, "...": 5})
    assert labels["+++"] > 0.9 > 0.1 > labels["--+"]
    assert 0.5 < labels["..."] < 1
