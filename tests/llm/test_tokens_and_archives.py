"""Round trips: token ids, formatted conversations and web archives."""

import base64
import hashlib
import io
import os
import random
import zlib

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.conftest import split_plans
from webtables.llm.byte_bpe import PATTERN, Encoder, _offsets, decode, encode, public_vocabulary, token_digests
from webtables.llm.chat_format import CONTROLS, format_conversations, summarize_conversations
from webtables.llm.warc import archived_pages, plan_revisits, read_archives, records_in_range, warc_record, write_archives


@pytest.fixture(scope="module")
def vocabulary():
    return public_vocabulary()


def test_ids_equal_those_of_the_reference_library(vocabulary):
    ranks = {token: i for i, token in enumerate(vocabulary.tokens)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "b", "=", " ", "th", "he", "in", "\n", "é", "漢", "1", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["", " " * 3000, "a" * 5001, "=" * 4097, "👍🏽" * 20]
    ids, sizes = Encoder(vocabulary).encode(texts)
    edges = _offsets(sizes)
    for i, text in enumerate(texts):
        assert ids[edges[i] : edges[i + 1]].tolist() == library.encode_ordinary(text), repr(text)


def test_decoding_gives_the_bytes_back(spark, vocabulary):
    texts = [None, "", "Grüße, 世界!\n\n  x", "a" * 100_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.row.doc_id: r for r in decode(encode(docs, vocabulary), vocabulary).collect()}
    assert [bytes(got[i].bytes).decode() for i in range(len(texts))] == [t or "" for t in texts]
    assert got[0].ids == [] and got[0].row.ids == "own"
    assert encode(docs.limit(0), vocabulary).count() == 0


def test_conversations_read_back_as_they_were(spark, vocabulary):
    # Made-up turns that contain the template's own control strings.
    hostile = [c + "\\" * i + c + "\\" for i in range(4) for c in CONTROLS]
    turns = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(hostile)]
    turns += [(2, 1, "assistant", "b"), (2, 0, None, None), (2, 2, "tool </role>", "é"), (None, 0, "assistant", ""), (2, 1, "assistant", "b")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(rows, vocabulary)
    got = {r.conv_id: r for r in summarize_conversations(formatted, vocabulary).collect()}
    for conv in (1, 2, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    starts = [(r.start, len(r.input_ids)) for r in formatted.where("conv_id = 1").orderBy("turn_no").collect()]
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:], strict=False))
    assert summarize_conversations(format_conversations(rows.limit(0), vocabulary), vocabulary).count() == 0


def test_archives_in_small_ranges_give_every_page_once(spark, tmp_path):
    page = "<p>ü</p>" * 200
    pages = [(1, "http://a.test/ x\r\ny", page), (3, None, page), (2, "u", page), (3, None, page), (4, "u", "short"), (5, "u", "short")]
    pages += [(6, "u", None), (None, "u", page), *((i, "u", os.urandom(i * 20).hex()) for i in range(10, 40))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = write_archives(plan_revisits(table), str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    whole = sorted(map(repr, read_archives(files).collect()))
    assert whole == sorted(map(repr, read_archives(files, range_bytes=97).collect()))
    rows = read_archives(files).collect()
    assert len(rows) == len(pages)
    kept = {(r.page_id, r.record_type, r.refers_to) for r in rows if r.payload_bytes == len(page.encode())}
    assert kept == {("1", "revisit", "3"), ("2", "revisit", "3"), ("3", "response", None), (None, "revisit", "3")}
    assert {r.digest for r in rows if r.page_id in ("1", "3")} == {hashlib.sha1(page.encode()).hexdigest()}
    assert sorted(r.record_type for r in rows if r.page_id in ("4", "5", "6")) == ["response"] * 3


def test_magic_numbers_inside_records_are_not_records():
    trap = b"\x1f\x8b\x08" + b"\x00" * 7
    packed = []
    for i in range(3):
        page = {"page_id": i, "url": "u", "payload": trap * 50, "digest": b"\0" * 20, "refers_to": None}
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)  # stored as it is, so the trap stays visible
        packed.append(packer.compress(warc_record(page, "2026-01-01T00:00:00Z")) + packer.flush())
    data = b"".join(packed)
    file = pa.PythonFile(io.BytesIO(data), "r")
    for width in (1, 50, 333, len(data)):
        found = [r["page_id"] for at in range(0, len(data), width) for r in records_in_range(file, at, min(at + width, len(data)))]
        assert found == ["0", "1", "2"]


def test_archived_pages_equal_a_plain_model(spark, tmp_path):
    htmls = ["x" * 999, "x" * 999, "é" * 500, "é" * 500, "é" * 500, "y" * 1000, None, "", "z" * 3000]
    pages = [(10 * i, f"http://w.test/{i}", html) for i, html in enumerate(htmls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {i: (html or "").encode() for i, _, html in pages}
    want = []
    for i, payload in payloads.items():
        kept = max(j for j, other in payloads.items() if other == payload)
        revisit = len(payload) >= 1000 and kept != i
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", kept if revisit else None))
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == want


def test_a_payload_of_very_many_pages_is_split(spark):
    payload = F.when(F.col("id") % 4 > 0, F.lit("x" * 1000)).otherwise(F.rpad(F.floor(F.col("id") / 8).cast("string"), 1000, "-"))
    pages = spark.range(0, 40_000, 1, 16).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), payload.alias("html"))
    for planned in split_plans(spark, [lambda: plan_revisits(pages)]):
        assert planned.where("refers_to is null").count() == 5_001


def test_token_digests_equal_the_public_library(spark, tmp_path):
    texts = [None, "", " ", "Hello, wörld 12345!\r\n\n  x", "<|endoftext|>", "é" * 300, "don't DON'T 你好　"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        want.append((i, len(ids), *digests))
    got = token_digests(spark, str(tmp_path)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert sorted(map(tuple, got.collect())) == want
