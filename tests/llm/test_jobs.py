"""The ready-made corpus jobs against plain Python over the same small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seriesframe.llm import jobs

SPACES = " \t\n\v\f\r"


def table(tables, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{tables}/{name}.parquet')").fetchall()


@pytest.fixture(scope="module")
def texts(small_dir):
    return {i: t or "" for i, t in table(small_dir, "documents", "doc_id, text")}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_hold_equal_texts_and_equal_bytes(spark, small_dir, texts):
    rows = jobs.document_shards(spark, small_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    shards, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r.shard].append(r)
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(shards) == list(range(8)) and all(len(s) == 1 for s in homes.values())
    assert all(sorted(r.slot for r in members) == list(range(len(members))) for members in shards.values())
    loads = [sum(r["size"] for r in members) for members in shards.values()]
    assert max(loads) - min(loads) <= max(Counter(len(t.encode()) + 1 for t in texts.values()))


def test_pieces_and_tokens(spark, small_dir, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    want = {}
    for i, t in texts.items():
        ids = model.encode(t)
        want[i] = (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))
    assert by_id(jobs.document_pieces(spark, small_dir), "n_tokens", "ids_sha256", "decoded_sha256") == want
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    counts = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert by_id(jobs.document_token_counts(spark, small_dir), "n_bytes", "n_tokens", "over_limit") == {
        i: (len(texts[i].encode()), n, n > 512) for i, n in counts.items()}


def test_packed_pieces_fill_sequences_without_gaps(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    want = set()
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            part = ids[k:k + 4096]
            want.add((i, k // 4096, k, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))))
    rows = jobs.packed_documents(spark, small_dir).collect()
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= 1.03 * sum(length for *_, length, _ in want) / 4096 + 1


def test_shared_lines(spark, small_dir, texts):
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[lower(line.strip(SPACES))].add(i)
    want = {}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines for key in [lower(x.strip(SPACES))]
                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert by_id(jobs.shared_lines_dropped(spark, small_dir), "n_lines", "n_dropped", "kept_sha256") == want


def test_measures_of_documents(spark, small_dir, texts):
    want = {}
    for i, t in texts.items():
        words = [w for w in re.split(f"[{SPACES}]+", t) if w]
        lines = [x for x in t.split("\n") if x.strip(SPACES)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", "".join(words))),
                   len(lines) - len(set(lines)), len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))
    judged = jobs.judged_documents(spark, small_dir)
    assert by_id(judged, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert judged.where("kept and base_failed").isEmpty()


def test_fingerprints_and_their_groups(spark, small_dir, texts):
    prints = {}
    for i, t in texts.items():
        words = [w for w in re.split(f"[{SPACES}]+", lower(t)) if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= least < root[i]
            root[i] = min(least, root[i])
    assert by_id(jobs.near_duplicates(spark, small_dir), "fingerprint", "component_id") == {
        i: (f"{prints[i]:016x}", root[i]) for i in prints}


def test_site_rules_of_urls(spark, small_dir):
    sites = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    want = {}
    for page, url in table(small_dir, "pages", "page_id, url"):
        rest = (url or "").partition("://")[2]
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for (h, p), v in sites.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[page] = (host, path, *(max(fits)[1:] if fits else (None, None)))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in jobs.judged_urls(spark, small_dir).collect()}
    assert got == want


def test_pages_and_grades_have_a_row_each(spark, small_dir, texts):
    pages = {r.page_id: (r.url, len(r.text)) for r in jobs.page_texts(spark, small_dir).collect()}
    assert {p: u for p, (u, _) in pages.items()} == dict(table(small_dir, "pages", "page_id, url"))
    assert {r.page_id: r.n_chars for r in jobs.page_texts(spark, small_dir).collect()} == {p: n for p, (_, n) in pages.items()}
    assert by_id(jobs.document_grades(spark, small_dir)).keys() == texts.keys()


def test_pipeline_keeps_columns_of_any_name(spark, small_dir, out_dir):
    os.symlink(f"{small_dir}/labels.parquet", f"{out_dir}/labels.parquet")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = {"kept": F.lit("yes"), "expected_grade": F.lit("A"), "N_Words": F.lit(-1), "_keep": F.lit(None).cast("int"),
             "row_id": F.concat(F.lit("row "), "doc_id"), "others": F.lit(1), "a b.c": F.lit(2)}
    docs.withColumns(extra).write.parquet(f"{out_dir}/documents.parquet")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    plain = {tuple(r) for r in corpus_pipeline.run(spark, small_dir).select(columns).collect()}
    assert plain == {tuple(r) for r in corpus_pipeline.run(spark, out_dir).select(columns).collect()}
    left = spark.read.parquet(f"{out_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, left, out_dir))
        assert left.columns == [*docs.columns, *extra], name
        odd = left.where("row_id <> concat('row ', doc_id) or kept <> 'yes' or N_Words <> -1 or _keep is not null")
        assert odd.isEmpty() and left.count(), name
