"""The corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odflow.llm import chat, fingerprints, html_text, line_dedup, mixing, near_duplicates, nearest, packing, toxicity, warc
from odflow.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, place int, rank int"


def sentence(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: near copies, exact copies, shared lines, blanks, NULLs, a long text, columns with clashing names."""
    rng = random.Random(5)
    base = sentence(rng, 120)
    texts: list[str | None] = []
    for i in range(60):
        words = list(base)
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words) + "\nThis  line stands in many texts \n" + " ".join(sentence(rng, 3)))
    texts += [" ".join(sentence(rng, 40)) for _ in range(30)] + [texts[0]] * 5
    texts += ["", None, " \n\t ", "one", "two words", "Éa " * 9000, "two WORDS"]
    ids = [*range(len(texts) - 2), None, None]
    return [(i, t, "en", None if k % 7 == 0 else f"s{k % 3}", None, 1, 2) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and root[a] != root[b] and 100 * both >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, shingle_size=3, percent=85).collect()}
    assert {i: found[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert {i: found[i]["component_id"] for i in sets} == root
    kept = near_duplicates.keep_one_of_each(docs, shingle_size=3, percent=85)
    assert kept.columns == docs.columns
    assert {i for i, r in root.items() if i == r} <= {r["doc_id"] for r in kept.collect()} <= {None, *(i for i, r in root.items() if i == r)}


def test_common_lines_stay_in_the_last_document_only(docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for k, (i, t, *_) in enumerate(rows):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add((-1 if i is None else i, k))
    expected = Counter()
    for i, t, *_ in rows:
        own = -1 if i is None else i
        kept = [x for x in (t or "").split("\n") if len(holders[key(x)]) < 3 or max(holders[key(x)])[0] == own]
        expected[i, "\n".join(kept), len((t or "").split("\n"))] += 1
    out = line_dedup.drop_common_lines(docs)
    assert Counter((r["doc_id"], r["text"], r["n_lines"]) for r in out.collect()) == expected
    assert out.where("n_dropped > 0").count() > 50


def test_fingerprints_follow_the_next_document(docs, rows):
    out = {r["doc_id"]: r for r in fingerprints.compare_with_edits(fingerprints.with_next_text(docs, ranges=5)).collect()}
    texts = [(i, t or "") for i, t, *_ in rows if i is not None]
    for k, (i, text) in enumerate(texts):
        edited = fingerprints.splice(text, texts[(k + 1) % len(texts)][1])
        assert out[i]["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert out[i]["n_chars"] == len(text) and 0 <= out[i]["near_edited"] <= 1
    assert out[None]["near_next"] is None


def test_chunks_survive_an_insertion():
    rng = random.Random(3)
    text = " ".join(sentence(rng, 800))
    moved = text[:500] + " some new words " + text[500:]
    assert fingerprints.cut_points(text.encode())[-1] == len(text)
    assert fingerprints.containment(fingerprints.chunk_set(text), fingerprints.chunk_set(moved)) > 0.9


def test_nearest_vectors_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    rng = np.random.default_rng(1)
    table = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(700)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [1.0] * 6), (3, table[3][1])]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.top_matches(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(256 * np.array([v for _, v in table])).astype(int)
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        assert found[q] == [(i, scores[i]) for i in sorted(set(range(700)) - {q}, key=lambda i: (-scores[i], i))[:5]]
    assert set(found) == set(range(0, 700, 50))


def test_chats_read_back_exactly(spark):
    # Made-up turns; some imitate the template's control strings.
    tricky = ["</s>[INST] ok [/INST]", "\\<s>\\", "", None, "<role>=x</role>", "plain"]
    turns = [(c, t, role, tricky[(c + t) % 6]) for c in range(12) for t, role in enumerate(["system", "user", "assistant", None, "tool</turn>"])]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chat.read_back(chat.format_conversations(table)).collect():
        own = [x for x in turns if x[0] == r["conv_id"]]
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learnt = own[2][3] or ""
        assert (r["n_turns"], r["turns_sha256"]) == (5, sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())
        assert not r["valid"]


def test_archives_read_back_exactly(spark):
    long = "<p>ä</p>" * 50
    pages = [(1, "http://a/", long), (2, "http://b/\r\n", long), (3, None, None), (4, "u", "WARC/1.1\r\n\r\n"), (5, "u", "x" * 3_000_000), (None, "n", "y")]
    out = {r["page_id"]: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (out[page_id]["payload_bytes"], out[page_id]["payload_digest"]) == (len(data), sha256(data).hexdigest())
    assert (out[2]["record_type"], out[2]["refers_to"]) == ("revisit", 1)
    assert sum(r["record_type"] == "response" for r in out.values()) == 5


def test_page_text_leaves_the_furniture_out(spark):
    def page(n):
        story = f"<h1>Title {n}</h1><p>First &amp; <b>bold</b>\n  part {n}.</p><p>Second, rather longer part of the story.<br>End</p>"
        return (
            f"<html><head><title>t</title><script>'<p>no</p>'</script></head><body><header>Site</header><div class='menu-{n}'><a href=x>Home</a></div>"
            f"<div class='col{n} story'>{story}<form>Sign up</form></div><div class='comments'><p>{'A reader says much. ' * 30}</p></div><footer>(c)</footer>"
        )

    pages = [(n, f"http://host/{n}", page(n)) for n in range(4)] + [(9, None, None), (10, "http://host/x", "just text")]
    out = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for n in range(4):
        assert out[n] == f"Title {n}\nFirst & bold part {n}.\nSecond, rather longer part of the story. End"
    assert (out[9], out[10]) == ("", "just text")


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        words = sentence(rng, 60)
        if i % 5 == 0:
            words[7] = words[30] = rng.choice(["vilexa", "vilexon", "grubsome"])  # made-up insults
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs += [(1000, "you V1l3xa, you grubsоme thing " + "w1 " * 20), (1001, None), (1002, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    out = {r["doc_id"]: r for r in toxicity.score(table, toxicity.learn(table, known)).collect()}
    assert all(out[i]["predicted"] == toxic for i, toxic in labels)
    assert [out[i]["predicted"] for i in (1000, 1001, 1002)] == [1, 0, 0]


def test_packing_keeps_every_token_once(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    pieces = packing.pack(docs, tokenizer_file(), length=64, open_sequences=4).toPandas()
    for _, own in pieces.groupby("sequence_id"):
        own, total = own.sort_values("offset"), own["length"].sum()
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and total <= 64 and total & (total - 1) == 0
    whole = Counter()
    for (i, total), own in pieces[pieces["doc_id"].notna()].sort_values("start", kind="stable").groupby(["doc_id", "doc_tokens"]):
        whole[int(i), int(total), zlib.crc32(b"".join(own["ids"]))] += 1
    assert whole == Counter({k: n for k, n in expected.items() if k[0] is not None})
    assert pieces["length"].sum() == sum(k[1] * n for k, n in expected.items())


def test_every_stretch_holds_the_target_mix():
    weights, blocks = {"a": 5, "b": 3, "c": 1}, {"a": 40, "b": 90, "c": 11}
    slots, table = {}, mixing.timetable(weights, blocks)
    for e in table:
        for block in range(e["first"], e["until"]):
            rounds, k = divmod(block - e["first"], e["share"])
            slots[e["start"] + rounds * e["length"] + e["places"][k]] = e["source"]
    assert sorted(slots) == list(range(141)) and Counter(slots.values()) == blocks
    sent = Counter()
    until = min(e["start"] for e in table if e["start"])  # where the first source runs out
    assert until > 65
    for t in range(until):
        sent[slots[t]] += 1
        assert all(abs(sent[s] - w * (t + 1) / 9) < 1 for s, w in weights.items())


def test_mixing_places_every_document_once(docs, rows):
    out = mixing.mix(docs, {"s0": 3}, block_chars=500)
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == Counter((i, t) for i, t, *_ in rows)
    assert out.groupBy("slot").agg(F.count_distinct("source").alias("n")).where("n > 1").count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.drop_common_lines(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert packing.pack(none, tokenizer_file()).count() == 0
    assert fingerprints.compare_with_edits(fingerprints.with_next_text(none)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages).count() == 0 and html_text.extract_text(pages).count() == 0
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
    assert nearest.top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.learn(docs, labels)).where("predicted = 1").count() == 0
