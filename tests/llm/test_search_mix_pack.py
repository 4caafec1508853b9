"""Search, mixing, packing, surrogates and archives. All texts and data are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from bivouac.llm import archives, mixing, nearest, packing, surrogates
from bivouac.session import stored


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 50)
    draw = np.random.default_rng(2)
    rows = [(k, draw.normal(size=6).round(1).tolist()) for k in range(150)]
    rows += [(150, rows[0][1]), (151, rows[0][1]), (152, None), (153, [None] * 6), (154, [float("nan")] * 6), (155, [1e12] * 6)]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = sorted(tuple(r) for r in nearest.top_k(vectors, vectors.where("vec_id % 10 = 0"), 5).collect())
    whole = {r.vec_id: r.v for r in vectors.collect()}
    assert len(whole) == 153
    want = []
    for q in (i for i in whole if i % 10 == 0):
        found = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(found, 1)]
    assert got == sorted(want)
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_a_block_is_scored_by_groups_of_rows(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-9, 9, (3000, 8))
    vectors[::7] = vectors[0]  # many equal scores
    pivots = nearest.choose_pivots(vectors[:200].astype(float), 6)
    far = [np.linalg.norm(pivots - v, axis=1) for v in vectors]
    rows = pd.DataFrame({"vec_id": draw.permutation(3000), "v": list(vectors), "far": far})
    calls, plain = [], nearest.scores
    monkeypatch.setattr(nearest, "scores", lambda *args: calls.append(1) or plain(*args))
    got = nearest.best_of_block(rows[:500], rows, 20).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    assert len(calls) <= 50
    ids = rows["vec_id"].to_numpy()
    for query, best in got.groupby("query_id"):
        score = vectors @ vectors[np.flatnonzero(ids == query)[0]]
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != query][:20]
        assert best["vec_id"].tolist() == ids[order].tolist() and best["score"].tolist() == score[order].tolist()
    assert got["query_id"].nunique() == 500


def test_every_prefix_of_a_period_is_within_one_block():
    draw = random.Random(4)
    for _ in range(50):
        slots = mixing.whole_slots([draw.random() ** 3 + 1e-4 for _ in range(draw.randint(1, 60))], 512)
        sent = [0] * len(slots)
        for source, turn, slot, release, due in mixing.one_period(slots):
            assert release <= slot < due and turn == sent[source]
            sent[source] += 1
            assert all(abs(n - w * (slot + 1) / 512) < 1 for n, w in zip(sent, slots))


def test_mixing_keeps_every_row(spark):
    rows = [(k, "t" * (k % 50), f"s{k % 3}" if k % 4 else None, "clash") for k in range(200)] + [(None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, name string")
    mixed = mixing.mix(docs, block_chars=100)
    assert sorted(map(str, mixed.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert mixing.in_mixed_order(docs).columns == [*docs.columns, "mix_slot", "mix_weight"]
    assert mixing.mix(docs.limit(0)).isEmpty()


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(6)
    texts = [None, "", "Ünïcode H̱ J̌ x y", "a  b\t\nC.D", "<|endoftext|> <|ENDOFTEXT|>", " ".join(f"W{draw.random()}" for _ in range(3000))]
    texts += [" ".join(f"w{draw.randrange(500)}" for _ in range(draw.randint(1, 300))) for _ in range(60)]
    letters = [chr(c) for c in range(0x20, 0x3000) if chr(c).isprintable()] + list(" .,\n\t") * 300
    texts += ["İ. Yılmaz İ, b", *("".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(2000))]
    rows = [(k, t, ["a", "b", None][k % 3], 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n int")
    tokenizer = Tokenizer.from_file(path)
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t, *_ in rows}
    for shares in (None, {"a": 8, "b": 1}):
        pieces = packing.pack(docs, path, shares, length=256).collect()
        places = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert all(p.offset + p.length <= 256 for p in pieces)
        got = {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert p.start == got.get(p.doc_id, 0)
            assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
            got[p.doc_id] = p.start + p.length
        assert got == {k: len(v) for k, v in ids.items()}
    assert packing.pack(docs.limit(0), path).isEmpty()


def test_sequences_hold_the_mixture(spark):
    text = "one two three four five six seven " * 100
    docs = spark.createDataFrame([(k, text, "small" if k % 17 == 0 else "large") for k in range(170)], "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").where("sequence_id < 5").collect()
    for k in range(5):  # a sixteenth of the large source's text weighs a quarter of it
        small = sum(p.length for p in pieces if p.sequence_id == k and p.source == "small")
        assert abs(small - packing.SEQUENCE / 5) <= 2


def test_packing_follows_the_mixture(spark):
    text = "one two three four five six seven " * 30
    docs = spark.createDataFrame([(k, text, "ab"[k % 2]) for k in range(400)], "doc_id bigint, text string, source string")
    mixed = stored(mixing.in_mixed_order(docs, {"a": 3, "b": 1}, block_chars=5000), "mixed")
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert abs(sum(p.length for p in pieces if p.sequence_id == 3 and p.source == "a") - packing.SEQUENCE * 3 / 4) <= 2
    slots = {r.doc_id: r.mix_slot for r in mixed.collect()}
    for source in "ab":
        served = [p for p in pieces if p.source == source and p.start == 0]
        order = [slots[p.doc_id] for p in sorted(served, key=lambda p: (p.sequence_id, p.offset))]
        assert order == sorted(order) and len(set(order)) > 10


def test_a_rare_source_has_no_empty_pieces(monkeypatch):
    monkeypatch.setattr(packing, "TABLE", 1000, raising=False)
    totals = np.array([600_000, 100, 399_900])
    order = packing.RoundRobin(totals, totals, 2048)
    found = [order.pieces(q, np.array([0, n // 3]), np.array([n // 3, n - n // 3])) for q, n in enumerate(totals.tolist())]
    assert len(found[1][0]) == 100 and all((size > 0).all() for _, _, size, _ in found)
    places = sorted((a, n) for *_, size, place in found for a, n in zip(place.tolist(), size.tolist()))
    assert places[0][0] == 0 and sum(places[-1]) == 1_000_000
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_words_get_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [
        "", "  ", "Don't! it's!'s x'!! don'!t _a_ a_ 9_. end.", "a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|> <|",
        "\u00e9! E\u0301!!! x\u0301!? \u00bd! \u0391\u03a3. \u0130! \u6771\u4eac! a\u0085b!", "one (two), three...\nfour\tfive;",
    ]
    whole = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, words.kind).tolist() for x in words.ids(texts)] == [x.ids for x in whole]


def test_plain_words_skip_normalising(monkeypatch):
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [c for c in map(chr, range(0x530)) if packing.plain_word().fullmatch(c)]
    texts = ["", "Stra\u00dfe \u041c\u043e\u0441\u043a\u0432\u0430, \u00c9t\u00e9 the \u0153uvre", " ".join(f"{a}{b}x {a}" for a, b in zip(letters, letters[1:]))]
    whole = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    list(words.ids([", "]))
    monkeypatch.setattr(words, "_encode", None)  # the way of all other words
    assert len(letters) > 900
    assert [np.frombuffer(x, words.kind).tolist() for x in words.ids(texts)] == [x.ids for x in whole]


def test_surrogates_stay_distinct_and_consistent(spark):
    texts = [f"Mail p{k % 5}@mail.example.com, call +1 (201) 555-010{k % 5}!" for k in range(10)] + [None, "", "No data in version 2.0 here."]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, value string")
    # So short values that first draws collide.
    short = spark.createDataFrame([("secret", f"a{k}") for k in range(10)] + [("secret", f"b{k}") for k in range(10)], "kind string, value string")
    drawn = surrogates._without_conflicts(short, b"k" * 32).collect()
    assert max(r.attempt for r in drawn) > 0
    assert len({r.new for r in drawn}) == 20 and not {r.new for r in drawn} & {r.value for r in drawn}
    new = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "key").collect()}
    assert len({new[k] for k in range(10)}) == 5 and all(new[k] == new[k + 5] for k in range(5))
    assert not any("p1@" in (t or "") or "555-010" in (t or "") for t in new.values())
    assert [new[k] for k in (10, 11, 12)] == texts[10:]


def test_later_draws_have_more_to_choose_from(monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ["ba", "be"], "cyrillic": ["ба", "бе"]})
    names = [("surname", f"name{k}") for k in range(500)] + [("given-f", f"имя{k}") for k in range(500)]
    for values in (names[:500], names[500:], [("secret", str(k)) for k in range(10)] * 50, [("phone", str(k)) for k in range(10)] * 50):
        first, later = ({surrogates.surrogate(*v, n, b"k" * 32) for v in values for n in range(a, a + 2)} for a in (0, 12))
        assert len(later) > len(first)
        assert min(map(len, later)) > min(map(len, first))


def test_phone_numbers_of_many_countries_are_found():
    phones = [
        "+33 1 23 45 67 89", "06 12 34 56 78", "06.12.34.56.78", "06 01 02 03 04", "+49 30 1234567", "0171 1234567", "(030) 1234567",
        "0171/1234567", "+49 (0)30 1234567", "+34 612 34 56 78", "612 34 56 78", "91 234 56 78", "612 345 678", "555 867 5309",
        "+1 (743) 555-3824", "0612345678",
    ]
    found = lambda text: [text[a:b] for a, b, *_ in surrogates.mentions(text)]
    for phone in phones:
        assert found(f"Call {phone}, or 20 others.") == [phone]
        for other in ("0171 7654321", "190.137.223.204", "4111 1111 1111 1111"):
            assert found(f"{phone} / {other}") == [phone, other]
    for other in ("01/02/2003 - 05/04/2003", "01.02.03 - 05.04.03", "2003-01-02 03", "1 000 000 000", "0.12345678", "08:30 09:15 10 11"):
        assert found(f"It says {other} there.") == []
    assert found("0123 4567 8901 2345") == ["0123 4567 8901 2345"]


def test_names_keep_script_and_coreference():
    text = surrogates.replaced("Mrs Ana Lopez left. Lopez called г-жа Анна Иванова.", b"k" * 32, {})
    words = text.replace(".", "").split()
    assert words[2] == words[4] != "Lopez" and words[0] == "Mrs"
    assert all("а" <= c.lower() <= "я" for c in words[7] + words[8])


def test_arc_files_become_warc_files(spark, tmp_path):
    big = b"x" * 1500
    body = lambda n: b"HTTP/1.0 200 OK\r\nX-N: %d\r\n\r\n" % n + big
    one = [(b"http://a.example/ 192.0.2.1 19970101000000 text/html", body(1)), (b"dns:a.example 192.0.2.1 19970101 text/dns", b"raw\nbytes \xff")]
    two = [(b"http://b.example/ 192.0.2.1 19980101000000 text/html 200 - - 0 f.arc", body(2)), (b"http://c.example/ 192.0.2.1 19990101000000 text/html 200 - - 0 f.arc", b"")]
    for version, rows in ((1, one), (2, two)):
        about = b"%d 0 me\nfields\n" % version
        data = b"filedesc://f%d.arc 0.0.0.0 19970101000000 text/plain %d\n%s\n" % (version, len(about), about)
        for k, (head, content) in enumerate(rows):
            data += b"%s %d\n%s\n" % (head, len(content), content) + (b"damaged line\n" if k == 0 else b"")
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"f{version}.arc").write_bytes(data)
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.uri: r for r in archives.warc_captures(spark, str(tmp_path / "warc")).collect()}
    kinds = {u: (r.type, r.payload_bytes, r.date[:10]) for u, r in got.items()}
    assert kinds == {
        "http://a.example/": ("revisit", 1500, "1997-01-01"),
        "dns:a.example": ("resource", 11, "1997-01-01"),
        "http://b.example/": ("response", 1500, "1998-01-01"),
        "http://c.example/": ("resource", 0, "1999-01-01"),
    }
    assert got["http://a.example/"].refers_to == got["http://b.example/"].id
    assert got["http://a.example/"].payload_digest == hashlib.sha1(big).hexdigest()
    assert b"sha1:" + base64.b32encode(hashlib.sha1(big).digest()) in b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part*"))


def test_hyphenated_words_are_no_secrets():
    # Made-up keys.
    plain = "covid-19-vaccine-rollout state-of-the-art-2020 http://a.example/2021-05-the-3d-printing-of-houses"
    assert surrogates.mentions(plain) == []
    for text in ("550e8400-e29b-41d4-a716-446655440000", "sk-proj-a8Kd92LmQ0xZ7Vb3", "abcdefghijklmnopqrst12345"):
        assert [m[2] for m in surrogates.mentions(f"it is {text} now")] == ["secret"]


def test_names_differ_whatever_their_kind_and_title(spark):
    texts = ["Dr Ana Berg", "Mrs Ana Berg", "Frau Ana Storch", "Dr Kim Ana", "Mr Kim Holt", "Mrs Kim Holt"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    new = [r.text.split() for r in surrogates.with_surrogates(docs, "key").orderBy("doc_id").collect()]
    assert len({new[k][1] for k in (0, 1, 2)}) == 1 and new[0][2] == new[1][2] and len({new[k][1] for k in (3, 4, 5)}) == 1
    names = [("surname", f"name{k}") for k in range(4000)] + [("given-n", f"given{k}") for k in range(4000)]
    drawn = surrogates._without_conflicts(spark.createDataFrame(names, "kind string, value string"), b"k" * 32)
    assert drawn.select("new").distinct().count() == 8000


def test_sources_keep_to_their_targets_in_characters(spark):
    draw = random.Random(2)
    rows = [(k, "x" * int(draw.paretovariate(1.5) * 40 % 900), draw.choice("aaaaabbbc")) for k in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights, size = {"a": 1.0, "b": 0.37, "c": 0.0004}, 2000
    found = mixing.mix(docs, weights, block_chars=size).select("source", "mix_slot", "mix_release", "mix_deadline", F.length("text").alias("n")).collect()
    assert len(found) == len(rows)
    for source, weight in weights.items():
        own = sorted((r for r in found if r.source == source), key=lambda r: r.mix_slot)
        assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in own)
        sent, share = 0, weight / sum(weights.values())
        for r, later in zip(own, [*own[1:], None]):
            sent += r.n
            if later and later.mix_slot > r.mix_slot:
                # Within a block, give or take a document that runs over the cut.
                assert abs(sent / size - share * (r.mix_slot + 1)) < 1 + 900 / size
