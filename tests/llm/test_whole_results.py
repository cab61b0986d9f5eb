"""Each job over a text collection against a plain computation of its whole result, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mendtab.llm import queries

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau Été 10% #a <b>".split()
SPACE = " \t\n\x0b\x0c\r"
ODD = [None, "", " ", "\n", "\n\n", "é\u2028ü\x85\x1c", "word " * 20_000, "x" * 70_000, "a\tb\r\n A\tB ", "😀 token=😀", "token token : 'abcdefgh"]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _texts():
    """Made-up texts with shared lines, copies and credentials."""
    rng = random.Random(11)
    lines = [" ".join(rng.choices(WORDS, k=12)) for _ in range(6)] + ["", "  "]
    out = []
    for k in range(150):
        own = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 40))) for _ in range(5)]
        own += [rng.choice([" ", ""]) + rng.choice(lines).upper() + rng.choice(["\r", "\t", ""]) for _ in range(k % 4)]
        if k % 7 == 0:  # made-up credentials
            key = "".join(rng.choices("0123456789abcdef", k=rng.choice([7, 8, 31, 32, 40])))
            own.append(rng.choice(["Api_Key: ", 'password"="', "ſecret=", "AKIA", "see ", "SECRET  =  'tokens="]) + rng.choice([key, key.upper()]))
        rng.shuffle(own)
        out.append("\n".join(own))
    return out + out[:3] + ODD


TEXTS = dict(enumerate(_texts(), 5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = tmp_path_factory.mktemp("tables")
    docs = [(i, text, ["aa", "bb", None][i % 3], "made", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{made}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in TEXTS if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{made}/labels.parquet")
    return str(made)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_lines_that_many_documents_share_go(spark, folder):
    lines = {i: (text or "").split("\n") for i, text in TEXTS.items()}

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    held = Counter(k for own in lines.values() for k in {key(x) for x in own})
    expected = {}
    for i, own in lines.items():
        left = [x for x in own if not key(x) or held[key(x)] < 10]
        expected[i] = (len(own), len(own) - len(left), _sha("\n".join(left)))
    assert {r.doc_id: tuple(r)[1:4] for r in queries.drop_repeated_lines(spark, folder).collect()} == expected
    assert any(n for _, n, _ in expected.values())


def test_statistics_of_documents(spark, folder):
    expected = {}
    for i, text in TEXTS.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    got = queries.judge_documents(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == expected
    assert not any(r.kept and r.base_failed for r in got)


def test_places_of_credentials_with_fixed_patterns(spark, folder):
    patterns = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
                "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    expected, found = {}, Counter()
    for i, text in TEXTS.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (p, group, least)) in enumerate(patterns.items())
                 for m in p.finditer(text or "") if len(m[group]) >= least]
        counts = Counter(kind for _, _, kind, _ in spans)
        found += counts
        expected[i] = (*(counts[k] for k in patterns), _sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))))
    assert {r.doc_id: tuple(r)[1:5] for r in queries.locate_credentials(spark, folder).collect()} == expected
    assert len(found) == 3


def test_packed_pieces_hold_all_ids(spark, folder, tokenizers):
    plain = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    pieces = queries.pack_sequences(spark, folder, tokenizers).collect()
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id]
        ends[p.doc_id] += p.length
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    ids = {i: np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4") for i, text in TEXTS.items()}
    assert ends == {i: len(own) for i, own in ids.items()} and max(sizes.values()) <= 1024
    for p in pieces:
        assert (p.doc_tokens, p.ids_crc32) == (len(ids[p.doc_id]), zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()))
    padding = sum(1024 - n for n in sizes.values() if n & (n - 1))
    assert padding < 0.02 * sum(sizes.values())


def test_conversations_read_back(spark, tokenizers):
    rng = random.Random(12)
    # Made-up turns, some of which hold the template's own control strings.
    said = ["", None, "yes\n", "</s>", "[INST] [/INST]</s><s>", "\\", "<\\/s>", "é😀", "word " * 5000, *WORDS]
    turns = {c: [(rng.choice(["system", "user", "assistant"]), rng.choice(said)) for _ in range(1 + c % 9)] for c in range(60)}
    rows = [(c, t, *turn) for c, own in turns.items() for t, turn in enumerate(own)]
    rng.shuffle(rows)
    made = queries.digest_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizers)
    expected = {}
    for c, own in turns.items():
        learned = "".join(text or "" for role, text in own if role == "assistant")
        expected[c] = (len(own), _sha("".join(f"{role}\n{text or ''}\n" for role, text in own)), len(learned), _sha(learned))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in made.collect()} == expected


def test_listed_rules_and_parts_of_urls(spark, tmp_path):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    hosts = ["Example.ORG", "a.example.org", "badexample.org", "x.COM", "com", "org", "b.net", "org.com", "", "É.org"]
    paths = ["", "/", "/es/1", "/es", "/en/12", "/en/2", "/fr/x", "/de/?q=/fr/", "/DE/1", "?a://b", "#/fr/", "/fr"]
    urls = [f"{scheme}{h}{p}" for scheme in ("http://", "", "x://y://") for h in hosts for p in paths] + [None, "", "://", "http://org"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in queries.judge_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, verdict) for (h, p), verdict in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, max(fits)[1] if fits else None), url
        assert got[i].verdict == max(fits)[2] if fits else got[i].verdict in ("allow", "block")


def test_held_out_documents_and_texts_without_letters(spark, folder):
    got = {r.doc_id: r for r in queries.identify_document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    for i, r in got.items():
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in TEXTS[i] or "")) and r.lang_pred in ("aa", "bb", "und") and 0 <= r.score <= 1


def test_stages_keep_one_of_each_text_and_pack_it_whole(spark, folder, tokenizers, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder)
        assert made.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(made.collect(), docs.schema)
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, single, hidden = left
    assert {i: TEXTS[i] for i in good} == good and len(good) > 50
    assert set(lines) <= set(good) and set(single) < set(lines) and set(hidden) == set(single)
    assert len(set(single.values())) == len(single)
    assert all(len((text or "").split()) >= 50 for text in good.values())
    assert not re.search("[0-9a-f]{32}", "\n".join(hidden.values()))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(hidden)
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
