"""Quality rules, personal data, tokens, mixing, chats and the pipeline. All texts,
names, addresses and numbers are made up."""

import os
import random
import sys
from collections import Counter
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

import corpus_pipeline
import plain
from pyspark.sql import functions as F

from audience_tags.llm.bpe import decode_ids, encode_texts
from audience_tags.llm.chats import PART_TURNS, rotate_perspectives
from audience_tags.llm.mixing import fair_cycle, mix_sources
from audience_tags.llm.personal_data import find_personal_data, written
from audience_tags.llm.quality import judge_quality
from audience_tags.llm.token_counts import PATTERN, context_limits, count_tokens, token_lengths

PIECES = [
    "ann@mail.example", "a", "@", ".", "1", "22", ".1", "255", "256", " ", "-", "+", "+49 30 1234567", "4111 1111 1111 1111",
    "é", "😀", "(", "1.2.3.4", "the", "It's", "'s", "’s", "İ", "é", "\n", "\t", "\x1c", " ", "#", "<|endoftext|>", "中",
]


def made_up(n, seed=3):
    r = random.Random(seed)
    texts = ["".join(r.choice(PIECES) for _ in range(r.randrange(40))) for _ in range(n)]
    return [*enumerate(texts), (n, None), (n, None), (None, ""), (n + 1, "the cat sat " * 3000)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit(1)).repartition(3)


def test_quality_measures(spark):
    docs = documents(spark, made_up(300))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in judge_quality(docs).collect():
        assert tuple(row.quality[n] for n in names) == plain.quality(row.text), row.text
        assert row.quality.base_failed == (row.quality.n_words < 50 or 100 * row.quality.n_repeat_words > 50 * row.quality.n_words)
    assert judge_quality(docs.limit(0)).count() == 0


def test_stop_words_count_only_in_languages_with_a_list(spark):
    text = " ".join(f"słowo{chr(97 + i % 26)}{i}" for i in range(60))
    docs = spark.createDataFrame([("pl", text), (None, text), ("en-GB", text), ("de", text)], "lang string, text string")
    assert {r.lang: r.quality.broken for r in judge_quality(docs).collect()} == {"pl": [], None: [], "en-GB": ["stop_words"], "de": ["stop_words"]}
    assert judge_quality(docs.drop("lang")).where("quality.kept").count() == 4


def test_personal_data(spark):
    docs = documents(spark, made_up(3000))
    found = find_personal_data(docs).select("text", written(F.filter("personal_data", lambda s: s["base"])).alias("spans"))
    for row in found.collect():
        assert row.spans == plain.personal_spans(row.text), row.text
    # A published example number, and one with a wrong digit.
    text = "My bank account is DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00."
    (span,) = find_personal_data(documents(spark, [(1, text)])).first().personal_data
    assert (span.kind, text[span.start : span.end], span.score) == ("iban", "DE89 3704 0044 0532 0130 00", 1.0)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_context_of_personal_data(spark):
    def scores(text):
        return [s.score for s in find_personal_data(documents(spark, [(1, text)])).first().personal_data if s.kind in ("card", "ip")]

    assert scores("My card: 4111 1111 1111 1111, 4111 1111 1111 1111") == [1.0, 1.0]
    assert scores("Lorem ipsum 1.2.3.4 ships") == [0.5]
    assert scores("IP 1.2.3.4") == scores("1.2.3.4 hosts") == [0.8]
    assert scores("ip" + " " * 41 + "1.2.3.4") == [0.5]


def test_many_addresses_in_one_text(spark):
    text = ", ".join(["10.0.0.1"] * 100_000)
    spans = find_personal_data(documents(spark, [(1, text)])).first().personal_data
    assert [(s.start, s.end) for s in spans] == [(i * 10, i * 10 + 8) for i in range(100_000)]


def test_encoding_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark, made_up(2000))
    for row in decode_ids(encode_texts(docs, path), path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids), row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    empty = decode_ids(encode_texts(docs.limit(0), path), path)
    assert empty.columns == ["doc_id", "text", "quality", "token_ids", "decoded"] and empty.count() == 0


def test_long_texts_are_encoded_like_the_library(spark):
    """Runs without white space, made up of letters and digits that no token joins."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    r = random.Random(5)
    texts = ["a1" * 500_000, "中" * 200_000, "".join(r.choices("abcjkqvwxzéß", k=300_000)), " " * 1_000_000, "Qz" * 9 + "'s"]
    for row in encode_texts(documents(spark, [*enumerate(texts)]), path).collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids), row.text[:20]


def test_long_white_space_is_counted(spark):
    """A run of white space is one piece, save for its last character before a word."""
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in Path(path).read_bytes().splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ["x" + " " * 20_000 + "y", "\n" * 15_000 + "\t.", "a b" + "\u3000 " * 9000, " " * 12_000 + "é" + "\n " * 7000 + "1"]:
        assert count_tokens(text, library) == len(library.encode_ordinary(text)), text[:3]
    rows = token_lengths(documents(spark, [(1, "x" + " " * 1_000_000 + "y"), (2, " " * 1_000_000)]), path).collect()
    assert sorted(r.n_tokens for r in rows)[0] > 1


def test_context_limits(spark):
    sizes = [0, 0, 3, 3, 3, 5000, 9000, 9000]
    rows = context_limits(spark.createDataFrame([(n,) for n in sizes], "n_tokens long")).collect()
    assert {r.n_tokens for r in rows} == set(sizes)
    for r in rows:
        n = r.n_tokens
        assert (r.n_docs, r.docs_longer) == (sizes.count(n), sum(s > n for s in sizes))
        assert (r.tokens_fitting, r.tokens_truncated) == (sum(s for s in sizes if s <= n), sum(min(s, n) for s in sizes))
        assert r.quantile == pytest.approx(sum(s <= n for s in sizes) / len(sizes))
    docs = documents(spark, [(1, None), (2, ""), (3, "hello hello")])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = sorted(r.n_tokens for r in token_lengths(docs, ranks).collect())
    assert lengths[:2] == [0, 0] and lengths[2] > 1
    assert context_limits(token_lengths(docs.limit(0), ranks)).count() == 0


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 3, "b": 2}, {"a": 50, "b": 30, "c": 7, "d": 13}, {str(k): k for k in range(1, 12)}])
def test_cycle_stays_within_one_slot(weights):
    slots, total = fair_cycle(weights), sum(weights.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(total))
    for source, weight in weights.items():
        for slot in range(total):
            assert abs(sum(s <= slot for s in slots[source]) - (slot + 1) * weight / total) < 1


def test_mix_keeps_every_row(spark):
    rows = [(i % 90, ["a", "a", "b", None][i % 4]) for i in range(400)] + [(None, "new")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("x"))
    mixed = mix_sources(docs, {"a": 2, "b": 1}, block_rows=5).orderBy("position").collect()
    assert Counter((r.doc.doc_id, r.doc.source) for r in mixed) == Counter(rows)
    assert len({r.position for r in mixed}) == len(rows)
    assert Counter(r.stream for r in mixed[:100]) == {"a": 50, "b": 25, "other": 25}
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0
    assert mix_sources(docs.withColumn("tags", F.create_map(F.lit("x"), "doc_id")), {"a": 1}).count() == len(rows)
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": 0})


def test_chats_from_every_side(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bob", None), (1, PART_TURNS, "Ann", "Bye"), (None, 0, "Ann", "x"), (None, 0, None, "y"), (2, 0, "system", "no one")]
    seen = {(r.conv_id, r.speaker, r.part): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))).collect()}
    assert set(seen) == {(1, "Ann", 0), (1, "Ann", 1), (1, "Bob", 0), (1, "Bob", 1), (None, "Ann", 0), (None, "unnamed", 0)}
    ann, bob = seen[1, "Ann", 0], seen[1, "Bob", 0]
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user|>Bob\n<|end|>\n"
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi < |end|><|end|>"]
    assert [bob.text[m.start : m.end] for m in bob.mask] == ["<|end|>"]


def test_pipeline(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    first = corpus_pipeline.STAGES[0][1](spark, docs, f"{data_dir}/sf0.001")
    assert first.columns == docs.columns
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < result.count() <= first.count()
    assert result.where("n_tokens * 4 <> octet_length(token_ids)").count() == 0


def test_pipeline_keeps_other_columns(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(60)
    extra = {"position": F.lit("here"), "quality": F.col("doc_id") * 2, "slot": F.lit(None).cast("int"), "mix_position": F.lit(-1)}
    docs.withColumns(extra).write.parquet(f"{scratch}/full/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    assert rows and all((r.position, r.quality, r.slot) == ("here", r.doc_id * 2, None) and r.mix_position >= 0 for r in rows)
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_pipeline_keeps_the_order_of_the_mix(spark, data_dir, monkeypatch):
    """Also when each stage writes many files, which are read in another order."""
    many = [(name, lambda s, docs, d, f=f: f(s, docs, d).repartition(7)) for name, f in corpus_pipeline.STAGES[3:]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", many)
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    mix = [r.doc.doc_id for r in mix_sources(docs, corpus_pipeline.MIX).orderBy("position").collect()]
    assert [r.doc_id for r in corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()] == mix
