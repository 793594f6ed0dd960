"""BPE ids against the tokenizer library, and back to text."""

import os
import random
from array import array

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from snapshot_lake.llm import byte_pairs, queries
from snapshot_lake.llm.text import CHUNKS


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = byte_pairs.read_ranks(lines)
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def ids_of(library, text):
    return array("I", library.encode_ordinary(text or "")).tobytes()


# made-up texts
TEXTS = [None, "", " ", "\n\n  a", "It's  we'll x　y\r\n", "a" * 5_000, "=-" * 900 + "\t\t" * 70, "1234567 ½ ²³", "漢字かな交じり文 ñ é 🙂👩‍👩‍👧", "<|endoftext|> x", "word " * 9_000, "\x1c\x1f\x85 z", "É" * 70]


def test_ids_equal_the_library(spark, rank_file, library):
    rows = spark.createDataFrame([(k, t, "own") for k, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, ids string")
    got = rows.select("doc_id", "text", byte_pairs.token_ids(F.col("text"), rank_file).alias("found")).withColumn("back", byte_pairs.text_of(F.col("found"), rank_file)).collect()
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        assert bytes(r.found) == ids_of(library, r.text) and r.back == (r.text or "")


def test_words_are_cut_from_punctuation_where_the_vocabulary_splits():
    assert CHUNKS.findall("word, word. Don't été!\nword") == ["word", ",", " word", ".", " Don't", " été", "!", "\nword"]
    pick, split = random.Random(5), regex.compile(byte_pairs.SPLIT)
    for _ in range(20_000):
        text = "".join(pick.choices("aZéßʰ漢´'st'd,.-_ \n\t\x1c\xa0\u0301½7", k=9))
        assert [piece for word in CHUNKS.findall(text) for piece in split.findall(word)] == split.findall(text)


@pytest.mark.parametrize("most_states", [50, 100_000])
def test_any_bytes_equal_the_library(library, most_states):
    ranks = library._mergeable_ranks
    transducer, pick, tokens = byte_pairs.Transducer(ranks, most_states), random.Random(4), list(ranks)
    for k in range(1500):
        data = b"".join(pick.choices(tokens, k=5)) if k % 2 else bytes(pick.choices(b"aeinst -0\xc3\xa9", k=pick.randrange(1, 60)))
        assert transducer.encode(data) == library._core_bpe.encode_single_piece(data)


def test_ids_come_before_the_text_ends(library):
    transducer = byte_pairs.Transducer(library._mergeable_ranks)
    state, waiting = 0, 0
    for byte in b" international" * 300:
        state = transducer.step(state, byte)
        waiting = max(waiting, len(transducer.states[state][-1][2]))
    assert waiting <= 14


def test_decoding_in_parts(library):
    text = "é漢🙂 end"
    ids = library.encode_ordinary(text)
    decoder = byte_pairs.Decoder(dict(enumerate(library.token_byte_values())) | {i: t for t, i in library._mergeable_ranks.items()})
    assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], last=True) == text
    assert decoder.feed(library.encode_ordinary("é")[:1] + [ids[-1]], last=True)  # half a character is replaced


def test_round_trip_of_all_documents(spark, sf0001, library):
    from hashlib import sha256

    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    got = queries.token_round_trip(spark, sf0001).collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        ids = ids_of(library, texts[r.doc_id])
        assert tuple(r)[1:] == (len(ids) // 4, sha256(ids).hexdigest(), sha256((texts[r.doc_id] or "").encode()).hexdigest())


def test_encoding_and_decoding_share_a_worker(spark, sf0001):
    plan = queries.token_round_trip(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
