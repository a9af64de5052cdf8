"""Token matrices against the tokenizer library, and fill-in-middle examples against plain Python."""

import base64
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
import tiktoken

from lakesync.llm import fill_in_middle, token_matrices

from .conftest import ODD

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "'", "s", "t", "re", "ll", " ", " ", "\n", "\t", "\x0b", "\x85", "\xa0", "é", "B", "1", "½", "٣", "中", "😀", "!", "\x1c", "\x00", "�", "the"]


@pytest.fixture(scope="module")
def vocabulary():
    return token_matrices.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_librarys_and_decode_to_the_text(table, vocabulary, library):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(1500)]
    texts += ["".join(rng.choices("abcdé", k=700)), "=" * 999, "<|endoftext|>", "two  words\n" * 400_000]
    tokens = token_matrices.encode(table(texts), vocabulary)
    rows = token_matrices.decode(tokens, vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert bytes(r.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_a_token_that_no_join_makes_is_still_found_whole(tmp_path):
    # A made-up vocabulary: "abcd" can only be joined from "ab" and "cd", but "bc" comes first.
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"ab", b"cd", b"abcd"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    made = token_matrices.load_vocabulary(str(path))
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for text in ("abcd", "abcd abcde", "xabcd", "bcbcd" * 40):
        assert token_matrices.encode_texts(pa.array([text]), made)[1].tolist() == own.encode_ordinary(text)


def test_columns_of_other_names_and_empty_tables(spark, vocabulary):
    odd = spark.createDataFrame([(None, "a b", 7), (1, None, 8), (1, "a b", 9)], "id long, tokens string, text long")
    found = token_matrices.encode(odd, vocabulary, "id", "tokens").collect()
    assert sorted((r.id or 0, r.n_tokens) for r in found) == [(0, 2), (1, 0), (1, 2)]
    assert token_matrices.decode(token_matrices.encode(odd.limit(0), vocabulary, "id", "tokens"), vocabulary).count() == 0
    made = fill_in_middle.restore(fill_in_middle.fill_in_middle(odd, "id", "tokens", plain_percent=0)).collect()
    assert sorted(((r.id or 0, r.n, r.text) for r in made)) == [(0, 3, "a b"), (1, 0, ""), (1, 3, "a b")]
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(odd.limit(0), "id", "tokens")).count() == 0


def expected_example(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    form = "spm" if h[3] % 100 < 20 else "psm"
    first = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(units), form, len(prefix), len(middle), f"{first}<M>{middle}"


def test_examples_equal_a_plain_computation_and_restore_exactly(table):
    rng = random.Random(5)
    signs = ["<", "P", "S", ">", "<", "M>", " ", "ab", "é", "😀", "\n", "\x00", "word", "7"]
    texts = ODD + ["<P>", "a <S> b", "".join(rng.choices("ab é", k=300_000))] + ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(1500)]
    rows = fill_in_middle.restore(fill_in_middle.fill_in_middle(table([*texts, (None, "no id <at> all")]))).collect()
    assert len(rows) == len(texts) + 1
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no id <at> all" if r.doc_id is None else texts[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_example(r.doc_id, text)
        assert r.text == (text or "")
