import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from welldeck.llm.merge_encoding import MergeEncoder, encode_texts, model_path
from welldeck.llm.token_files import WordEncoder, read_token_files, write_token_files


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path())


ENCODER = MergeEncoder(model_path())
WORDS = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("abeinrst .▁\n"), st.text("aé日=0 ")))
def test_backtracking_equals_the_library(library, text):
    ids = ENCODER.encode(text)
    assert ids == library.encode(text)
    assert ENCODER.decode(ids) == library.decode(ids)


def test_encoded_tables(odd_docs, no_docs, library):
    rows = encode_texts(odd_docs, model_path()).collect()
    assert [r.piece_ids for r in rows] == [library.encode(r.text or "") for r in rows]
    assert encode_texts(no_docs, model_path()).isEmpty()


def test_words_of_letters_skip_the_steps_before_the_model(monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = WordEncoder(file)
    # Words made up for the test: every letter beyond a-z that a word may have, alone and within one.
    accented = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
    words = ["the", "thinginor", "dieschenung", *accented, *(f"an{c}{c}ter" for c in accented)]
    expected = [np.array(encoder.tokenizer.encode(w, add_special_tokens=False).ids, encoder.id_type).tobytes() for w in words]
    monkeypatch.setattr(encoder, "tokenizer", None)
    assert encoder([w.encode() for w in words]) == expected


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("abßéÿ÷×É '.,s\u0301\n19"), st.text("ñaeT<|>-! ")))
def test_word_by_word_equals_the_library(text):
    ids = np.frombuffer(WORDS([text.encode()])[0], WORDS.id_type).tolist()
    assert ids == WORDS.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = write_token_files(odd_docs, str(tmp_path / "files"), file, end_id=2)
    read = read_token_files(parts, str(tmp_path / "files")).collect()
    encode = Tokenizer.from_file(file).encode
    expected = []
    for r in odd_docs.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((repr(r.doc_id), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted((repr(r.doc_id), r.n_tokens, r.ids_crc32) for r in read) == sorted(expected)
    in_order = sorted(read, key=lambda r: r.start)
    assert [r.start for r in in_order] == [sum(x.n_tokens for x in in_order[:i]) for i in range(len(in_order))]
    ids = [r.doc_id for r in in_order]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    empty = write_token_files(no_docs, str(tmp_path / "none"), file, end_id=2)
    assert read_token_files(empty, str(tmp_path / "none")).isEmpty()
