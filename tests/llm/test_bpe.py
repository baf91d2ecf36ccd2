import gc
import os
import pickle
import weakref
from array import array

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import bpe
from tests.llm.conftest import prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def own():
    return bpe.WordBpe(bpe.load_spec(PATH))


@settings(max_examples=600, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeiou tnrs'slmd,.!?09\n\t"), st.characters(max_codepoint=0x52F, exclude_categories=["Cs", "Cn"]), st.sampled_from("ẞ\u2003–’…€あ漢한ﬁ😀\u200d")), max_size=60))
@example("ΟΔΟΣ ΣΑΣ. İstanbul \x1c\x1f a b\xa0c\x85")
@example("a<|endoftext|>b <|startoftext|>")
@example("it's we'll I'M 1234 é Å 😀👍🏽")
def test_same_ids_and_text_as_library(own, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    ids = own.encode(text)
    assert array("I", ids).tolist() == expected
    assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_documents_round_trip(make, odd_rows, library):
    rows = odd_rows + [(50, prose(4, 3000), "a")]
    found = {(r.doc_id, r.decoded): r for r in bpe.encode_documents(make(rows)).collect()}
    for doc_id, text, _ in rows:
        expected = library.encode(text or "", add_special_tokens=False).ids
        r = found[doc_id, library.decode(expected, skip_special_tokens=False)]
        assert array("I", r.ids).tolist() == expected and r.n_tokens == len(expected)
        if (text or "").isascii():
            assert r.decoded.replace(" ", "").replace("</w>", "") == "".join((text or "").lower().split())


def test_ids_are_the_same_without_decoding(make, odd_rows, monkeypatch):
    expected = sorted((r.doc_id or 0, r.n_tokens, bytes(r.ids)) for r in bpe.encode_documents(make(odd_rows)).collect())
    monkeypatch.delattr(bpe.WordBpe, "decode")
    found = bpe.encode_documents(make(odd_rows), decoded=False)
    assert found.columns == ["doc_id", "n_tokens", "ids"]
    assert sorted((r.doc_id or 0, r.n_tokens, bytes(r.ids)) for r in found.collect()) == expected


def test_an_encoder_sent_to_a_worker_is_freed_as_soon_as_it_is_dropped(own):
    sent = pickle.loads(pickle.dumps(own))
    assert sent.encode("Two words") == own.encode("Two words")
    words = weakref.ref(sent.words)
    gc.disable()
    try:
        del sent
        assert words() is None
    finally:
        gc.enable()


def test_empty_table(make):
    assert bpe.encode_documents(make([])).count() == 0
