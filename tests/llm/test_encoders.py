import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm.encoders import IdEncoder, Memo, load_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pair():
    with open(PATH, "rb") as file:
        return Memo(load_encoder(PATH, file.read()), list), Tokenizer.from_file(PATH)


WORDS = st.sampled_from(["it's", "we'll", "the", "THE", " ", "\n", "\r\n", "\t", "\x1c", "\xa0", "x" * 1200, "1234,5",
                         "aaaa", "straße", "привет", "東京", "한국어", "é", "🙂", "<|endoftext|>", "-- ", "𝒳"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(WORDS, st.text(max_size=8)), max_size=12), st.sampled_from(["", " "]))
def test_ids_equal_the_tokenizer_library(pair, words, glue):
    memo, library = pair
    text = glue.join(words)
    assert sum(memo.values(text), []) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(WORDS, st.text(max_size=8)), max_size=12), st.sampled_from(["", " "]))
def test_whole_texts_have_the_ids_of_the_tokenizer_library(pair, words, glue):
    memo, library = pair
    text = glue.join(words)
    ids = IdEncoder(memo.encoder).encode(["a b", text, ""])
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [
        library.encode(t, add_special_tokens=False).ids for t in ("a b", text, "")]


def test_ordinary_texts_leave_nothing_in_memory(pair):
    encoder = IdEncoder(pair[0].encoder)
    encoder.encode([" ".join(f"word{i}" for i in range(5000)), "été\n\n  1,234 東京"])
    assert not encoder.memo.seen
    assert encoder.whole("x" * 1200) is None and encoder.whole("a" + " " * 1200) is None
