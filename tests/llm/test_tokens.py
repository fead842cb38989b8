import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm.tokens import END_ID, id_encoder, tokenizer_file
from tests.llm.texts import ODD_TEXTS, prose

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def whole(path, text):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, END_ID]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_whole_text(name):
    path = tokenizer_file(name)
    encode = id_encoder(path)
    for text in [*ODD_TEXTS, " ".join(t or "" for t in ODD_TEXTS), prose(1, 500)] * 2:
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == whole(path, text), text


@pytest.mark.parametrize("name", FILES)
def test_ids_of_arbitrary_texts(name):
    path = tokenizer_file(name)
    encode, tokenizer = id_encoder(path), Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("ab10²ß,._ \n\t'.é́ ‍日"), max_size=25))
    def check(text):
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]

    check()
