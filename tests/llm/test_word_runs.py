"""How texts are cut into runs and how encoded runs are remembered. All texts are made up for the tests."""

import random

from cabflow.llm.common import Known
from cabflow.llm.word_tokens import RUN, normalised, runs


def test_ascii_texts_are_cut_into_the_same_runs():
    signs = [chr(c) for c in range(128)] + ["'s", "'ll", "'re", "don't", "''ve", "a1", " "] * 8
    draw = random.Random(5)
    for _ in range(2000):
        text = normalised("".join(draw.choices(signs, k=40)))
        assert runs(text) == RUN.findall(text)


def test_words_are_encoded_once_while_they_are_in_use():
    asked = []
    known = Known(lambda word: asked.append(word) or word.encode(), size=2)
    assert [known[w] for w in "abacab"] == [b"a", b"b", b"a", b"c", b"a", b"b"]
    assert asked == ["a", "b", "c"]
    assert len(known) <= 2 and len(known.old) <= 2
