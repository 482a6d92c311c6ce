"""Packed batches hold the tokens of the texts."""

import numpy as np

from cabflow.llm import packing, token_files
from cabflow.llm.word_tokens import word_tokens
from tests.llm.test_text_operators import ODD, frame, prose


def test_packed_sequences_hold_every_token(spark):
    path = token_files.tokenizer_file("word_bpe_49k.json")
    texts = ODD + [prose(i, i) for i in range(1, 80)]
    rows = packing.pack_documents(frame(spark, texts), path, max_length=64, buckets=3, batch_tokens=256).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == r.n_tokens <= r.bucket
        found.setdefault(r.doc_id, []).extend(r.ids)
    expected = [np.frombuffer(ids, dtype="<u4").tolist() + [1] for ids in word_tokens(path).encode([t or "" for t in texts])]
    assert found == dict(enumerate(expected))
