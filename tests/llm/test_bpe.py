import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from cinelake.llm.bpe import VOCABULARY, decode_documents, encode_documents, round_trip, vocabulary_text

SPECIAL = ["<|endoftext|> a<|startoftext|>b", "it's  WE'LL x\x1cy", "́a é İΣ", "don't 12345 --- !?", " "]


def test_ids_and_text_equal_the_whole_text_encoding(make_docs, odd_texts):
    rows = odd_texts + list(enumerate(SPECIAL, 1000))
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    got = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in encode_documents(make_docs(rows), vocabulary_text()).collect()}
    assert got == ids
    decoded = {r.doc_id: r.text for r in decode_documents(encode_documents(make_docs(rows), vocabulary_text()), vocabulary_text()).collect()}
    assert decoded == {i: whole.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    digests = {tuple(r) for r in round_trip(make_docs(rows), vocabulary_text()).drop("ids").collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert digests == {(i, len(x), sha(np.array(x, "<u4").tobytes()), sha(whole.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}


def test_no_documents(make_docs):
    assert round_trip(make_docs([]), vocabulary_text()).count() == 0
