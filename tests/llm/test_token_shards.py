import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fiscalink.llm import token_shards as S
from fiscalink.llm.byte_bpe import tokenizer_from_file

PATH = "word_bpe_49k.json"


def test_documents_follow_each_other_by_id_and_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PATH)
    # Rows with null and repeated ids, null, empty and long texts, invented odd characters, and a column named as one of the result's.
    texts = [None, "", "One two, don't!", "ΑΣ Σ é漢字🙂 <|endoftext|>\x1c x", "ab cd " * 400]
    rows = [(None, "x", 1), (7, "same", 1), (7, "same", 1)] + [(100 - i, texts[i % 5], 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(5)
    files = S.write_token_shards(docs, tokenizer_from_file(path), shard_tokens=500)
    found = sorted(S.read_token_shards(files).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == want
    assert [r["start"] for r in found] == [sum(len(x) for _, x in want[:i]) for i in range(len(want))]
    assert files.count() > 5 and files.where("tokens > 500 + 1700").count() == 0

    token = plain.encode("cd").ids[0]
    places = sorted((r["doc_id"], r["place"]) for r in S.find_token(files, token).collect())
    assert places == sorted((i, k) for i, ids in want for k, x in enumerate(ids) if x == token)
    assert S.read_token_shards(S.write_token_shards(docs.limit(0), tokenizer_from_file(path))).count() == 0


@pytest.mark.parametrize("width", [3, 17])
def test_a_shard_answers_without_unpacking(width, monkeypatch):
    monkeypatch.setattr(S, "BLOCK", 64)
    pick = np.random.default_rng(3)
    tokens = np.minimum(pick.geometric(0.2, 1000) - 1, 2**width - 1).astype(np.uint32)
    tokens[::97] = 2**width - 1
    data = S.shard_bytes(S.pa.array([1, 2]), np.array([400, 600]), tokens, width)
    shard = S.TokenShard(lambda start, length: data[start : start + length], len(data))
    assert (shard.all_tokens() == tokens).all()
    assert [shard.token(i) for i in range(0, 1000, 7)] == tokens[::7].tolist()
    for token in [*range(8), 2**width - 1, 2**width]:
        assert shard.find(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert shard.count(token, 130, 770) == (tokens[130:770] == token).sum()
    with pytest.raises(ValueError):
        S.TokenShard(lambda start, length: data[start : start + length], len(data) - 3)
