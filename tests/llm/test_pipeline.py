"""The whole way from documents to token ids, on made-up documents."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from sunscore.llm import bpe
from sunscore.llm.jobs import ranks_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

DRAW = random.Random(4)


def sentence(n=40):
    return " ".join("".join(DRAW.choices(["ka", "lo", "mi", "tu", "re"], k=DRAW.randint(2, 5))) for _ in range(n))


def test_documents_to_token_ids(spark, scratch):
    good = {i: sentence() for i in range(200)}
    poor = {i: sentence().upper().replace(" ", "!! ") for i in range(200, 400)}
    passage = sentence(12)
    leaking = f"{sentence(20)} {passage} {sentence(20)}"
    with_address = sentence() + " ana@example.org " + sentence(5)
    rows = [*good.items(), *poor.items(), (500, good[3] + " ka"), (501, leaking), (None, leaking), (502, with_address), (502, sentence(30) + " " + passage)]
    # columns named like those that the stages could add
    columns = "doc_id long, text string, n_chars long, row int, _row int, score double, `group` int"
    spark.createDataFrame([(i, text, len(text), 1, 2, 0.5, 3) for i, text in rows], columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    got = corpus_pipeline.run(spark, scratch).collect()
    with open(ranks_path(), "rb") as f:
        encoder = bpe.Encoder(bpe.parse_ranks(f.read()))
    texts = sorted((r["doc_id"], encoder.decode(np.array(r["ids"])).decode()) for r in got)
    assert texts[:-1] == sorted(good.items())
    assert texts[-1][0] == 502 and "ana@" not in texts[-1][1] and texts[-1][1].startswith(with_address[:60])
