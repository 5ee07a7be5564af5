"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flightmart.errors import ConfigurationError
from flightmart.llm.bpe import decode
from flightmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip
from flightmart.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b\u0301\u0338'.,!-<>|=09aAstéÉßİıΣςǅЖ×²東\U0001f600\x00",
    *(
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "'re",
        "the",
        " the",
        "aaaaaaa",
        "......",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus"])
def test_round_trip_matches_reference_ids_and_restores_text(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))

    def expected_row(doc_id, text):
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
        )
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    rows = read_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        token_round_trip(spark, data_dir), [expected_row(*row) for row in rows]
    )


def test_round_trip_encodes_once_without_shuffle(spark, odd_corpus):
    plan = (
        token_round_trip(spark, odd_corpus)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("makeValid") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_matches_reference_on_adversarial_texts(name):
    rng = random.Random(10)
    path = tokenizer_path(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    texts += [
        f"{char} a{char}{char}. {char}\n{char}" for char in map(chr, range(0x3100))
    ] + ["ab" * 5000, "=" * 9999]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    vocabulary = Vocabulary(path)
    for text, ids, encoding in zip(
        texts, vocabulary.encode(pa.array(texts)).to_pylist(), expected, strict=True
    ):
        assert ids == encoding.ids, repr(text)
    assert vocabulary.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_decode_matches_reference_on_arbitrary_ids(spark):
    rng = random.Random(11)
    path = tokenizer_path(BYTE_TOKENIZER)
    id_lists = [
        rng.choices(range(rng.choice([256, 51_000])), k=8) + [50_256]
        for _ in range(500)
    ]
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [], [None, -1, 64]]], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(decode("ids", Vocabulary(path))).collect()
    ] == [*expected, "", "", "a"]


def test_rejects_unsupported_or_missing_tokenizers(tmp_path, monkeypatch):
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(tokenizer_path("other.json", tmp_path))
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ConfigurationError):
        tokenizer_path(BYTE_TOKENIZER)
