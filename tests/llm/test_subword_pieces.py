"""Piece encoding: the library's ids, exact round trips, and spans that hold each piece's text."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from wakeline.llm.subword_pieces import PieceCodec, encode_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BITS = ["the", " ", "  ", "\n", "Ä", "Ä", "ﬁ", "１２", "中文", "　", "½", " ", "word", "🙂", "​", "ｶﾞ", "é́", "㍿", "\t"]


def made_up_texts(n):
    rnd = random.Random(6)
    return ["".join(rnd.choice(BITS) for _ in range(rnd.randrange(0, 60))) for _ in range(n)] + ["", " ", "   ", "a", " a ", "ﬁ"]


def test_ids_round_trip_and_spans(spark):
    library = SentencePieceProcessor(model_file=FILE)
    texts = made_up_texts(200) + [None, "long text " * 20_000]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    got = {r.doc_id: r for r in encode_pieces(docs, FILE).collect()}
    for i, text in enumerate(texts):
        text, row = text or "", got[i]
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids) == text
        data, begin = text.encode(), 0
        assert row.ends[-1] == len(data)
        for k, end in enumerate(row.ends):
            piece = library.id_to_piece(row.ids[k])
            if not library.is_byte(row.ids[k]) and not library.is_control(row.ids[k]):
                assert data[begin:end].decode() == (piece[1:] if begin == end == 0 or (k == 0 and piece[0] == "▁") else piece).replace("▁", " ")
            begin = end
    assert encode_pieces(docs.limit(0), FILE).collect() == []


def with_rules(name: str, squeeze: bool) -> bytes:
    """The model with another public rule set for its characters."""
    with open(FILE, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=name).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    return model.SerializeToString()


def test_character_maps_match_the_library():
    for name in ("nmt_nfkc", "nfkc_cf"):
        for squeeze in (True, False):
            codec = PieceCodec(with_rules(name, squeeze))
            for text in made_up_texts(300):
                data, origin = codec.normalised(text)
                assert data.decode() == codec.library.normalize(text)
                assert len(origin) == len(data) + 1 and (origin[1:] >= origin[:-1]).all()
            codec.encode(made_up_texts(50))
