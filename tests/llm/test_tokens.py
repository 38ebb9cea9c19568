import os
import zlib

import numpy as np
import pytest

from tidewater.llm.pieces import PieceEncoder, encode_pieces, piece_digests
from tidewater.llm.token_files import EliasFano, TokenFile, read_token_files, word_encoder, write_token_files


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 3, 3, 900, 2**40], list(range(0, 5000, 3)), [5] * 600])
def test_elias_fano_round_trip(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert coded.values().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_token_files_hold_what_the_library_encodes(spark, texts, tokenizers_dir, work_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    files = write_token_files(texts, path, f"file://{work_dir}", end_id=2, bytes_per_file=6000)
    names = [row["name"] for row in files.orderBy("part").collect()]
    assert len(names) > 1
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(((r.doc_id, r.text) for r in texts.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start, expected, contents = 0, [], []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        contents.append((key, ids))
        start += len(ids)
    assert [tuple(r) for r in read_token_files(spark, f"file://{work_dir}").orderBy("start").collect()] == expected
    opened = [TokenFile(f"file://{work_dir}/{name}") for name in names]
    found = [f.document(i) for f in opened for i in range(f.ends.count)]
    assert [(key, ids.tolist()) for key, ids in found] == contents


def test_words_of_latin_letters_go_straight_to_the_model(tokenizers_dir, monkeypatch):
    import tokenizers

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)

    class Counted:
        whole_way: list[str] = []

        def __getattr__(self, name):
            return getattr(library, name)

        def encode(self, text, **options):
            self.whole_way.append(text)
            return library.encode(text, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_file": staticmethod(lambda _: Counted())}))
    word_encoder.cache_clear()
    table = word_encoder(path, "<u2")
    word_encoder.cache_clear()
    plain = ["Straße", "niño,", "ÉTÉ!!", "mot***", "well.", "ª", "ﬁn", "İx", "don't.", "e\u0301a", "a<|endoftext|>.", "Σας", "x1..."]
    for word in plain:
        assert table[word.encode()] == np.array(library.encode(word, add_special_tokens=False).ids, "<u2").tobytes(), word
    assert not {"Straße", "niño", "niño,", "ÉTÉ", "ÉTÉ!!", "mot", "mot***", "well", "well."} & set(Counted.whole_way)


def test_an_empty_table_gives_no_token_files(spark, texts, tokenizers_dir, work_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    assert write_token_files(texts.limit(0), path, f"file://{work_dir}", end_id=2).count() == 0
    assert read_token_files(spark, f"file://{work_dir}").count() == 0


@pytest.mark.parametrize("rewriting, squeeze", [(False, False), (True, False), (True, True)])
def test_pieces_and_spans_match_the_library(tokenizers_dir, rewriting, squeeze):
    import sentencepiece as sp
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = sp.SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    proto = pb.ModelProto.FromString(model.serialized_model_proto())
    if rewriting:
        rules = pb.ModelProto.FromString(sp.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = squeeze
    data = proto.SerializeToString()
    model, encoder = sp.SentencePieceProcessor(model_proto=data), PieceEncoder(model_proto=data)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "ﬁ", "漢", "▁", "½", "😀", "Ａ", "é", "."]
    random = np.random.default_rng(5)
    for _ in range(400):
        text = "".join(random.choice(parts, random.integers(1, 20)))
        ids, begins, ends = encoder.encode(text.encode())
        pieces = model.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in pieces]
        whole = [not p.piece.startswith("<0x") for p in pieces]  # the library gives byte pieces no span of their own
        assert [(b, e) for b, e, w in zip(begins, ends, whole) if w] == [(p.begin, p.end) for p, w in zip(pieces, whole) if w]


def test_encoded_rows(texts, tokenizers_dir):
    encoded = encode_pieces(texts, os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    rows = {row.doc_id: row for row in encoded.collect()}
    assert len(rows) == texts.count()
    assert rows[2].ids == rows[3].ids == [2] and rows[2].decoded == ""
    assert rows[4].decoded == "  two  spaces\n\nand lines \t"
    assert rows[7].ends[-1] == 15000
    assert piece_digests(encoded.limit(0)).count() == 0
