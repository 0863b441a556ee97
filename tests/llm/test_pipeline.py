"""The corpus pipeline end to end, on a small made-up corpus with a known outcome per stage."""

import os
import random

import sentencepiece

import corpus_pipeline

WORDS = ("the a boat harbour storm night letter garden river stone window market road teacher bread winter morning "
         "quiet old small bright answered carried found opened watched between under after with from and but").split()


def prose(rng, sentences=12):
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(8, 14))).capitalize() + "." for _ in range(sentences))


def junk(rng):
    return "\n".join(" ".join(rng.choices(["BUY", "BUY", "NOW!!!", "$$$", "###", "FREE!", "CLICK"], k=6)) for _ in range(12))


def test_outcome_of_every_stage(spark, tmp_path):
    rng = random.Random(11)
    texts = {i: prose(rng) for i in range(60)} | {i: junk(rng) for i in range(100, 130)}
    question = "which harbour did the teacher find under the old stone road in winter"
    texts[200] = texts[3]
    texts[201] = texts[4].lower()
    texts[202] = f"{prose(rng)} {question} {prose(rng)}"
    texts[203] = f"{prose(rng)} Write to ana.example@mail.example about it. {prose(rng)}"
    labelled = [i for i in texts if i < 40 or 100 <= i < 120]

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("documents", [(i, text, "en", f"site{i % 3}", len(text)) for i, text in texts.items()],
          "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int(i < 100), 0) for i in labelled], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, question)], "item_id long, text string")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
        docs = spark.createDataFrame(list(kept[name].values()), docs.schema)
    prose_ids = {i for i in texts if not 100 <= i < 130}
    assert set(kept["quality classifier"]) == prose_ids
    single = set(kept["near-duplicates"])
    assert len(single & {3, 200}) == len(single & {4, 201}) == 1 and single | {3, 4, 200, 201} == prose_ids
    assert set(kept["decontamination"]) == single - {202}
    masked = kept["personal data"]
    assert set(masked) == single - {202}
    assert "ana.example" not in masked[203].text and masked[203].n_chars == len(masked[203].text)
    assert all(row.text == texts[i] for i, row in masked.items() if i != 203)

    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    encoded = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert encoded == {i: model.encode(row.text) for i, row in masked.items()}
