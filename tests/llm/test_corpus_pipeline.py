"""The stages work on one another's results, and each decision takes effect."""

import corpus_pipeline
from carelens.llm import bpe
from carelens.llm.jobs import tokenizer_file
from carelens.llm.secret_scan import MASK
from tests.llm.cases import SCHEMA, prose


def test_every_stage_takes_effect(spark, scratch):
    # The credential, the signs and the labels are made up for the test.
    texts = {i: prose(i, 90) for i in range(40)}
    texts[3] = texts[2]
    texts[5] += "\npassword = hunter22x"
    texts |= {100 + i: "\n".join("### $$$ ".join(line.split()) for line in prose(50 + i, 90).split("\n")) for i in range(20)}
    texts[200] = "too short"
    docs = spark.createDataFrame([(i, t, "en", f"src{i % 3}", len(t)) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        ids.append(sorted(r.doc_id for r in kept.select("doc_id").collect()))
    assert ids[0] == list(range(40))
    assert ids[1] == ids[2] == [i for i in range(40) if i != 3]
    assert set(ids[3]) <= set(ids[2]) and 1.4 * len(ids[2]) < len(ids[3]) < 1.6 * len(ids[2])
    coder = bpe.coder(tokenizer_file("byte_bpe_50k.json"))
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == ids[3]
    expected = texts | {5: texts[5].replace("password = hunter22x", MASK)}
    assert all(r.token_ids == list(coder.encode(expected[r.doc_id])) for r in found)


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark, scratch):
    rows = [(i, prose(seed), "en", None, row) for row, (i, seed) in enumerate([(5, 1), (5, 1), (5, 2), (None, 3), (None, 3), (None, 4), (4, 4)])]
    rows += [(None, None, None, None, 7), (9, "", None, None, 8)]
    docs = spark.createDataFrame(rows, SCHEMA.replace("n_chars long", "row long"))
    kept = corpus_pipeline.keep_one_copy(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(5, prose(1)), (5, prose(2)), (0, prose(3)), (4, prose(4)), (9, "")])
    assert corpus_pipeline.keep_one_copy(spark, docs.limit(0), scratch).count() == 0
