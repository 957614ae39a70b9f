from __future__ import annotations

import random

import corpus_pipeline


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(5)
    syllables = {"xx": "the an ing ly of re tion en st".split(), "yy": "der ein ung keit ö sch ß ge zu".split()}

    def text(language):
        return " ".join("".join(rng.choices(syllables[language], k=rng.randrange(1, 4))) for _ in range(120))
    clean = [(i, text(language), language) for i, language in enumerate(["xx", "yy"] * 60)]
    toxic = [(1000 + i, f"{text('xx')}. you stupid moron. {text('xx')}, idiot!", "xx") for i in range(20)]  # made up
    copies = [(2000 + i, clean[i][1].upper() if i % 2 == 0 else clean[i][1], None) for i in range(0, 20, 2)]
    edited = [(3000 + i, clean[i][1] + " end", None) for i in range(21, 41, 2)]
    odd = [(4000, None, None), (4001, "", "xx"), (4002, "12 34", None), (4003, "x" * 100_000, None)]
    docs = spark.createDataFrame([(*row, "src", 7) for row in clean + toxic + copies + edited + odd],
                                 "doc_id long, text string, lang string, source string, id int")
    folder = f"file://{tmp_path}"
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _, _ in clean] + [(i, 1, 1) for i, _, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = {r.doc_id for r in kept.collect()}, stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns, name
        gone = before - {r.doc_id for r in kept.collect()}
        assert gone - {4003} == {
            "toxicity": {i for i, _, _ in toxic},
            "language identification": {4000, 4001, 4002},
            "exact deduplication": {i - 2000 for i, _, _ in copies},
            "near deduplication": {i for i, _, _ in edited},
        }[name], name
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept.collect()}

    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
