"""The whole pipeline on a small corpus of invented prose."""

import random

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, make_docs, prose, tmp_path):
    r = random.Random(3)
    texts = [prose(i, 60 + i % 90) for i in range(300)]
    toxic = [int(i % 10 == 0) for i in range(300)]
    for i in range(0, 300, 10):  # a made-up insult marks toxic texts
        texts[i] = texts[i].replace(" ", " blorfhead ", 3)
    near = texts[1].split(" ")
    near[5] = "changed"
    texts += [texts[2], texts[2].replace(" ", " \t"), " ".join(near), None, ""]
    sources = [r.choice(["a", "b", "c"]) for _ in texts]
    make_docs(texts, None, sources).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, step in STAGES[:-1]:
        columns = docs.dtypes
        docs = step(spark, docs, str(tmp_path)).cache()
        assert docs.dtypes == columns, name
        left.append({x.doc_id for x in docs.collect()})
    clean = {i for i in range(300) if i % 10}
    assert left[0] == clean | set(range(300, 305))
    assert left[1] == clean | {302, 303}  # 300 and 301 repeat 2, and 304 is as empty as 303
    assert left[2] == clean | {303}
    assert left[3] <= clean and len(left[3]) > 150
    pieces = run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == left[3] and max(p.length + p.offset for p in pieces) <= 2048
