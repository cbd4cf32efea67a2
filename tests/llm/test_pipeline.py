"""The corpus pipeline from documents to token ids."""

from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from starforge.llm.bpe import default_vocabulary
from starforge.sources.tables import Tables


def test_each_stage_takes_effect(spark, sf001, tmp_path):
    docs = Tables(spark, sf001)["documents"]
    columns, counts = docs.columns, [docs.count()]
    labels = {r.doc_id: r.quality for r in Tables(spark, sf001)["labels"].collect()}
    for place, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{place}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{place}")
        counts.append(docs.count())
        if place < len(STAGES) - 1:
            assert docs.columns == columns
        if name == "quality classifier":
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            good = {i for i, q in labels.items() if q == 1}
            assert len(good & kept) >= 0.98 * len(good) and len(kept - good) < counts[0]
    assert counts[1] < counts[0] and counts[2] == counts[1] and counts[3] < counts[2] and counts[4] > counts[3]
    library = Tokenizer.from_file(default_vocabulary())
    texts = {r.doc_id: r.text for r in before.collect()}
    for row in docs.limit(50).collect():
        assert row.ids == " ".join(map(str, library.encode(texts[row.doc_id], add_special_tokens=False).ids))
