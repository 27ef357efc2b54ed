"""The whole pipeline over a small made-up corpus."""

import random
from pathlib import Path

import corpus_pipeline
from itemsift.llm import byte_pairs, host_rules
from itemsift.session import checkpoint_dir


def test_all_stages(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    junk = ["".join(rng.choice("xyz") for _ in range(3)) for _ in range(20)]
    texts = [" ".join(rng.choices(words if i % 5 else junk, k=60)) for i in range(300)]
    texts += [texts[1]] * 40 + [texts[2] + " more", None, "", "too short"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "text-jobs"
    before = set(folder.glob("*/*"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [p.name for p in set(folder.glob("*/*")) - before] == ["byte-pair-encoding"]
    found = {r["doc_id"] for r in got}
    # Junk, copies, and texts without enough words are gone; clean ones are mostly there.
    assert not found & {i for i in range(300) if i % 5 == 0} and not found & {341, 342, 343}
    assert len(found & {1, *range(300, 340)}) == 1 and len(found & {2, 340}) == 1
    assert len(found) > 150
    codec = byte_pairs.default_codec()
    assert all(codec.decode(r["token_ids"]).decode() == texts[r["doc_id"]] for r in got)


def test_rules_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(30)), "s", 1, 2)],
                                 "doc_id long, text string, source string, _words int, row int")
    good = host_rules.keep_good(docs)
    assert good.columns == docs.columns and good.count() == 1
    assert host_rules.keep_good(docs.limit(0)).count() == 0
